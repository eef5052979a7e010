"""Approximate jobs against exact answers computed by DuckDB, within the
stated error."""

import math

from tests.helpers import duckdb_result
from wayline.plans import lines, wordcount

TOKENS = """unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []
  ELSE regexp_split_to_array(regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END)"""


def test_distinct_words_within_ten_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r["window_start"]: r for r in wordcount.distinct_words_approx(spark, tables).collect()}
    exact = duckdb_result(
        f"""SELECT time_bucket(INTERVAL 1 MINUTE, received_at)::TIMESTAMP AS w, count(*) AS n, count(DISTINCT word) AS d
            FROM (SELECT received_at, {TOKENS} AS word FROM line_feed) GROUP BY 1""",
        tables,
    )
    assert len(got) == len(exact)
    for _, e in exact.iterrows():
        g = got[e["w"].to_pydatetime()]
        assert g["n_tokens"] == e["n"]
        assert abs(g["n_words_est"] - e["d"]) <= 0.1 * e["d"]


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_channel_lag_quantiles_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r["channel"]: r for r in lines.channel_lag_quantiles_approx(spark, tables).collect()}
    lags = duckdb_result(
        "SELECT channel, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM line_feed", tables
    )
    for channel, group in lags.groupby("channel"):
        g = got[channel]
        values = [v for v in group["lag"] if not math.isnan(v)]
        assert g["n_lines"] == len(group)
        assert g["n_lagged"] == len(values)
        assert abs(g["max_s"] - max(values)) < 1e-6
        assert _rank_ok(values, g["p50_s"], 0.5)
        assert _rank_ok(values, g["p99_s"], 0.99)
