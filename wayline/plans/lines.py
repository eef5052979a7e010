"""Batch jobs over the line feed: token arrays, token occurrences, the
per-channel validation report and arrival-lag quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import split_space, split_whitespace
from wayline.operators.words import tokens
from wayline.sources.tables import read_line_feed, table_path


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's tokens under both rules: every ASCII whitespace
    character, and the space only."""
    lines = read_line_feed(spark, table_path(tables_dir, "line_feed"))
    return lines.select(
        "line_id",
        split_whitespace("value").alias("tokens_ws"),
        split_space("value").alias("tokens_space"),
    )


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace-split token, with its position in the line."""
    lines = read_line_feed(spark, table_path(tables_dir, "line_feed"))
    return tokens(lines, split_whitespace, keep=("line_id", "received_at", "channel"), with_position=True).select(
        "line_id", "position", "word", "received_at", "channel"
    )


# Characters that look like spaces but are not ASCII whitespace:
# no-break space, ideographic space, byte-order mark.
OTHER_SPACES = "\u00a0\u3000\ufeff"
_WS = "[ \\t\\n\\x0B\\f\\r]"


def line_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report per producer channel.

    Resent lines are found by grouping lines on ``(channel, event_time,
    value)``: every line of a group after the first is a resend.  All the
    line checks depend only on ``value`` and ``event_time``, so they are
    computed once per group and weighted by its size; the second aggregation
    is per channel and is combined map-side, so a busy channel costs no more
    than a quiet one.
    """
    lines = read_line_feed(spark, table_path(tables_dir, "line_feed"))
    groups = lines.groupBy("channel", "event_time", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")
    blank = (v != "") & v.rlike(f"^{_WS}+\\z")

    def flag(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    return groups.groupBy("channel").agg(
        F.sum(n).cast("bigint").alias("n_lines"),
        flag(v == "").alias("n_empty"),
        flag(blank).alias("n_blank"),
        flag(v.contains("\t")).alias("n_tab"),
        flag(~blank & (v != "") & (v.rlike(f"^{_WS}") | v.rlike(f"{_WS}\\z"))).alias("n_edge_space"),
        flag(v.rlike("[" + OTHER_SPACES + "]")).alias("n_other_space"),
        flag(F.col("event_time").isNull()).alias("n_no_event_time"),
        F.sum(n - 1).cast("bigint").alias("n_resent"),
        F.max(F.char_length(v)).cast("bigint").alias("max_chars"),
    )


def channel_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per channel, arrival lag (``received_at - event_time`` in seconds)
    quantiles from mergeable quantile summaries (rank error about
    ``1 / accuracy``), with the exact maximum."""
    lines = read_line_feed(spark, table_path(tables_dir, "line_feed"))
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    agg = lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(lag).alias("n_lagged"),
        q.alias("q"),
        F.max(lag).alias("max_s"),
    )
    return agg.select(
        "channel", "n_lines", "n_lagged",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p99_s"),
        F.col("max_s").cast("double"),
    )
