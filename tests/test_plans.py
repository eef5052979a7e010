"""Physical plans: word counts stay in the JVM and scans read only the
columns and rows a job needs."""

from wayline.functions.text import split_whitespace
from wayline.operators.legs import next_departures, legs_for_routes
from wayline.operators.words import word_counts
from wayline.sources.tables import read_legs, read_line_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_has_no_python_and_combines_before_the_shuffle(spark, data_dir):
    lines = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet")
    plan = _plan(word_counts(lines, "received_at", "5 seconds", "1 second", split_whitespace))
    assert "Python" not in plan
    assert "partial_sum" in plan
    assert "channel" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]


def test_route_pointers_prune_columns(spark, data_dir):
    legs = read_legs(spark, f"{data_dir}/sf0.001/legs.parquet")
    plan = _plan(next_departures(legs_for_routes(legs), ["h"]))
    for scan in plan.split("FileScan")[1:]:
        schema = scan.split("ReadSchema: ")[1].split("\n")[0]
        assert "carrier" not in schema and "recorded_at" not in schema
    assert "Python" not in plan


def test_sliding_counts_shuffle_panes_not_windows(spark, data_dir):
    lines = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet")
    plan = _plan(word_counts(lines, "received_at", "5 seconds", "1 second", split_whitespace))
    # Plans are printed from the result down: rows are repeated for their windows after the last shuffle.
    assert plan.index("posexplode") < plan.index("Exchange")
    assert "Expand" not in plan
