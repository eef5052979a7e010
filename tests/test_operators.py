"""Smaller operators: records in list order, last stop and count, and the
pairwise window reduce against a plain sum."""

import datetime as dt

from pyspark.sql import functions as F

from wayline.functions.render import last_stop_and_count
from wayline.operators.words import window_reduce, word_counts
from wayline.sources.records import from_records
from wayline.sources.tables import read_line_feed


def test_from_records_keeps_list_order(spark):
    rows = [(1, "a", "b"), (1, "b", "c"), (2, "x", None)]
    df = from_records(spark, rows, "prod_id BIGINT, src STRING, dst STRING")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(*r, i) for i, r in enumerate(rows)]


def test_last_stop_and_count(spark):
    legs = "array<struct<src:string,dst:string>>"
    df = spark.createDataFrame(
        [([("a", "b"), ("b", "c")],), ([],), ([("b", None)],)], f"legs {legs}"
    )
    got = [tuple(r["s"]) for r in df.select(last_stop_and_count(F.col("legs")).alias("s")).collect()]
    assert got == [("c", 2), ("", 0), (None, 1)]


def test_window_reduce_equals_sum(spark, data_dir):
    lines = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet")
    from wayline.operators.words import tokens

    toks = tokens(lines, keep=("received_at", "line_id"), with_position=True)
    reduced = window_reduce(
        toks, "received_at", "5 seconds", ["word"], F.lit(1).cast("bigint"), lambda a, b: a + b
    ).withColumnRenamed("value", "count")
    plain = word_counts(lines)
    assert reduced.exceptAll(plain).count() == 0 and plain.exceptAll(reduced).count() == 0


def test_window_reduce_keeps_the_largest(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(seconds=s), "k", v) for s, v in [(0, 3), (1, 9), (2, 4), (6, 1)]]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, key STRING, v BIGINT")
    out = window_reduce(df, "ts", "5 seconds", ["key"], F.col("v"), lambda a, b: F.greatest(a, b))
    assert sorted((r["window_start"], r["value"]) for r in out.collect()) == [(t0, 9), (t0 + dt.timedelta(seconds=5), 1)]


def test_window_reduce_of_nulls_only(spark):
    rows = spark.sql("SELECT timestamp'2025-01-01' AS ts, k, CAST(v AS INT) AS v FROM VALUES ('a', NULL), ('a', NULL), ('b', 3), ('b', NULL), ('b', 3) AS t(k, v)")
    found = window_reduce(rows, "ts", "5 seconds", ["k"], F.col("v"), lambda a, b: a * b)
    assert {x.k: x.value for x in found.collect()} == {"a": None, "b": 9}
