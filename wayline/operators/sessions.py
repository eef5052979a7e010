"""Sessions of activity: stretches of rows without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.ordered import prior_max, time_bucket

_BUCKET_SECONDS = 600


def merged_spans(spans: DataFrame, key: str, gap_seconds: float) -> DataFrame:
    """Unite ``spans(key, first, last)`` that less than the gap parts; a row may be a span of one moment.

    A busy key's spans are spread over time buckets, and only each bucket's latest
    times are scanned in order, so no task holds all of a key.
    """
    bucket, gap = time_bucket("first", _BUCKET_SECONDS), int(gap_seconds * 1_000_000)
    spans = spans.groupBy(key, "first").agg(F.max("last").alias("last"))
    spans = prior_max(spans, "last", ["first"], bucket, "before", keys=[key])
    begins = F.col("before").isNull() | (F.unix_micros("first") - F.unix_micros("before") >= gap)
    spans = prior_max(spans.withColumn("begin", F.when(begins, F.col("first"))), "begin", ["first"], bucket, "begun", keys=[key])
    return spans.groupBy(key, F.coalesce("begin", "begun").alias("first")).agg(F.max("last").alias("last"))


def rows_of_spans(rows: DataFrame, spans: DataFrame, key: str, time_col: str) -> DataFrame:
    """``rows`` that lie in one of the ``spans(key, first, last)``, with ``session_start`` and ``session_end``.

    Rows meet only the spans that touch their minute.
    """
    minutes = F.explode(F.sequence(time_bucket("first", 60), time_bucket("last", 60))).alias("_minute")
    touched = spans.select(key, F.col("first").alias("session_start"), F.col("last").alias("session_end"), minutes)
    placed = rows.withColumn("_minute", time_bucket(time_col, 60)).join(touched, [key, "_minute"])
    return placed.where(F.col(time_col).between(F.col("session_start"), F.col("session_end"))).drop("_minute")
