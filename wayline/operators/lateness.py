"""Exact per-line lateness in arrival order, the rule behind event-time jobs.

A line's watermark is the largest producer stamp among lines that arrived
before it, minus a delay.  Spark's own watermark advances once per
micro-batch, so it judges a line against fewer earlier lines; applying this
exact rule first and Spark's watermark after it drops exactly what the rule
drops, whatever the micro-batch cuts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.ordered import prior_max, time_bucket, window_start
from wayline.operators.words import window_seconds

LATE = "late"
NO_EVENT_TIME = "no_event_time"


def mark_late_lines(
    lines: DataFrame,
    window: str = "5 seconds",
    delay_seconds: int = 10,
    carried_max: dt.datetime | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``max_before`` (largest earlier ``event_time``), ``watermark``,
    ``window_start`` and ``reason`` (``no_event_time``, ``late`` or null)
    to lines ordered by ``(received_at, line_id)``.

    ``carried_max`` is the largest stamp of lines processed before
    ``lines`` (earlier micro-batches).
    """
    with_max = prior_max(
        lines,
        "event_time",
        ["received_at", "line_id"],
        time_bucket("received_at", bucket_seconds),
        "max_before",
    )
    if carried_max is not None:
        with_max = with_max.withColumn(
            "max_before", F.greatest("max_before", F.lit(carried_max).cast("timestamp"))
        )
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    size = F.make_dt_interval(secs=F.lit(window_seconds(window)))
    marked = (
        with_max.withColumn("watermark", F.col("max_before") - delay)
        .withColumn("window_start", window_start("event_time", window_seconds(window)))
        .withColumn("_window_end", F.col("window_start") + size)
    )
    reason = (
        F.when(F.col("event_time").isNull(), F.lit(NO_EVENT_TIME))
        .when(F.col("_window_end") <= F.col("watermark"), F.lit(LATE))
    )
    return marked.withColumn("reason", reason).drop("_window_end")
