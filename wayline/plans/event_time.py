"""Word counts by producer time (``event_time``) with late lines set aside.

Two chained streams:

1. ``mark`` reads the line feed and, per micro-batch, computes each line's
   exact watermark: the largest ``event_time`` among lines that arrived
   before it (earlier micro-batches included, carried as one value per
   batch), minus the delay.  It writes every line with its verdict to a
   table; the lines it skips form the side output.
2. ``count`` reads that table as a stream, keeps the accepted lines and writes each
   window once, when the same watermark has passed its end.

Started again with the same ``run``, both go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import split_whitespace
from wayline.operators.lateness import mark_late_lines
from wayline.operators.ordered import window_start
from wayline.sources.tables import stream_line_feed, stream_table, table_path
from wayline.streaming.batches import carried_before, carry, read_batches, write_batch
from wayline.streaming.closing import ClosingWindows
from wayline.streaming.runner import StreamRun, run_stream

MARKED_SCHEMA = (
    "line_id BIGINT, channel STRING, received_at TIMESTAMP, event_time TIMESTAMP, value STRING, "
    "max_before TIMESTAMP, watermark TIMESTAMP, window_start TIMESTAMP, reason STRING"
)
LATE_LINES_COLUMNS = ["line_id", "channel", "received_at", "event_time", "reason", "window_start", "watermark"]


def mark_stream(
    spark: SparkSession,
    line_feed_path: str,
    run: StreamRun,
    window: str = "5 seconds",
    delay_seconds: int = 10,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Run the marking stream over the line feed; returns its run (table of
    lines with ``reason`` and ``watermark``)."""
    run = StreamRun(f"{run.root}/marked")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        carried = carried_before(spark, run.root, batch_id)
        marked = mark_late_lines(batch, window, delay_seconds, carried)
        write_batch(marked.select(*[f.split()[0] for f in MARKED_SCHEMA.split(", ")]), run.table, batch_id)
        batch_max = batch.agg(F.max("event_time").alias("m")).first()["m"]
        values = [v for v in (carried, batch_max) if v is not None]
        newest = max(values) if values else None
        carry(spark, run.root, batch_id, newest)
        batch.unpersist()

    run_stream(stream_line_feed(spark, line_feed_path, max_files_per_trigger=max_files_per_trigger), run, "append", write)
    return run


def count_stream(spark: SparkSession, run: StreamRun, size: int, slide: int, delay_seconds: int) -> DataFrame:
    """Count words per window of ``event_time`` from the marked table, as a
    stream; a line counts only in windows that end after its watermark."""

    def land(lines: DataFrame) -> DataFrame:
        at = window_start("event_time", slide)
        # A line that came when some of its windows were closed is counted apart.
        missed = window_start("watermark", slide)
        missed = F.when(F.unix_micros(missed) - F.unix_micros(at) >= slide * 1_000_000, missed)
        found = lines.where("event_time IS NOT NULL").select(at.alias("at"), missed.alias("missed"), F.explode(split_whitespace("value")).alias("word"))
        return found.groupBy("at", "missed", "word").agg(F.count("*").alias("count"))

    def emit(rows: DataFrame) -> DataFrame:
        open_then = rows.where("missed IS NULL OR window_end > missed")
        return open_then.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))

    windows = ClosingWindows(
        StreamRun(f"{run.root}/counts"), "event_time", "at", size, slide, land, "at TIMESTAMP, missed TIMESTAMP, word STRING, count BIGINT",
        emit, "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT", delay_seconds,
        dealt_by=("word",) if slide < size else (),
    )
    return windows.replay(stream_table(spark, f"{run.root}/marked/table", MARKED_SCHEMA))


def wordcount_event_time(
    spark: SparkSession, tables_dir: str, delay_seconds: int = 10, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Whitespace-split words per 5-second tumbling window of producer time,
    skipping lines without a stamp and lines whose window had closed."""
    run = run or StreamRun.new(spark, "wordcount_event_time")
    mark_stream(spark, table_path(tables_dir, "line_feed"), run, "5 seconds", delay_seconds, max_files_per_trigger)
    return count_stream(spark, run, 5, 5, delay_seconds)


def wordcount_sliding_event_time(
    spark: SparkSession, tables_dir: str, delay_seconds: int = 10, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Whitespace-split words per 5-second window sliding every second by
    producer time; a line counts only in its windows still open on arrival."""
    run = run or StreamRun.new(spark, "wordcount_sliding_event_time")
    mark_stream(spark, table_path(tables_dir, "line_feed"), run, "5 seconds", delay_seconds, max_files_per_trigger)
    return count_stream(spark, run, 5, 1, delay_seconds)


def late_lines(
    spark: SparkSession, tables_dir: str, delay_seconds: int = 10, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines the event-time word count skips, with the reason, from the
    table that the marking stream writes."""
    run = run or StreamRun.new(spark, "late_lines")
    marked = mark_stream(spark, table_path(tables_dir, "line_feed"), run, "5 seconds", delay_seconds, max_files_per_trigger)
    table = read_batches(spark, marked.table, MARKED_SCHEMA)
    return table.filter(F.col("reason").isNotNull()).select(*LATE_LINES_COLUMNS)
