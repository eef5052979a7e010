"""Producers' sessions of activity, each described once, after it has ended.

Every micro-batch lands its lines and unites their times with the sessions that are
still open.  A session that no later line can reach is closed, and only then are its
lines read again and handed on as a whole.  Open sessions are carried on as a first
and a last time.

A line that comes later than ``newest arrival - delay`` may belong to a session that
was closed, or bridge two of them.  Then that producer's sessions are found again
from all its lines, and the new ones replace what was written for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import split_space
from wayline.operators.groups import GroupFunction, apply_groups
from wayline.operators.sessions import merged_spans, rows_of_spans
from wayline.session import glob_exists
from wayline.sources.tables import stream_line_feed, table_path
from wayline.streaming.batches import carried_before, carry, last_batch, read_batches, write_batch
from wayline.streaming.runner import StreamRun, run_stream

GAP_SECONDS = 5
_KEY = ["channel", "session_start", "session_end"]
_LINES = "channel STRING, received_at TIMESTAMP, line_id BIGINT, value STRING"
_SPANS = "channel STRING, first TIMESTAMP, last TIMESTAMP"
DESCRIPTION = "n_lines BIGINT, n_tokens BIGINT, n_words BIGINT, top_word STRING"


def described(lines: DataFrame) -> DataFrame:
    """Lines, tokens, different words and the most frequent word of each session.

    Words are counted before sessions are put together, so a long session is never in one task.
    """
    words = lines.select(*_KEY, F.explode(split_space("value")).alias("word")).groupBy(*_KEY, "word").agg(F.count("*").alias("n"))
    # Of equally frequent words the first one by code points.
    per_word = words.groupBy(*_KEY).agg(
        F.sum("n").alias("n_tokens"), F.count("*").alias("n_words"), F.min_by("word", F.struct(-F.col("n"), F.col("word"))).alias("top_word")
    )
    counted = lines.groupBy(*_KEY).agg(F.count("*").alias("n_lines")).join(per_word, _KEY, "left")
    return counted.select(*_KEY, "n_lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_tokens", "n_words")], "top_word")


class Sessions:
    def __init__(self, spark: SparkSession, run: StreamRun, emit: Callable[[DataFrame], DataFrame], columns: str, delay: int = 0) -> None:
        self.spark, self.run, self.emit, self.delay = spark, run, emit, delay * 1_000_000
        self.result = f"channel STRING, session_start TIMESTAMP, session_end TIMESTAMP, {columns}"
        self.landed, self.open, self.again = (f"{run.root}/{x}" for x in ("landed", "open", "again"))

    def _lines(self, spans: DataFrame) -> DataFrame:
        return self.emit(rows_of_spans(read_batches(self.spark, self.landed, _LINES), spans, "channel", "received_at"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        before = carried_before(spark, self.run.root, batch_id)
        write_batch(batch.select("channel", "received_at", "line_id", "value"), self.landed, batch_id)
        lines = last_batch(spark, self.landed, _LINES, before=batch_id + 1)
        newest = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
        ended = max((x for x in (before, None if newest is None else newest - self.delay) if x is not None), default=None)

        moments = lambda x: x.select("channel", F.col("received_at").alias("first"), F.col("received_at").alias("last"))
        spans = moments(lines).unionByName(last_batch(spark, self.open, _SPANS, before=batch_id))
        if before is not None:
            late = lines.where(F.unix_micros("received_at") < F.lit(before)).select("channel").distinct()
            write_batch(late, self.again, batch_id)
            late = last_batch(spark, self.again, "channel STRING", before=batch_id + 1)
            if not late.isEmpty():
                all_of_late = read_batches(spark, self.landed, _LINES).join(late, "channel", "left_semi")
                spans = spans.join(late, "channel", "left_anti").unionByName(moments(all_of_late))
        sessions = merged_spans(spans, "channel", GAP_SECONDS).withColumn("over", F.lit(ended) - F.unix_micros("last") >= GAP_SECONDS * 1_000_000)
        write_batch(sessions, f"{self.run.root}/sessions", batch_id)
        sessions = last_batch(spark, f"{self.run.root}/sessions", f"{_SPANS}, over BOOLEAN", before=batch_id + 1)
        write_batch(self._lines(sessions.where("over").drop("over")), self.run.table, batch_id)
        write_batch(sessions.where("NOT coalesce(over, false)").drop("over"), self.open, batch_id)
        carry(spark, self.run.root, batch_id, ended, "BIGINT")

    def found(self) -> DataFrame:
        """All closed sessions in their newest form, and those still open."""
        spark = self.spark
        still_open = self._lines(last_batch(spark, self.open, _SPANS))
        if not glob_exists(spark, f"{self.run.table}/batch=*/_SUCCESS"):
            return still_open
        closed = spark.read.schema(f"{self.result}, batch BIGINT").option("basePath", self.run.table).parquet(f"{self.run.table}/batch=*")
        if glob_exists(spark, f"{self.again}/batch=*/_SUCCESS"):
            newer = spark.read.schema("channel STRING, batch BIGINT").option("basePath", self.again).parquet(f"{self.again}/batch=*")
            newer = newer.groupBy("channel").agg(F.max("batch").alias("newest"))
            closed = closed.join(newer, "channel", "left").where("newest IS NULL OR batch >= newest")
        return closed.select(still_open.columns).unionByName(still_open)


def channel_sessions(
    spark: SparkSession, tables_dir: str, function: GroupFunction | None = None, columns: str = DESCRIPTION,
    run: StreamRun | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each producer's sessions: a line 5 seconds or more after the one before begins a new one.

    Another ``function`` gets ``(channel, session_start, session_end)`` and all lines
    ``(received_at, line_id, value)`` of a session in order, and returns any number of
    rows of ``columns``.
    """
    emit = described
    if function is not None:
        emit = lambda lines: apply_groups(lines, _KEY, function, columns, order=["received_at", "line_id"])
    sessions = Sessions(spark, run or StreamRun.new(spark, "channel_sessions"), emit, columns)
    lines = stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger)
    run_stream(lines, sessions.run, foreach_batch=sessions.write)
    return sessions.found()
