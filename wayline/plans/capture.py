"""Text lines captured from live sockets, and words counted over them.

A capture stores what sockets deliver, read by read.  ``socket_capture`` turns those
reads into lines as they come.  Text that no line feed has finished yet is carried
to the next micro-batch.  The lines have the line feed's columns, so every word
count takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.text import split_whitespace
from wayline.operators.reads import LINE_PIECES, PLACE_BITS, lines_and_rests
from wayline.plans.wordcount import closing_counts
from wayline.sources.tables import LINE_FEED_SCHEMA, stream_table, table_path
from wayline.streaming.batches import last_batch, read_batches, write_batch
from wayline.streaming.runner import StreamRun, run_stream

SOCKET_READS_SCHEMA = "read_id BIGINT, conn_id BIGINT, received_at TIMESTAMP, data STRING"


def _as_feed(lines: DataFrame) -> DataFrame:
    """Captured lines with the line feed's columns; a socket gives no producer stamp."""
    return lines.select(
        "line_id", F.concat(F.lit("connection:"), F.col("conn_id")).alias("channel"), "received_at",
        F.lit(None).cast("timestamp").alias("event_time"), "value",
    )


class LineCapture:
    """Turns a stream of reads into a table of lines.

    Reads of one connection must come in the order of their ids, within a
    micro-batch in any order.
    """

    def __init__(self, spark: SparkSession, run: StreamRun) -> None:
        self.spark, self.run, self.rests = spark, run, f"{run.root}/rests"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        before = last_batch(self.spark, self.rests, LINE_PIECES, before=batch_id)
        lines, rests = lines_and_rests(batch.select(*before.columns).unionByName(before))
        write_batch(_as_feed(lines), self.run.table, batch_id)
        write_batch(rests, self.rests, batch_id)

    def lines(self) -> DataFrame:
        """All finished lines."""
        return read_batches(self.spark, self.run.table, LINE_FEED_SCHEMA)

    def unfinished(self) -> DataFrame:
        """What connections have sent behind their last line feed."""
        rests = last_batch(self.spark, self.rests, LINE_PIECES)
        # A place of its own: the read may also have ended lines.
        place = F.lit((1 << PLACE_BITS) - 1)
        return _as_feed(rests.select((F.shiftleft("read_id", PLACE_BITS) + place).alias("line_id"), "conn_id", "received_at", F.col("data").alias("value")))


def _captured(spark: SparkSession, tables_dir: str, run: StreamRun, max_files_per_trigger: int | None) -> LineCapture:
    capture = LineCapture(spark, run)
    reads = stream_table(spark, table_path(tables_dir, "socket_reads"), SOCKET_READS_SCHEMA, max_files_per_trigger)
    run_stream(reads, run, foreach_batch=capture.write)
    return capture


def socket_capture(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All lines of the captured connections, with the line feed's columns.

    A connection that ended without a line feed has its last text as a line, too;
    a run that goes on later completes that line instead.
    """
    capture = _captured(spark, tables_dir, run or StreamRun.new(spark, "socket_capture"), max_files_per_trigger)
    return capture.lines().unionByName(capture.unfinished())


def wordcount_socket(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Whitespace-split words of captured lines per 5-second window of arrival.

    A second stream reads the lines that the capture writes.  Text behind a
    connection's last line feed isn't counted until the line is finished.
    """
    run = run or StreamRun.new(spark, "wordcount_socket")
    _captured(spark, tables_dir, StreamRun(f"{run.root}/capture"), max_files_per_trigger)
    lines = stream_table(spark, f"{run.root}/capture/table", LINE_FEED_SCHEMA)
    return closing_counts(StreamRun(f"{run.root}/counts"), "5 seconds", None, split_whitespace).replay(lines)
