"""Streams that keep one line of each group of the line feed.

Each micro-batch lands the lines it would keep, and readers choose again among
those.  Choosing twice gives the same lines as choosing once from all, so files
may come in any order, no state has to be held, and a run that is started again
with the same ``run`` goes on with the files that have come since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.ordered import window_start
from wayline.operators.pairwise import PairFunction, combine, combine_sliding
from wayline.sources.tables import LINE_FEED_SCHEMA, stream_line_feed, table_path
from wayline.streaming.batches import read_batches, write_batch
from wayline.streaming.closing import ClosingWindows
from wayline.streaming.runner import StreamRun, run_stream

WINDOW_SECONDS = 5


def greatest_line(lines: DataFrame, keys: Sequence[str | Column], rank: Column) -> DataFrame:
    """The whole line with the greatest ``rank`` for each value of ``keys``; nulls equal each other."""
    return lines.groupBy(*keys).agg(F.max_by(F.struct(*lines.columns), rank).alias("line")).select("line.*")


def _kept(
    spark: SparkSession, tables_dir: str, name: str, keys: Sequence[str | Column], rank: Column,
    run: StreamRun | None, max_files_per_trigger: int | None,
) -> DataFrame:
    run = run or StreamRun.new(spark, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(greatest_line(batch, keys, rank), run.table, batch_id)

    lines = stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger)
    run_stream(lines, run, foreach_batch=write)
    return greatest_line(read_batches(spark, run.table, LINE_FEED_SCHEMA), keys, rank)


def lines_without_resends(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed without lines that a producer sent again: of equal ``channel``,
    ``event_time`` and ``value``, the line that arrived first."""
    earliest = F.struct(-F.unix_micros("received_at"), -F.col("line_id"))
    return _kept(spark, tables_dir, "lines_without_resends", ["channel", "event_time", "value"], earliest, run, max_files_per_trigger)


LINE_COLUMNS = "line_id BIGINT, event_time TIMESTAMP, value STRING"


def latest_line_by_channel(
    spark: SparkSession, tables_dir: str, merge: PairFunction | None = None, run: StreamRun | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each producer's newest line per 5-second window of arrival time, written when the window closes.

    The newest has the greatest ``event_time`` (a null is older than any), then
    the greatest ``line_id``.  Another ``merge`` of two lines ``(line_id, event_time,
    value)`` into one keeps, or makes, another line.
    """

    def thin(lines: DataFrame, keys: list[str]) -> DataFrame:
        if merge is not None:
            return combine(lines, keys, merge)
        newest = F.max_by(F.struct("line_id", "event_time", "value"), F.struct("event_time", "line_id"))
        return lines.groupBy(*keys).agg(newest.alias("line")).select(*keys, "line.*")

    def land(lines: DataFrame) -> DataFrame:
        return thin(lines.select(window_start("received_at", WINDOW_SECONDS).alias("at"), "channel", "line_id", "event_time", "value"), ["at", "channel"])

    windows = ClosingWindows(
        run or StreamRun.new(spark, "latest_line_by_channel"), "received_at", "at", WINDOW_SECONDS, WINDOW_SECONDS,
        land, f"at TIMESTAMP, channel STRING, {LINE_COLUMNS}", lambda rows: thin(rows.drop("at"), ["window_start", "window_end", "channel"]),
        f"window_start TIMESTAMP, window_end TIMESTAMP, channel STRING, {LINE_COLUMNS}",
    )
    return windows.replay(stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger))


def most_delayed(one: tuple, other: tuple) -> tuple:
    """Of two ``(line_id, lag_us)``, that with the greater lag; of equal ones the smaller id."""
    return max(one, other, key=lambda x: (x[1], -x[0]))


def worst_lag_sliding_hour(
    spark: SparkSession, tables_dir: str, merge: PairFunction = most_delayed, run: StreamRun | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each producer's most delayed line of the last hour, for every minute.

    A line's lag is its arrival less its producer's stamp; lines without a stamp have
    none.  Lines are merged once a minute, and the minutes of an hour by running
    results, so another ``merge`` of ``(line_id, lag_us)`` needn't have an inverse.
    """

    def land(lines: DataFrame) -> DataFrame:
        lag = F.unix_micros("received_at") - F.unix_micros("event_time")
        minute = window_start("received_at", 60).alias("at")
        return combine(lines.where("event_time IS NOT NULL").select(minute, "channel", "line_id", lag.alias("lag_us")), ["at", "channel"], merge)

    def emit(rows: DataFrame) -> DataFrame:
        return combine_sliding(combine(rows, ["at", "channel"], merge), ["channel"], "at", 3600, 60, merge)

    columns = "channel STRING, line_id BIGINT, lag_us BIGINT"
    windows = ClosingWindows(
        run or StreamRun.new(spark, "worst_lag_sliding_hour"), "received_at", "at", 3600, 60, land, f"at TIMESTAMP, {columns}",
        emit, f"window_start TIMESTAMP, window_end TIMESTAMP, {columns}", slides=True,
    )
    found = windows.replay(stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger))
    return found.select("window_start", "window_end", "channel", "line_id", (F.col("lag_us") / 1_000_000).alias("lag_s"))
