"""Word counts over the line feed, as streams that write each window when it closes.

Every job reads ``line_feed`` as a file stream with its declared schema.  Each
micro-batch lands its counts, and windows that have ended since the last one are
written to a table (see ``wayline.streaming.closing``).  A line counts whenever its
file arrives: if its window was written before, the window is written again.

Started again with the same ``run``, a job reads the files that have come since,
goes on with the windows that were open, and returns all windows so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.functions.render import tuple_line, word_count_line
from wayline.functions.text import split_space, split_whitespace
from wayline.operators.groups import GroupFunction, apply_groups
from wayline.operators.words import Splitter, tokens, window_seconds, word_counts
from wayline.plans.printed import printed
from wayline.session import run_dir
from wayline.sources.tables import read_line_feed, stream_line_feed, table_path
from wayline.streaming.closing import ClosingWindows
from wayline.streaming.runner import StreamRun, run_stream
from wayline.streaming.upsert import KeyedTable


def closing_counts(run: StreamRun, size: str, slide: str | None, splitter: Splitter, keys: tuple[str, ...] = (), delay: int = 0) -> ClosingWindows:
    """Word counts of lines per window of arrival time.

    A micro-batch lands one count for each word and slide, so a token is stored
    once, however many windows it falls in.
    """
    names = [*keys, "word"]
    columns = ", ".join([*(f"{x} STRING" for x in names), "count BIGINT"])

    def land(lines: DataFrame) -> DataFrame:
        return word_counts(lines, "received_at", slide or size, None, splitter, keys).select(F.col("window_start").alias("at"), *names, "count")

    def emit(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end", *names).agg(F.sum("count").alias("count"))

    return ClosingWindows(
        run, "received_at", "at", int(window_seconds(size)), int(window_seconds(slide or size)), land, f"at TIMESTAMP, {columns}",
        emit, f"window_start TIMESTAMP, window_end TIMESTAMP, {columns}", delay, dealt_by=names if slide else (),
    )


def _counts_job(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    size: str,
    slide: str | None,
    splitter: Splitter,
    keys: tuple[str, ...] = (),
    **options: StreamRun | int | None,
) -> DataFrame:
    run = options.get("run") or StreamRun.new(spark, name)
    lines = stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=options.get("max_files_per_trigger"))
    return closing_counts(run, size, slide, splitter, keys).replay(lines)


def wordcount_tumbling(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Whitespace-split words per 5-second tumbling window of arrival time."""
    return _counts_job(spark, tables_dir, "wordcount_tumbling", "5 seconds", None, split_whitespace, **options)


def wordcount_sliding(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Whitespace-split words per 5-second window sliding every second."""
    return _counts_job(spark, tables_dir, "wordcount_sliding", "5 seconds", "1 second", split_whitespace, **options)


def wordcount_tuple(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Space-split words per 5-second tumbling window of arrival time."""
    return _counts_job(spark, tables_dir, "wordcount_tuple", "5 seconds", None, split_space, **options)


def wordcount_by_channel(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Whitespace-split words per producer channel and 5-second window."""
    return _counts_job(
        spark, tables_dir, "wordcount_by_channel", "5 seconds", None, split_whitespace, ("channel",), **options
    )


def wordcount_sliding_hour(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Whitespace-split words per one-hour window sliding every minute."""
    return _counts_job(spark, tables_dir, "wordcount_sliding_hour", "1 hour", "1 minute", split_whitespace, **options)


def count_records(key: tuple, records: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A whole-window function: one row with the sum of the window's records."""
    yield (sum(sum(x.column("count").to_pylist()) for x in records),)


def wordcount_apply(
    spark: SparkSession, tables_dir: str, function: GroupFunction = count_records, columns: str = "count BIGINT",
    run: StreamRun | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Space-split words per 5-second window, each word's window handed to a function as a whole.

    ``function`` gets ``(window_start, window_end, word)`` and all records
    ``(count, line_id, position)`` of that word in that window, in the order of their lines.
    It returns any number of rows of ``columns``.
    """
    key = ["window_start", "window_end", "word"]

    def land(lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line_id", "value")

    def emit(rows: DataFrame) -> DataFrame:
        found = tokens(rows, split_space, keep=("window_start", "window_end", "line_id"), with_position=True)
        return apply_groups(found.select(*key, F.lit(1).cast("bigint").alias("count"), "line_id", "position"), key, function, columns, order=["line_id", "position"])

    # Lines are landed whole: a window's records are only made when it closes.
    windows = ClosingWindows(
        run or StreamRun.new(spark, "wordcount_apply"), "received_at", "received_at", 5, 5,
        land, "received_at TIMESTAMP, line_id BIGINT, value STRING",
        emit, f"window_start TIMESTAMP, window_end TIMESTAMP, word STRING, {columns}",
    )
    return windows.replay(stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger))


def _printed(counts: DataFrame, name: str, render: Callable) -> DataFrame:
    """``counts`` rendered as text lines, as a table and in a text folder."""
    lines = counts.select("window_start", "window_end", render("word", "count").alias("line"))
    return printed(lines, run_dir(counts.sparkSession, name), "line")


def wordcount_sliding_print(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Sliding 5 s / 1 s counts as ``word : count`` lines."""
    counts = _counts_job(spark, tables_dir, "wordcount_sliding_print", "5 seconds", "1 second", split_whitespace, **options)
    return _printed(counts, "wordcount_sliding_lines", word_count_line)


def wordcount_tuple_print(spark: SparkSession, tables_dir: str, **options: StreamRun | int | None) -> DataFrame:
    """Space-split 5 s tumbling counts as ``(word,count)`` lines."""
    counts = _counts_job(spark, tables_dir, "wordcount_tuple_print", "5 seconds", None, split_space, **options)
    return _printed(counts, "wordcount_tuple_lines", tuple_line)


def top_words_tumbling(spark: SparkSession, tables_dir: str, k: int = 10, **options: StreamRun | int | None) -> DataFrame:
    """The ``k`` most frequent whitespace-split words per 5-second window."""
    counts = _counts_job(spark, tables_dir, "top_words_tumbling", "5 seconds", None, split_whitespace, **options)
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "word", "count")


def trending_words(
    spark: SparkSession, tables_dir: str, k: int = 10, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per 5-second window, the ``k`` words whose count rose most against the window before.

    Windows are taken in pairs: ten seconds long, every five.  A pair is written when
    its second window closes.
    """
    run = run or StreamRun.new(spark, "trending_words")
    pairs = closing_counts(run, "10 seconds", "5 seconds", split_whitespace)

    def emit(rows: DataFrame) -> DataFrame:
        second = F.col("at") > F.col("window_start")
        counts = rows.groupBy("window_start", "window_end", "word").agg(
            F.sum(F.when(second, F.col("count")).otherwise(0)).alias("count"),
            F.sum(F.when(second, F.col("count")).otherwise(-F.col("count"))).alias("rise"),
        )
        order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("rise"), "word")
        return counts.where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    pairs.emit, pairs.result = emit, "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, word STRING, count BIGINT, rise BIGINT"
    found = pairs.replay(stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger))
    return found.withColumn("window_start", F.col("window_start") + F.make_dt_interval(secs=F.lit(5)))


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01, **options: StreamRun | int | None) -> DataFrame:
    """Per one-minute window: exact token count and a HyperLogLog++ estimate
    of distinct words (relative standard deviation ``rsd``)."""
    counts = _counts_job(spark, tables_dir, "distinct_words_approx", "1 minute", None, split_whitespace, **options)
    return counts.groupBy("window_start", "window_end").agg(
        F.sum("count").alias("n_tokens"), F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est")
    )


def heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01, **options: StreamRun | int | None) -> DataFrame:
    """Per one-minute window, every word holding more than ``share`` of the
    window's tokens, with its exact count."""
    counts = _counts_job(spark, tables_dir, "heavy_hitters_approx", "1 minute", None, split_whitespace, **options)
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("n_tokens"))
    hitters = counts.join(totals, "window_start").filter(F.col("count") > F.col("n_tokens") * share)
    return hitters.select("window_start", "window_end", "n_tokens", "word", F.col("count").alias("count_est"))


WORD_TOTALS_SCHEMA = "word STRING, count BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"


def word_totals_upsert(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running totals per whitespace-split word, merged into a table keyed by
    word after every micro-batch.

    The totals live in Spark's state store (update mode); each micro-batch
    hands over the words it changed with their new totals, which replace the
    table's rows for those words.  A snapshot is written per batch id, so a
    batch replayed after a restart is not merged twice.
    """
    run = run or StreamRun.new(spark, "word_totals_upsert")
    table = KeyedTable(spark, run.table, WORD_TOTALS_SCHEMA, ["word"])
    lines = stream_line_feed(spark, table_path(tables_dir, "line_feed"), max_files_per_trigger=max_files_per_trigger)
    totals = tokens(lines, split_whitespace).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch)

    run_stream(totals, run, "update", write)
    return table.snapshot()


def wordcount_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second arrival-time word count as a batch job over the stored
    feed, for backfills: the same rows as ``wordcount_tumbling`` without
    holding any window in streaming state."""
    lines = read_line_feed(spark, table_path(tables_dir, "line_feed"))
    return word_counts(lines, "received_at", "5 seconds", None, split_whitespace)
