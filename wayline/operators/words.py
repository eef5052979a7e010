"""Tokens and windowed word counts.

All operators here accept batch and streaming DataFrames alike.  Counting is
a hash aggregation with a partial (map-side) step before the shuffle, so a
frequent word or a busy channel is combined inside each task before it
crosses the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.text import split_whitespace

Splitter = Callable[[Column], Column]


def tokens(
    lines: DataFrame,
    splitter: Splitter = split_whitespace,
    keep: Sequence[str] = ("received_at",),
    with_position: bool = False,
    value_col: str = "value",
) -> DataFrame:
    """One row per token of every line: ``keep`` columns, optional
    ``position`` (0-based) and ``word``.  A line whose split is empty has no
    rows; the empty token is a word."""
    cols = [F.col(c) for c in keep]
    arr = splitter(F.col(value_col))
    if with_position:
        return lines.select(*cols, F.posexplode(arr).alias("position", "word")).withColumn(
            "position", F.col("position").cast("int")
        )
    return lines.select(*cols, F.explode(arr).alias("word"))


def window_seconds(duration: str) -> float:
    """Seconds in a duration such as ``'5 seconds'`` or ``'1 hour'``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(amount) * scale


def window_counts(
    rows: DataFrame,
    time_col: str,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = ("word",),
    weight: Column | None = None,
) -> DataFrame:
    """Count rows per time window and ``keys``.

    Windows are ``[start, start + size)`` aligned to the Unix epoch, every
    ``slide`` (tumbling when ``slide`` is None).  Returns ``window_start,
    window_end, *keys, count``; a key with no rows in a window has no row.

    Sliding windows are counted in two steps: first per slide-sized pane,
    then the panes are summed into the windows that contain them.  In a batch,
    the sums run over each key's panes in order, so what is shuffled, sorted and
    spilled is one row per pane, however many windows hold it.
    """
    n = F.lit(1) if weight is None else weight
    if slide is None or window_seconds(slide) == window_seconds(size):
        grouped = rows.groupBy(F.window(time_col, size).alias("w"), *keys).agg(
            F.sum(n).cast("bigint").alias("count")
        )
    else:
        if window_seconds(size) % window_seconds(slide):
            raise ValueError("window size must be a multiple of the slide")
        panes = rows.groupBy(F.window(time_col, slide).alias("pane"), *keys).agg(
            F.sum(n).cast("bigint").alias("n")
        )
        if not rows.isStreaming:
            return _sliding_sums(panes, int(window_seconds(size) / window_seconds(slide)), slide, keys)
        grouped = panes.groupBy(
            F.window(F.window_time("pane"), size, slide).alias("w"), *keys
        ).agg(F.sum("n").cast("bigint").alias("count"))
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        "count",
    )


def _sliding_sums(panes: DataFrame, n_panes: int, slide: str, keys: Sequence[str]) -> DataFrame:
    """Sum ``panes(pane, *keys, n)`` over every window of ``n_panes`` panes that holds one.

    Each window is given by the last pane in it: the one whose successor lies behind its end.
    """
    step = int(window_seconds(slide) * 1_000_000)
    start = F.unix_micros("pane.start")
    order = Window.partitionBy(*keys).orderBy("_pane")
    sums = [F.sum("n").over(order.rangeBetween(-i, 0)) for i in range(n_panes)]
    summed = panes.withColumn("_pane", F.floor(start / step).cast("bigint")).select(
        *keys, start.alias("_start"), (F.lead("_pane").over(order) - F.col("_pane")).alias("_gap"), F.array(*sums).alias("_sums")
    )
    windows = summed.select(*keys, "_start", "_gap", F.posexplode("_sums").alias("_before", "count"))
    first = F.col("_start") - F.col("_before") * step
    return windows.where(F.col("_gap").isNull() | (F.col("_gap") + F.col("_before") >= n_panes)).select(
        F.timestamp_micros(first).alias("window_start"), F.timestamp_micros(first + n_panes * step).alias("window_end"), *keys, "count"
    )


def word_counts(
    lines: DataFrame,
    time_col: str = "received_at",
    size: str = "5 seconds",
    slide: str | None = None,
    splitter: Splitter = split_whitespace,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Word counts per window: ``window_start, window_end, *keys, word,
    count``.  The jobs' defaults are 5-second tumbling windows of arrival
    time over whitespace tokens."""
    toks = tokens(lines, splitter, keep=(time_col, *keys))
    return window_counts(toks, time_col, size, slide, keys=(*keys, "word"))


def window_reduce(
    rows: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str],
    value: Column,
    merge: Callable[[Column, Column], Column],
    slide: str | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Combine the ``value`` of each key's rows in a window pairwise with
    ``merge``, which must be associative and commutative (rows meet in no
    fixed order after a shuffle).  Returns ``window_start, window_end,
    *keys, value``.  Null values are left out; a group of nulls gives null.

    Rows are spread over ``salt_buckets`` sub-groups by a hash of the whole
    row; each sub-group is reduced, then the partial results are reduced, so
    a key holding a large share of a window is still split over tasks.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salt_buckets)))

    def fold(values: Column) -> Column:
        return F.aggregate(F.slice(values, 2, F.size(values)), F.get(values, F.lit(0)), merge)

    parts = salted.groupBy(win.alias("w"), *keys, "_salt").agg(F.collect_list(value).alias("_values"))
    parts = parts.select("w", *keys, fold(F.col("_values")).alias("_partial"))
    whole = parts.groupBy("w", *keys).agg(F.collect_list("_partial").alias("_values"))
    return whole.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        fold(F.col("_values")).alias("value"),
    )
