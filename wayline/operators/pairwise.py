"""Rows combined two at a time by a caller's function, per group and over sliding windows.

The function must be associative and commutative; it needn't have an inverse.  No
list of a group's rows is ever made.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from wayline.operators.groups import apply_groups

# Combines the values of two rows into those of one.
PairFunction = Callable[[tuple, tuple], tuple]


def _rows(records: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in records:
        yield from zip(*(x.to_pylist() for x in batch.columns))


def _columns(rows: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*names).schema)


def combine(rows: DataFrame, keys: Sequence[str], merge: PairFunction) -> DataFrame:
    """One row for each value of ``keys``, its other columns merged pairwise.

    Rows that meet in a batch are merged before the shuffle, so a key that holds many
    rows sends few.  ``merge`` gets the other columns as tuples, in their order.
    """
    values = [x for x in rows.columns if x not in keys]
    rows, n_keys = rows.select(*keys, *values), len(keys)

    def within(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged: dict[tuple, tuple] = {}
            for row in _rows([batch]):
                key, value = row[:n_keys], row[n_keys:]
                merged[key] = merge(merged[key], value) if key in merged else value
            made = zip(*((*key, *value) for key, value in merged.items())) if merged else ([] for _ in batch.schema)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(made, batch.schema)], schema=batch.schema)

    def across(key: tuple, records: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        yield reduce(merge, _rows(records))

    return apply_groups(rows.mapInArrow(within, rows.schema), keys, across, _columns(rows, values))


class _Queue:
    """Merged value of a queue: a constant number of merges for each item that passes."""

    def __init__(self, merge: PairFunction) -> None:
        # ``front`` holds running results up to the newest item when it was filled, ``back`` the items since.
        self.merge, self.front, self.back, self.newest = merge, [], [], None

    def push(self, at: int, value: tuple) -> None:
        self.back.append((at, value))
        self.newest = value if self.newest is None else self.merge(self.newest, value)

    def drop_before(self, at: int) -> None:
        while True:
            while self.front and self.front[-1][0] < at:
                self.front.pop()
            if self.front or not self.back or self.back[0][0] >= at:
                return
            running = None
            for place, value in reversed(self.back):
                running = value if running is None else self.merge(value, running)
                self.front.append((place, running))
            self.back, self.newest = [], None

    def value(self) -> tuple | None:
        if self.front and self.newest is not None:
            return self.merge(self.front[-1][1], self.newest)
        return self.front[-1][1] if self.front else self.newest


def combine_sliding(panes: DataFrame, keys: Sequence[str], at: str, size: int, slide: int, merge: PairFunction) -> DataFrame:
    """Merge each key's panes over windows of ``size`` seconds that begin every ``slide`` seconds.

    ``panes`` has at most one row for each key and slide, which begins at the timestamp
    ``at``.  Returns ``window_start, window_end, *keys`` and the merged columns for each
    window with a pane.
    """
    values = [x for x in panes.columns if x not in keys and x != at]
    n, epoch, step = size // slide, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(seconds=slide)
    length = dt.timedelta(seconds=size)

    def slide_over(key: tuple, records: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        queue, last = _Queue(merge), None

        def windows(until: int | None) -> Iterator[tuple]:
            """Windows whose newest pane is ``last`` or later, but before ``until``."""
            for end in range(last, last + n if until is None else min(until, last + n)):
                queue.drop_before(end - n + 1)
                start = epoch + (end - n + 1) * step
                yield start, start + length, *queue.value()

        for time, *value in _rows(records):
            pane = (time - epoch) // step
            if last is not None:
                yield from windows(pane)
            queue.drop_before(pane - n + 1)
            queue.push(pane, tuple(value))
            last = pane
        yield from windows(None)

    columns = f"window_start TIMESTAMP, window_end TIMESTAMP, {_columns(panes, values)}"
    found = apply_groups(panes.select(*keys, at, *values), keys, slide_over, columns, order=[at])
    return found.select("window_start", "window_end", *keys, *values)
