"""A caller's function over whole groups of rows: all records of a window, a session or a match.

Groups are found in sorted partitions, so a task costs little for each group, and a
function reads its group piece by piece: a group needn't fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Gets a group's key values and its records, and gives any number of rows.
GroupFunction = Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[tuple]]

_ROWS = 10_000


def _begins(batch: pa.RecordBatch, n_keys: int) -> np.ndarray:
    """Rows whose first ``n_keys`` columns differ from the row before; nulls equal each other."""
    differs = np.zeros(max(len(batch) - 1, 0), bool)
    for column in batch.columns[:n_keys]:
        before, after = column.slice(0, len(column) - 1), column.slice(1)
        differs |= pc.fill_null(pc.not_equal(before, after), False).to_numpy(zero_copy_only=False)
        differs |= pc.xor(before.is_null(), after.is_null()).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, differs])


def whole_groups(batches: Iterable[pa.RecordBatch], n_keys: int, rows: int = 100_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted batches joined or cut so that each group lies whole in one of them, with
    the rows at which its groups begin.

    They have about ``rows`` records; only a group that has more makes a larger one.
    """
    held: list[pa.RecordBatch] = []
    n, enough = 0, rows
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= enough:
            joined = pa.concat_batches(held)
            begins = _begins(joined, n_keys)
            if len(begins) > 1:
                yield joined.slice(0, begins[-1]), begins[:-1]
            held, n = [joined.slice(begins[-1])], n - int(begins[-1])
            enough = max(rows, 2 * n)
    if n:
        joined = pa.concat_batches(held)
        yield joined, _begins(joined, n_keys)


def _groups(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Each group's key and an iterator of its records, from sorted batches.

    What a function leaves unread is skipped.
    """
    # Pieces of groups: the key and the records of one batch that have it.
    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            if len(batch):
                start = _begins(batch, n_keys)
                keys = zip(*(x.take(pa.array(start)).to_pylist() for x in batch.columns[:n_keys]))
                records = batch.select(batch.schema.names[n_keys:])
                for key, a, b in zip(keys, start.tolist(), [*start[1:].tolist(), len(batch)]):
                    yield key, records.slice(a, b - a)

    source = pieces()
    following = next(source, None)

    def records(key: tuple) -> Iterator[pa.RecordBatch]:
        nonlocal following
        while following is not None and following[0] == key:
            piece, following = following[1], None
            # The next piece is fetched first, so the source stands at the next group when this one ends.
            following = next(source, None)
            yield piece

    while following is not None:
        key = following[0]
        group = records(key)
        yield key, group
        for _ in group:
            pass


def apply_groups(
    rows: DataFrame, keys: Sequence[str], function: GroupFunction, columns: str, order: Sequence[str] = ()
) -> DataFrame:
    """Call ``function`` once for each group of equal ``keys``.

    It gets the key values and an iterator over the group's other columns, sorted by
    ``order``, and returns any number of tuples for ``columns``.  The result has the
    keys and those columns.  Nulls in keys equal each other.
    """
    others = [x for x in rows.columns if x not in keys]
    rows = rows.select(*keys, *others)
    schema = T.StructType([*rows.select(*keys).schema.fields, *T.StructType.fromDDL(columns).fields])
    arrow, n_keys = to_arrow_schema(schema), len(keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []

        def batch() -> pa.RecordBatch:
            values = list(zip(*made)) or [()] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(values, arrow)], schema=arrow)

        for key, records in _groups(batches, n_keys):
            made.extend((*key, *row) for row in function(key, records))
            if len(made) >= _ROWS:
                yield batch()
                made = []
        yield batch()

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
