"""Packing of encoded documents into training sequences of fixed length.

Documents longer than a sequence are cut; whole pieces fill a sequence each.
The others are dealt into groups of bounded size, and each group is packed in
one task: longest first into the fullest sequence that still takes the piece,
then by local search.  The search takes the emptiest sequences one by one and
moves their pieces elsewhere, or exchanges one or two of them for a shorter
piece of another sequence, as long as the sum of squared fills rises; a
sequence that runs empty is saved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayline.llm.arrays import Texts, blocks
from wayline.llm.encoding import encoder, vocabulary_path
from wayline.llm.tables import stored, table

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 1 << 17
_PAIRED = 12

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def encoded_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``documents(doc_id, text)`` and cut each into pieces of at most ``capacity`` ids.

    Only the first piece of a document may be shorter than ``capacity``.  A null
    text is an empty one and has one piece, the end id.  Rows that repeat a
    ``doc_id`` are documents of their own.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            ids, first = encoder(vocabulary).encode(Texts.of(block.column("text")))
            lengths = np.diff(first)
            counts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            end = lengths[row] - (counts[row] - 1 - piece) * capacity
            start = np.where(piece == 0, 0, end - capacity)
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((first[row] + start).tolist(), (first[row] + end).tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: longest first, into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0  # bit r of rooms: some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            bins[i] = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            bins[i], room = n_bins, capacity
            n_bins += 1
        if left := room - length:
            by_room[left].append(int(bins[i]))
            rooms |= 1 << left
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search over the underfull bins; every step raises the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    underfull = fill < capacity
    loose = np.flatnonzero(underfull[bins])
    size, at = lengths[loose], bins[loose]
    for donor in np.argsort(fill, kind="stable")[: int(underfull.sum())]:
        while 0 < fill[donor] and (capacity - fill[fill > 0]).sum() >= capacity:
            own = np.flatnonzero(at == donor)
            # Many pieces in a bin are short ones, for which single moves suffice.
            offers = [(i,) for i in own] + (list(combinations(own, 2)) if len(own) <= _PAIRED else [])
            best = (0, (), -1)
            for offer in offers:
                total = size[list(offer)].sum()
                swap = total - size  # what the other bin gains by giving its piece
                gain = np.where((at != donor) & (swap > 0) & (fill[at] + swap <= capacity), swap * (fill[at] - fill[donor] + swap), 0)
                room = np.where((fill > 0) & (fill + total <= capacity), total * (fill - fill[donor] + total), 0)
                room[donor] = 0
                if gain.max() > best[0]:
                    best = (gain.max(), offer, int(gain.argmax()))
                if room.max() > best[0]:
                    best = (room.max(), offer, -1 - int(room.argmax()))
            _, offer, other = best
            if not offer:
                break
            target = at[other] if other >= 0 else -1 - other
            if other >= 0:
                at[other] = donor
            at[list(offer)] = target
            for b in (donor, target):
                fill[b] = size[at == b].sum()
    bins[loose] = at
    return bins


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` that have a ``length``.

    ``pieces`` should be a stored table, as it is read twice.  Groups take at
    most about ``group_pieces`` pieces, so memory and time of a task are bounded;
    each group ends with one sequence that may be half empty.
    """
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    whole = F.col("length") >= capacity
    numbered = pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    n_groups = pieces.where(~whole).count() // group_pieces + 1

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group").sort_values(list(rows.columns[:3]), kind="stable", ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = improve(lengths, best_fit(lengths, capacity), capacity)
        rows["sequence_id"] = -1 - (key[0] + n_groups * bins)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - rows["length"])

    dealt = numbered.where(~whole).withColumn("pack_group", F.pmod("sequence_id", F.lit(n_groups))).drop("sequence_id")
    packed = dealt.groupBy("pack_group").applyInPandas(pack_group, schema)
    return numbered.where(whole).withColumn("offset", F.lit(0).cast("bigint")).unionByName(packed)


def packed_sequences(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode, cut and pack ``documents``; see ``encoded_pieces`` and ``pack``."""
    return pack(stored(encoded_pieces(documents, vocabulary or vocabulary_path()), "packing"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, one row per piece."""
    return packed_sequences(table(spark, tables_dir, "documents"))
