"""Token ids in files that give any token without decoding its neighbours.

An id is split into bytes, lowest first.  Level 0 holds the first byte of every
id and a bitmap that says which ids go on; level 1 holds the second byte of
those, and so on.  Counts of set bits before each 512th position (the rank
directory) lead from a position in one level to its position in the next, so a
token costs one step per byte it has.

The files are Parquet without compression: a row is one segment, with its
documents' ids, their lengths, and the levels of all their tokens in one binary
value.  Spark writes them, so a lost task leaves nothing behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.arrays import Texts, blocks
from wayline.llm.encoding import encoder, vocabulary_path
from wayline.llm.tables import stored, table

_RANK_BITS = 512

_SEGMENTS = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
_TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def encode_levels(ids: np.ndarray) -> bytes:
    """A segment: the number of levels; for each its length, bytes, bitmap and rank directory."""
    parts, left, n_levels = [], ids.astype(np.uint32), 0
    while n_levels == 0 or len(left):
        rest = left >> np.uint32(8)
        goes_on = rest > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BITS // 8)))
        ones = np.bitwise_count(bitmap).reshape(-1, _RANK_BITS // 8).sum(1, dtype=np.int64)
        rank = (np.cumsum(ones) - ones).astype("<u4")
        parts += [struct.pack("<I", len(left)), (left & np.uint32(255)).astype(np.uint8).tobytes(), bitmap.tobytes(), rank.tobytes()]
        left = rest[goes_on]
        n_levels += 1
    return struct.pack("<I", n_levels) + b"".join(parts)


class Codes:
    """A segment's ids, opened without decoding them."""

    def __init__(self, data: bytes) -> None:
        self.levels, at = [], 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            (n,) = struct.unpack_from("<I", data, at)
            blocks_of_bits = -(-n // _RANK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bitmap = np.frombuffer(data, np.uint8, blocks_of_bits * _RANK_BITS // 8, at + 4 + n)
            rank = np.frombuffer(data, "<u4", blocks_of_bits, at + 4 + n + len(bitmap))
            self.levels.append((chunks, bitmap, rank))
            at += 4 + n + len(bitmap) + rank.nbytes

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, by one rank step for each further byte."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, bitmap, rank in self.levels:
            value |= int(chunks[i]) << shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            begin = i // _RANK_BITS * (_RANK_BITS // 8)
            bits = int.from_bytes(bitmap[begin : (i >> 3) + 1].tobytes(), "little") & ((1 << (i % _RANK_BITS)) - 1)
            i, shift = int(rank[i // _RANK_BITS]) + bits.bit_count(), shift + 8
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        ids = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            value = chunks.astype(np.uint32)
            value[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= ids << np.uint32(8)
            ids = value
        return ids


def token_segments(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``documents(doc_id, text)`` in ascending ``doc_id`` order, several documents to a segment.

    ``part`` numbers the tasks in that order and ``start`` counts the tokens
    before a segment within its task.  Null ids come first; among equal ids a
    hash of the text gives the order.  A null text is an empty one.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for block in blocks(batches, "text"):
            ids, first = encoder(vocabulary).encode(Texts.of(block.column("text")))
            row = {"part": part, "start": start, "n_tokens": len(ids), "doc_ids": block.column("doc_id").to_pylist(), "lengths": np.diff(first).tolist(), "codes": encode_levels(ids)}
            start += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
    order = ["doc_id", "tie"]
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _SEGMENTS)


def stored_tokens(segments: DataFrame) -> DataFrame:
    """Per document of a stored ``token_segments`` table: where its ids start among all, how many, and their CRC-32."""
    # One row for each task that wrote, so one window and a broadcast hold them at any size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes = Codes(batch.column("codes")[row].as_py())
                lengths = np.array(batch.column("lengths")[row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(codes.all().astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                start = batch.column("start")[row].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, pa.array(start), pa.array(lengths), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = segments.join(F.broadcast(bases), "part").select((F.col("base") + F.col("start")).alias("start"), "doc_ids", "lengths", "codes")
    return placed.mapInArrow(read, _TOKENS)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and describe each document from what the files hold."""
    segments = token_segments(table(spark, tables_dir, "documents"), vocabulary_path())
    return stored_tokens(stored(segments, "token-files", compression="uncompressed"))
