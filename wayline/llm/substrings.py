"""Passages that repeat between documents, found with compressed full-text indexes.

Every window of words has an anchor: the five words in it with the least hash.
Equal windows have equal anchors, so the stretch of text around an anchor goes
to the shard of that anchor, and only if other documents have the anchor, too.
A shard is indexed as a whole: a wavelet matrix over the Burrows-Wheeler
transform of its stretches answers, word by word from the end of a window, which
part of the suffix order continues to match.  Windows that keep more than one
match through all their words are repeated, and belong to the document with the
smallest id among the matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.arrays import Texts, blocks, gather, mix, prefix_sums, span_hashes, window_hashes, words
from wayline.llm.tables import table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SHARD_SYMBOLS = 1 << 20
#: Bytes of a word's hash that go to its shard.
HASH_BYTES = 6


class FullTextIndex:
    """Backward search over integer sequences; symbol 0 separates them."""

    def __init__(self, text: np.ndarray) -> None:
        n = len(text)
        # Separators differ from each other, so that no suffix runs on into the next sequence.
        ends = np.cumsum(text == 0)
        rank = np.where(text == 0, ends, ends[-1] + text).astype(np.int64)
        step, self.order = 1, np.argsort(rank, kind="stable")
        while True:
            keys = rank * (int(rank.max()) + 2) + np.r_[rank[step:] + 1, np.zeros(min(step, n), np.int64)][:n]
            self.order = np.argsort(keys, kind="stable")
            new = np.cumsum(np.diff(keys[self.order], prepend=-1) != 0)
            rank = np.empty(n, np.int64)
            rank[self.order] = new
            if new[-1] == n:
                break
            step *= 2
        last = text[self.order - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, -n % 64 + 64)), bitorder="little").view(np.uint64)
            counts = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((bit, packed, np.cumsum(counts) - counts, n - int(ones.sum())))
            last = np.r_[last[~ones], last[ones]]
        self.zone = self._descend(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on in ``[low, high)``."""
        base = self.smaller[symbol] - self.zone[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)

    def repeated(self, text: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows of ``text`` occur twice or more, and their ranges in the suffix order."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(text))
        left = np.arange(len(start))
        for back in range(size - 1, -1, -1):
            low, high = self.extend(text[start[left] + back], low, high)
            more = high - low > 1
            left, low, high = left[more], low[more], high[more]
        return left, low, high


def _stretches(texts: Texts) -> tuple:
    """Per text the stretches of windows with one anchor: owner, anchor, first word, words, identity; and the words."""
    spans = words(texts)
    hashes = span_hashes(prefix_sums(texts.data), spans.start, spans.end)
    start, _ = window_hashes(hashes, spans.first, WINDOW_WORDS)
    at, values = window_hashes(hashes, np.array([0, len(hashes)]), ANCHOR_WORDS)
    least, place = (values[start], start.copy()) if len(start) else (values[:0], start)
    for j in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        other = values[start + j]
        less = other < least
        least, place = np.where(less, other, least), np.where(less, start + j, place)
    owner = spans.text[start]
    begins = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(owner) != 0)]) if len(start) else start
    length = np.diff(np.r_[begins, len(start)]) + WINDOW_WORDS - 1
    first = start[begins]
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(gather(hashes, first, length) + np.arange(int(length.sum())).astype(np.uint64) - np.repeat(np.cumsum(length) - length, length).astype(np.uint64)))]
    ends = np.cumsum(length)
    identity = mix(sums[ends] - sums[ends - length] + length.astype(np.uint64))
    return spans, hashes, owner[begins], least[begins], first, length, identity


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different stretches, by identity only."""
    for block in blocks(batches, "text"):
        *_, owner, anchor, _, _, identity = _stretches(Texts.of(block.column("text")))
        once = np.unique(_owned(owner, identity), return_index=True)[1]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(owner[once])), pa.array(anchor[once].view(np.int64)), pa.array(identity[once].view(np.int64))],
            ["doc_id", "anchor", "stretch"],
        )


def _owned(owner: np.ndarray, identity: np.ndarray) -> np.ndarray:
    """One key for a stretch in one text of a block."""
    return mix(identity + mix(owner.astype(np.uint64)))


def _wanted_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of those stretches that each document's list names."""
    for block in blocks((x.filter(x.column("wanted").is_valid()) for x in batches), "text"):
        _, hashes, owner, anchor, first, length, identity = _stretches(Texts.of(block.column("text")))
        lists = block.column("wanted")
        wanted = _owned(lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy().view(np.uint64))
        keys, once = np.unique(_owned(owner, identity), return_index=True)
        keep = once[np.isin(keys, wanted)]
        ends = np.r_[0, np.cumsum(length[keep]) * HASH_BYTES].tolist()
        data = gather(hashes, first[keep], length[keep]).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").take(pa.array(owner[keep])),
                pa.array(anchor[keep].view(np.int64)),
                pa.array(identity[keep].view(np.int64)),
                pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            ],
            ["doc_id", "anchor", "stretch", "word_hashes"],
        )


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index stretches sorted by anchor, in shards that end between anchors."""
    kept: list[pa.RecordBatch] = []

    def search(rows: pa.Table) -> pa.RecordBatch:
        ids, docs = rows.column("stretch").to_numpy(), rows.column("doc_id").to_numpy()
        data = rows.column("word_hashes").to_pylist()
        length = np.array([len(x) // HASH_BYTES for x in data])
        hashes = np.zeros((int(length.sum()), 8), np.uint8)
        hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(data), np.uint8).reshape(-1, HASH_BYTES)
        symbols = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)[1] + 1
        text = np.insert(symbols, np.cumsum(length), 0)
        begin = np.cumsum(length + 1) - length - 1
        n_windows = length - WINDOW_WORDS + 1
        row = np.repeat(np.arange(len(ids)), n_windows)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        index = FullTextIndex(text)
        hit, low, high = index.repeated(text, begin[row] + inner, WINDOW_WORDS)
        owners = docs[row]
        if len(hit):
            holder = np.r_[np.repeat(docs, length + 1)[index.order], np.iinfo(np.int64).max]
            ranges, inverse = np.unique(np.stack([low, high], 1), axis=0, return_inverse=True)
            owners[hit] = np.minimum.reduceat(holder, ranges.ravel())[::2][inverse.ravel()]
        offsets = np.r_[0, np.cumsum(n_windows)].astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(offsets, owners)], ["stretch", "owners"])

    size = 0
    for batch in batches:
        while len(batch):
            anchor = batch.column("anchor").to_numpy()
            if size >= SHARD_SYMBOLS and (kept[-1].column("anchor")[-1].as_py() != anchor[0]):
                yield search(pa.Table.from_batches(kept))
                kept, size = [], 0
            run = int(np.argmax(anchor != anchor[0])) or len(batch) if size >= SHARD_SYMBOLS else len(batch)
            if run == len(batch) and size < SHARD_SYMBOLS:
                last = np.flatnonzero(anchor != anchor[-1])
                run = int(last[-1]) + 1 if len(last) else len(batch)
            kept.append(batch.slice(0, run))
            size += sum(map(len, kept[-1].column("word_hashes").to_pylist())) // HASH_BYTES
            batch = batch.slice(run)
    if kept:
        yield search(pa.Table.from_batches(kept))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = Texts.of(block.column("text"))
        spans, _, owner, _, first, length, identity = _stretches(texts)
        covered = np.zeros(spans.first[-1] + 1, np.int64)
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        for i, (doc, found) in enumerate(zip(block.column("doc_id").to_pylist(), block.column("found").to_pylist())):
            if found and doc is not None:
                lost = {x["stretch"]: x["lost"] for x in found}
                for j in range(cuts[i], cuts[i + 1]):
                    for k, goes in enumerate(lost.get(int(identity[j].view(np.int64)), ())):
                        if goes:
                            covered[first[j] + k] += 1
                            covered[first[j] + k + WINDOW_WORDS] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        data, n_removed, digests = texts.data.tobytes(), [], []
        for a, b in zip(spans.first[:-1].tolist(), spans.first[1:].tolist()):
            keep = np.flatnonzero(~gone[a:b]) + a
            n_removed.append(b - a - len(keep))
            digests.append(hashlib.sha256(b" ".join([data[x:y] for x, y in zip(spans.start[keep].tolist(), spans.end[keep].tolist())])).hexdigest())
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(spans.counts), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def without_repeated_windows(documents: DataFrame) -> DataFrame:
    """Remove from ``documents(doc_id, text)`` the words of windows that a smaller ``doc_id`` also has.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` per row; the digest is of the
    words that stay, joined by single spaces.  Null texts are empty.  Rows that
    share a ``doc_id`` don't remove each other's words, and rows without one
    neither lose words nor make others lose them.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    places = texts.where("doc_id IS NOT NULL").mapInArrow(_places, "doc_id bigint, anchor bigint, stretch bigint")
    same = Window.partitionBy("anchor")
    shared = places.select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high")).where("low < high")
    # Only the first document with a stretch sends its words to the shard.
    firsts = shared.withColumn("holder", F.min("doc_id").over(Window.partitionBy("anchor", "stretch"))).where("doc_id = holder")
    wanted = firsts.groupBy(F.col("doc_id").alias("first_doc")).agg(F.collect_list("stretch").alias("wanted"))
    # Both joins with the texts are outer ones, so that one shuffle of the texts serves both.
    held = texts.join(wanted, F.col("doc_id") == F.col("first_doc"), "left").select("doc_id", "text", "wanted")
    different = held.mapInArrow(_wanted_stretches, "doc_id bigint, anchor bigint, stretch bigint, word_hashes binary")
    owners = different.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_shards, "stretch bigint, owners array<bigint>")
    # The smallest document around an anchor loses nothing there; of the others, only stretches with a loss go on.
    losing = shared.where("doc_id > low").select("doc_id", "stretch").join(owners, "stretch").where(F.array_min("owners") < F.col("doc_id"))
    lost = F.transform("owners", lambda owner: owner < F.col("doc_id")).alias("lost")
    found = losing.select("doc_id", F.struct("stretch", lost).alias("part")).groupBy(F.col("doc_id").alias("found_doc")).agg(F.collect_list("part").alias("found"))
    return texts.join(found, F.col("doc_id") == F.col("found_doc"), "left").select("doc_id", "text", "found").mapInArrow(_remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def document_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without the passages of earlier ones."""
    return without_repeated_windows(table(spark, tables_dir, "documents"))
