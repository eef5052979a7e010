"""Benchmark passages in documents, also with small edits, by embedding edit distance.

A random walk over a window of words copies the word it stands on at each step
and moves on or stays, as a random bit for that word and step says.  Two
windows that differ by few edits soon walk in step again, so edit distance
becomes a count of steps that differ.  Sampling a few steps then gives keys on
which such windows often agree.  Several walks and samples, and windows at every
offset of an item, raise the share that is found; each find is then confirmed
by the exact edit distance between the item and the best place in the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.arrays import LOWER, SPACE, Texts, blocks, mix, prefix_sums, span_hashes, words
from wayline.llm.tables import stored, table


class Search(NamedTuple):
    """How items of at least ``item_words`` words are looked up."""

    item_words: int
    window: int
    walks: int
    samples: int
    sampled_steps: int


#: An item is looked up by the first that it is long enough for.  A short item has few windows, and one edit touches
#: most of them, so its keys hold fewer words.  Each finds at least 95 % of items of any length with as many edits as allowed.
SEARCHES = (Search(22, 12, 2, 4, 6), Search(12, 8, 3, 3, 6), Search(4, 4, 4, 3, 3))
#: Edited words that a passage may have, as a share of its item's words.
MAX_EDITS = 0.2
BLOCK_ITEMS = 10_000
_FILTER_BITS = 20
_CACHED = 1 << 13  # windows walked at once, so that their arrays stay in the processor's cache

_LETTER = np.array([x >= 0x80 or chr(x).isalnum() for x in range(256)])


def plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without case and punctuation, and each text's first."""
    keep = _LETTER[texts.data] | SPACE[texts.data]
    plain = Texts(texts.data[keep], np.r_[0, np.cumsum(keep)][texts.offsets])
    spans = words(plain)
    return span_hashes(prefix_sums(plain.data, LOWER), spans.start, spans.end), spans.first


def window_keys(hashes: np.ndarray, start: np.ndarray, search: Search) -> np.ndarray:
    """Keys of the windows at ``start``: one row for each walk and sample.

    A walk takes one and a half steps a word and moves on at every second one,
    so it hardly ever leaves its window.
    """
    _, size, walks, n_samples, n_steps = search
    steps = size * 3 // 2
    padded = np.r_[hashes, np.zeros(steps, np.uint64)]
    keys = np.empty((walks * n_samples, len(start)), np.uint64)
    for walk in range(walks):
        drawn = np.random.default_rng((size, walk))
        # One step from each equal part of the walk, so that they see different words.
        samples = [np.arange(n_steps) * steps // n_steps + drawn.integers(0, steps // n_steps, n_steps) for _ in range(n_samples)]
        bits = mix(padded + np.uint64(walk + 1))
        for begin in range(0, len(start), _CACHED):
            part = keys[walk * n_samples : (walk + 1) * n_samples, begin : begin + _CACHED]
            part[:] = np.arange(walk * n_samples, (walk + 1) * n_samples, dtype=np.uint64)[:, None]
            at = start[begin : begin + _CACHED].copy()
            for step in range(max(map(max, samples)) + 1):
                for key, sample in zip(part, samples):
                    if step in sample:
                        key *= np.uint64(0x94D049BB133111EB)
                        key += padded[at]
                at += (bits[at] >> np.uint64(step) & np.uint64(1)).view(np.int64)
            part[:] = mix(part)
    return keys


def fewest_edits(item: list[int], words_: list[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any run of ``words_``, and where the run ends (bit-parallel)."""
    places: dict[int, int] = {}
    for i, x in enumerate(item):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(item)) - 1
    up, down, edits = full, 0, len(item)
    best = edits, 0
    for i, x in enumerate(words_):
        equal = places.get(x, 0)
        across = ((equal & up) + up ^ up) | equal
        plus, minus = down | ~(across | up) & full, up & across
        edits += (plus >> len(item) - 1 & 1) - (minus >> len(item) - 1 & 1)
        plus, minus = plus << 1 & full, minus << 1 & full
        equal |= down
        up, down = minus | ~(equal | plus) & full, plus & equal
        best = min(best, (edits, i + 1))
    return best


class Items:
    """The window keys of a bounded number of benchmark items."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        self.ids = ids
        hashes, first = plain_words(Texts.of(pa.array(texts, pa.string())))
        self.words = [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        counts, self.tables = np.diff(first), {}
        for search, above in zip(SEARCHES, (1 << 62, *(x.item_words for x in SEARCHES))):
            chosen = np.flatnonzero((counts >= search.item_words) & (counts < above))
            n = counts[chosen] - search.window + 1
            item = np.repeat(chosen, n)
            offset = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
            if len(item):
                self.tables[search] = [self._table(keys, item, offset) for keys in window_keys(hashes, first[item] + offset, search)]

    @staticmethod
    def _table(keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> tuple:
        order = np.argsort(keys)
        may_have = np.zeros(1 << _FILTER_BITS, bool)
        may_have[keys >> np.uint64(64 - _FILTER_BITS)] = True
        return may_have, keys[order], item[order], offset[order]

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, first word)`` of each item's best place in each text that has it."""
        hashes, first = plain_words(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        found = set()
        for search, tables in self.tables.items():
            start = np.flatnonzero(np.arange(len(hashes)) + search.window <= first[1:][owner]) if len(hashes) else owner
            for keys, (may_have, known, item, offset) in zip(window_keys(hashes, start, search), tables):
                at = np.flatnonzero(may_have[keys >> np.uint64(64 - _FILTER_BITS)])
                low, high = np.searchsorted(known, keys[at]), np.searchsorted(known, keys[at], side="right")
                for i, a, b in zip(start[at[low < high]].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                    # Keys of one passage point to nearly the same start.
                    found.update((int(owner[i]), int(item[j]), (i - int(offset[j])) // 8) for j in range(a, b))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, eighth in found:
            words_ = self.words[item]
            allowed = int(MAX_EDITS * len(words_))
            begin = max(8 * eighth - allowed, int(first[text]))
            end, edits = fewest_edits(words_, hashes[begin : min(8 * eighth + 8 + len(words_) + allowed, int(first[text + 1]))].tolist())[::-1]
            if edits <= allowed:
                best[text, item] = min(best.get((text, item), (edits + 1, 0)), (edits, max(0, begin + end - len(words_) - int(first[text]))))
        for (text, item), (edits, word) in best.items():
            yield text, item, edits, word


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``documents(doc_id, text)`` that are items of ``benchmark(item_id, text)``.

    Returns one row per document and item found: ``doc_id, item_id, edits,
    start_word``, counted in words without case and punctuation.  Items of fewer
    than four words can't be told from ordinary text and are never found, nor are
    null texts.  Items are taken in blocks of ``BLOCK_ITEMS``, each in a pass of
    its own, so what tasks hold is bounded.
    """
    rows = ((x.item_id, x.text) for x in benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL").toLocalIterator())
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, item_id bigint, edits int, start_word bigint"
    found = documents.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, BLOCK_ITEMS)):
        found = found.union(stored(texts.mapInArrow(_finder(Items(*map(list, zip(*block)))), schema), "decontamination"))
    return found


def _finder(items: Items):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hits = list(items.find(Texts.of(block.column("text"))))
            text, item, edits, word = zip(*hits) if hits else ((),) * 4
            ids = pa.array([items.ids[i] for i in item], pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(text, pa.int64())), ids, pa.array(edits, pa.int32()), pa.array(word, pa.int64())], ["doc_id", "item_id", "edits", "start_word"])

    return find


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` less those that hold a benchmark passage."""
    leaks = benchmark_passages(documents, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in any document."""
    return benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
