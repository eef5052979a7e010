"""Near-duplicate documents by fast similarity sketching.

A document's set holds its different shingles of five lower-cased words.  The
sketch of a set has one value per bin.  In each round every shingle is hashed
to a bin, and bins that are still empty take their smallest value; the last
rounds serve one bin each, so every bin fills, also for the smallest set.  Two
sketches agree in a bin about as often as their sets overlap.

Documents with equal sets form one class, which is handled once.  Classes that
agree in a whole band of bins share a bucket.  A bucket first gives a spanning
tree of its most similar sketches, and every such pair is confirmed on the full
sets.  Where a pair is refused, the bucket is searched again for similar
sketches between classes that don't hang together yet, until all are compared.
In these searches a bitmap of each set rules out pairs that can't be similar, so
that few pairs just below the threshold need their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.arrays import LOWER, Texts, blocks, mix, prefix_sums, span_hashes, sums_by, window_hashes, words
from wayline.llm.components import components
from wayline.llm.tables import stored, table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BINS = 128
BAND_BINS = 4
BUCKET_BLOCK = 2048
#: Bits of a set's bitmap.  It tells most for sets that are smaller than that; for larger ones, it rules out less.
PARITY_BITS = 2048
# A class asks for so many partners at first, and for so many times more in each further search.
_PARTNERS, _MORE = 4, 8
# Share of equal bins five standard deviations below the similarity asked for.
_PLAUSIBLE = 0.55

_SIGNATURES = "doc_id bigint, n_shingles bigint, set_id binary, sketch binary, parity binary, bands array<bigint>"


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Different shingle hashes of each text in ascending order, and each text's first one.

    A text of fewer than five words has its whole sequence as the only shingle;
    one without words has none.
    """
    spans = words(texts)
    hashes = span_hashes(prefix_sums(texts.data, LOWER), spans.start, spans.end)
    start, values = window_hashes(hashes, spans.first, SHINGLE_WORDS)
    owner = spans.text[start]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(spans.counts == n)
        total = np.full(len(short), n, np.uint64)
        for j in range(n):
            total = mix(total + hashes[spans.first[short] + j])
        owner, values = np.r_[owner, short], np.r_[values, total]
    bits = np.uint64(64 - max(1, len(texts) - 1).bit_length())
    keys = np.sort((owner.astype(np.uint64) << bits) | (values >> np.uint64(16)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> bits, np.arange(len(texts) + 1))


def sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each set, all filled unless the set is empty."""
    out = np.zeros((len(first) - 1, BINS), np.uint64)
    sets = np.flatnonzero(np.diff(first))
    owner = np.repeat(np.arange(len(sets)), np.diff(first)[sets])
    empty = np.ones((len(sets), BINS), bool)
    for turn in range(2 * BINS):
        if not len(sets):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        bins = (drawn & np.uint64(BINS - 1)).astype(np.int64) if turn < BINS else turn - BINS
        least = np.full(len(sets) * BINS, ~np.uint64(0))
        np.minimum.at(least, owner * BINS + bins, drawn >> np.uint64(8))
        least = least.reshape(-1, BINS)
        take = empty & (least != ~np.uint64(0))
        row, column = np.nonzero(take)
        out[sets[row], column] = mix(least[take] + np.uint64(turn))
        empty &= ~take
        open_ = empty.any(1)
        if not open_.all():
            values = values[open_[owner]]
            owner = (np.cumsum(open_) - 1)[owner[open_[owner]]]
            sets, empty = sets[open_], empty[open_]
    return out


def parities(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bitmap for each set: whether an odd number of its shingles fall on a bit."""
    out = np.zeros((len(first) - 1, PARITY_BITS // 64), np.uint64)
    bit = values % np.uint64(PARITY_BITS)
    owner = np.repeat(np.arange(len(out)), np.diff(first))
    np.bitwise_xor.at(out, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return out


def may_be_similar(row: int, sizes: np.ndarray, parity: np.ndarray) -> np.ndarray:
    """Whether each set can share enough with that of ``row``; never False for a pair that does.

    Shingles of both sets cancel out, so two bitmaps differ in no more bits than
    there are shingles in only one of the sets.
    """
    apart = np.bitwise_count(parity ^ parity[row]).sum(1, dtype=np.int64)
    total = sizes + sizes[row]
    # With d shingles in one set only, (total - d) / 2 are shared and (total + d) / 2 are in the union.
    return 100 * (total - apart) >= SIMILAR_PERCENT * (total + apart)


def signatures(documents: DataFrame) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: size and identity of its shingle set, sketch, bitmap and band keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, first = shingle_sets(Texts.of(block.column("text")))
            n = np.diff(first)
            identity = np.stack([sums_by(first, mix(values)), sums_by(first, mix(~values))], 1)
            sketch = sketches(values, first)
            bands = np.zeros((len(n), BINS // BAND_BINS), np.uint64) + np.arange(BINS // BAND_BINS, dtype=np.uint64)
            for j in range(BAND_BINS):
                bands = mix(bands + sketch[:, j::BAND_BINS])
            small = sketch.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(n),
                    pa.array([x.tobytes() for x in identity], pa.binary()),
                    pa.array([x.tobytes() for x in small], pa.binary()),
                    pa.array([x.tobytes() for x in parities(values, first)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1], bands.view(np.int64).ravel()),
                ],
                ["doc_id", "n_shingles", "set_id", "sketch", "parity", "bands"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sign, _SIGNATURES)


def tree_pairs(sketch: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row pairs of a widest spanning tree over similar sketches."""
    least = int(_PLAUSIBLE * sketch.shape[1])
    likeness, parent = np.full(len(sketch), -1), np.zeros(len(sketch), np.int64)
    waiting = np.ones(len(sketch), bool)
    row = 0
    for _ in range(len(sketch)):
        waiting[row] = False
        equal = (sketch == sketch[row]).sum(1)
        closer = waiting & (equal > likeness)
        likeness[closer], parent[closer] = equal[closer], row
        row = int(np.where(waiting, likeness, -2).argmax())
        if waiting[row] and likeness[row] >= least:
            yield int(parent[row]), row


def open_pairs(sketch: np.ndarray, sizes: np.ndarray, parity: np.ndarray, component: np.ndarray, asks: np.ndarray, partners: int) -> Iterator[tuple[int, int | None]]:
    """For each row that ``asks``, the closest rows of other components with a similar sketch, less those that can't be similar.

    A row that has more than ``partners`` of them also gives a pair with None.
    """
    least = int(_PLAUSIBLE * sketch.shape[1])
    for row in np.flatnonzero(asks):
        equal = np.where(component == component[row], 0, (sketch == sketch[row]).sum(1))
        similar = np.flatnonzero((equal >= least) & may_be_similar(row, sizes, parity))
        if len(similar) > partners:
            similar = similar[np.argpartition(-equal[similar], partners)[:partners]]
            yield int(row), None
        for other in similar:
            yield int(row), int(other)


def _by_block(search: Callable[[pa.Table, np.ndarray], Iterable[tuple[int, int | None]]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``search(rows, sketches)`` to each group of rows sorted by ``(key, block)``; a group may go on in the next batch."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        ids = rows.column("doc_id").to_numpy()
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        group = np.stack([rows.column("key").to_numpy(), rows.column("block").to_numpy()], 1)
        cuts = np.flatnonzero(np.r_[True, (np.diff(group, axis=0) != 0).any(1), True])
        found = set()
        for start, end in zip(cuts[:-1], cuts[1:]):
            for i, j in search(rows.slice(start, end - start), sketch[start:end]):
                a, b = int(ids[start + i]), None if j is None else int(ids[start + j])
                found.add((a, b) if b is None or a < b else (b, a))
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            key, block = batch.column("key").to_numpy(), batch.column("block").to_numpy()
            last = np.flatnonzero((key != key[-1]) | (block != block[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut or kept and (kept[-1].column("key")[-1].as_py(), kept[-1].column("block")[-1].as_py()) != (key[0], block[0]):
                yield pairs(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield pairs(pa.Table.from_batches(kept))

    return run


def bucket_members(classes: DataFrame) -> DataFrame:
    """``(doc_id, band, key, n, first)`` for each class in a bucket of ``n`` > 1; ``first`` is the bucket's smallest id."""
    bucket = Window.partitionBy("key")
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    return members.select("*", F.count("*").over(bucket).alias("n"), F.min("doc_id").over(bucket).alias("first")).where("n > 1")


def candidate_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids that tie similar classes of each bucket together."""
    pairs = members.where("n = 2 AND doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    larger = members.where("n > 2")
    # A very large bucket is split, in each band in another way; its parts are tied together by its first class.
    block = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("n") / BUCKET_BLOCK))
    dealt = larger.select("key", block.alias("block"), "doc_id").join(classes.select("doc_id", "sketch"), "doc_id")
    dealt = dealt.repartition("key", "block").sortWithinPartitions("key", "block").select("key", "block", "doc_id", "sketch")
    return (
        pairs.union(larger.where(F.col("n") > BUCKET_BLOCK).select("first", "doc_id"))
        .union(dealt.mapInArrow(_by_block(lambda rows, sketch: tree_pairs(sketch)), "a bigint, b bigint"))
        .where("a <> b")
        .distinct()
    )


def pairs_between_components(members: DataFrame, classes: DataFrame, pairs: DataFrame, groups: DataFrame, partners: int) -> DataFrame:
    """Pairs ``(a, b)`` of similar sketches in one bucket whose classes are in different components of ``groups``.

    ``b`` is null where a class has more than ``partners`` of them.  ``pairs`` are
    those of ``candidate_pairs``: where all of a bucket's hold, its similar classes
    are in one component, so only buckets with a refused pair are searched.
    """
    labels = groups.select("id", "component_id").hint("merge")
    sides = pairs.join(labels.toDF("a", "of_a"), "a", "left").join(labels.toDF("b", "of_b"), "b", "left")
    refused = sides.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    ends = refused.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    larger = members.where("n > 2").select("key", "doc_id")
    keys = larger.join(ends.hint("merge"), "doc_id", "left_semi").groupBy("key").count().where("count > 1").select("key")
    rows = larger.join(keys.hint("merge"), "key", "left_semi").join(labels.toDF("doc_id", "component"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id"))

    # Classes outside the bucket's largest component ask all others.  In a very large
    # bucket, both sides are cut into parts, and each part that asks meets every other part.
    bucket = Window.partitionBy("key")
    rows = rows.withColumn("n", F.count("*").over(bucket)).withColumn("alike", F.count("*").over(Window.partitionBy("key", "component")))
    rows = rows.withColumn("largest", F.max(F.struct("alike", "component")).over(bucket)).where("largest.alike < n")
    rows = rows.select(
        "key", "doc_id", "component", (F.col("component") != F.col("largest.component")).alias("asks"),
        F.ceil((F.col("n") - F.col("largest.alike")) / BUCKET_BLOCK).alias("asking"), F.ceil(F.col("largest.alike") / BUCKET_BLOCK).alias("asked"),
    )
    rows = rows.withColumn("part", F.expr("if(asks, pmod(xxhash64(doc_id), asking), asking + pmod(xxhash64(doc_id), asked))"))
    rows = rows.withColumn("other", F.explode(F.expr("filter(sequence(0L, if(asks, asking + asked, asking) - 1), x -> x <> part)")))
    rows = rows.withColumn("block", F.expr("least(part, other) * (asking + asked) + greatest(part, other)"))
    dealt = rows.select("key", "block", "doc_id", "component", "asks").join(classes.select("doc_id", "sketch", "n_shingles", "parity").hint("merge"), "doc_id")
    dealt = dealt.repartition("key", "block").sortWithinPartitions("key", "block")

    def search(rows: pa.Table, sketch: np.ndarray) -> Iterator[tuple[int, int | None]]:
        parity = np.frombuffer(b"".join(rows.column("parity").to_pylist()), np.uint64).reshape(len(rows), -1)
        return open_pairs(sketch, rows.column("n_shingles").to_numpy(), parity, rows.column("component").to_numpy(), rows.column("asks").to_numpy(), partners)

    return dealt.mapInArrow(_by_block(search), "a bigint, b bigint").distinct()


def paired_sets(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id, shingles)`` of all documents in ``pairs``."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, first = shingle_sets(Texts.of(block.column("text")))
            sets = pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), sets], ["id", "shingles"])

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # The hint keeps this join the same at every size; few ids would otherwise be broadcast.
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(ids.hint("merge"), "doc_id", "left_semi")
    return texts.mapInArrow(collect, "id bigint, shingles binary")


def confirmed_links(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose full shingle sets overlap enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sided = pairs.join(sets.toDF("a", "shingles_a").hint("merge"), "a").join(sets.toDF("b", "shingles_b").hint("merge"), "b")
    return sided.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a bigint, b bigint")


def linked_classes(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """``(id, component_id)`` of classes that links lead to.

    Ends when every pair of similar sketches in a bucket is in one component, refused or ruled out.
    """
    members = stored(bucket_members(classes), "near-duplicates")
    pairs = stored(candidate_pairs(members, classes), "near-duplicates")
    sets = stored(paired_sets(documents, pairs), "near-duplicates")
    groups = components(confirmed_links(sets, pairs))
    compared, partners = pairs, _PARTNERS
    while True:
        found = stored(pairs_between_components(members, classes, pairs, groups, partners), "near-duplicates")
        fresh = found.where("b IS NOT NULL").join(compared.hint("merge"), ["a", "b"], "left_anti")
        links = stored(confirmed_links(sets, fresh), "near-duplicates")
        if not links.isEmpty():
            groups = components(groups.select("id", "component_id").toDF("a", "b").union(links))
        if found.where("b IS NULL").isEmpty():
            return groups
        compared, partners = compared.union(fresh), partners * _MORE


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group ``documents(doc_id, text)`` by links of at least 75 % common shingles.

    Returns one row per document: ``doc_id, n_shingles, component_id, kept``.  The
    component is the smallest ``doc_id`` that links lead to; only that document is
    kept.  Texts without words, nulls included, are linked with nothing.  Rows
    that share a ``doc_id`` count as linked with each other's partners.  A row
    without ``doc_id`` never names a component, and is kept only if none of its
    equals has an id.
    """
    signed = stored(signatures(documents), "near-duplicates")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.first(x).alias(x) for x in ("n_shingles", "sketch", "parity", "bands")))
    groups = linked_classes(documents, classes.where("doc_id IS NOT NULL"))
    named = filled.groupBy("set_id").agg(F.min("doc_id").alias("class_id")).join(groups, F.col("class_id") == F.col("id"), "left")
    named = named.select(F.col("set_id"), F.coalesce("component_id", "class_id").alias("component_id"))
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = filled.join(named, "set_id").select("doc_id", "n_shingles", "component_id").union(empty)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group; repeated rows go, too."""
    gone = near_duplicate_groups(documents).where("NOT kept").select(F.col("doc_id").alias("gone_id")).distinct()
    rest = documents.join(gone, documents["doc_id"].cast("bigint").eqNullSafe(gone["gone_id"]), "left_anti")
    return rest.dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))
