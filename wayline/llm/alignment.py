"""Which tokens of one tokenizer cover the text of which tokens of another.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
a group ends; two tokens are linked if they share a byte.  The work inside a task
is a chain of Arrow operations on all tokens of a block: cumulative sums give the
tokens' ends, a hash join on those ends puts both token lists side by side, and
filling gaps backwards names the two tokens over each stretch between ends.

How common a link is takes two steps.  Each block counts the documents that hold
each pair of ids, and Spark adds those counts up.  The totals then go back to the
blocks, once for each pair in a block, however often its documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.arrays import Texts, blocks, gather, sums_by
from wayline.llm.encoding import encoder, vocabulary_path
from wayline.llm.pieces import model_path, piece_encoder
from wayline.llm.tables import stored, table

_ALIGNED = (
    "block bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, pairs array<bigint>, holders array<bigint>, first array<int>, places array<int>, links array<int>"
)
# Blocks in a row group: readers and writers hold a whole one in memory, some megabytes for each block.
_GROUP_ROWS = "16"
_TEXTS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def token_ends(counts: np.ndarray, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, name: str) -> pa.Table:
    """One row ``(end, name)`` for each token.

    ``counts`` has the number of tokens of each text and ``lengths`` the bytes of
    each token; ends count bytes from the beginning of the block, where text ``i``
    begins at ``starts[i]``.
    """
    offsets = np.r_[0, np.cumsum(counts)]
    tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(lengths, pa.int64()))
    parent = pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.list_flatten(tokens))
    # Bytes of all earlier texts' tokens, which the running sum also holds.
    earlier = pa.array(np.r_[0, running.to_numpy()][offsets[:-1]] - starts)
    ends = pc.subtract(running, earlier.take(parent))
    return pa.table({"end": ends, name: pa.array(ids, pa.int64())})


def joined_ids(ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Decimal ids of each group, joined by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.cast(pa.string())), ",")


def aligned_block(texts: pa.Array, vocabulary: str, model: str) -> dict[str, pa.Array]:
    """Counts and groups of each text, the id pairs of the block, and which of them each text holds.

    A pair is ``a << 32 | b``; ``holders`` has its number of texts.  Text ``i``
    holds the pairs at ``places[first[i]:first[i + 1]]``, each in so many ``links``.
    """
    left, right = encoder(vocabulary), piece_encoder(model)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    led = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    spaced = Texts.of(pc.if_else(pc.equal(texts, ""), "", led))
    ids_a, first_a = left.encode(spaced, end_id=None)
    ids_b, first_b = right.encode_column(texts)

    # Texts whose tokens don't give back their bytes have no tokens.
    bytes_b = right.token_bytes(ids_b)
    size = np.diff(spaced.offsets)
    ends_b = np.r_[0, np.cumsum(right.id_bytes[ids_b])][first_b]
    ends_a = np.r_[0, np.cumsum(left.id_bytes[ids_a])][first_a]
    same = (np.diff(ends_a) == size) & (np.diff(ends_b) == size)
    sure = np.flatnonzero(same)
    differs = gather(bytes_b, ends_b[sure], size[sure]) != gather(spaced.data, spaced.offsets[sure], size[sure])
    same[sure] = np.diff(np.r_[0, np.cumsum(differs)][np.r_[0, np.cumsum(size[sure])]]) == 0
    n_a, n_b = np.where(same, np.diff(first_a), 0), np.where(same, np.diff(first_b), 0)
    ids_a, ids_b = ids_a[np.repeat(same, np.diff(first_a))], ids_b[np.repeat(same, np.diff(first_b))]

    starts = spaced.offsets[:-1]
    table_a = token_ends(n_a, ids_a, left.id_bytes[ids_a], starts, "a")
    table_b = token_ends(n_b, ids_b, right.id_bytes[ids_b], starts, "b")
    sides = table_a.join(table_b, "end", join_type="full outer").sort_by("end").combine_chunks()
    end = sides.column("end").to_numpy()
    shared = np.flatnonzero(pc.and_(sides.column("a").is_valid(), sides.column("b").is_valid()).to_numpy())
    a, b = (pc.fill_null_backward(sides.column(x)).combine_chunks() for x in "ab")
    text_of_link = np.searchsorted(spaced.offsets, end, side="left") - 1
    text_of_group = text_of_link[shared]
    rows = np.arange(len(texts) + 1)

    # The text form of all groups, built from the inside out.
    group_ends = end[shared]
    cuts_a = np.r_[0, np.searchsorted(table_a.column("end").to_numpy(), group_ends, side="right")]
    cuts_b = np.r_[0, np.searchsorted(table_b.column("end").to_numpy(), group_ends, side="right")]
    groups = pc.binary_join_element_wise(joined_ids(pa.array(ids_a), cuts_a), joined_ids(pa.array(ids_b), cuts_b), "|")
    of_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of_group, rows), pa.int32()), groups)
    forms = pc.binary_join(of_text, ";")

    # Different pairs of each text with their number of links, then each pair's number of texts in this block.
    links = pa.table({"row": text_of_link, "pair": pc.bit_wise_or(pc.shift_left(a, 32), b)})
    held = links.group_by(["row", "pair"]).aggregate([([], "count_all")]).sort_by("row")
    counted = held.group_by("pair").aggregate([([], "count_all")]).combine_chunks()
    places = pc.index_in(held.column("pair"), counted.column("pair")).to_numpy()
    by_row = np.searchsorted(held.column("row").to_numpy(), rows)
    return {
        "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(np.bincount(text_of_group, minlength=len(texts)), pa.int64()),
        "n_links": pa.array(np.bincount(text_of_link, minlength=len(texts)), pa.int64()),
        "groups_sha256": pa.array([sha256(x.as_buffer()).hexdigest() if n else "" for x, n in zip(forms, n_a)], pa.string()),
        "pairs": counted.column("pair"), "holders": counted.column("count_all"),
        "first": pa.array(by_row, pa.int32()), "places": pa.array(places, pa.int32()), "links": held.column("count_all").cast(pa.int32()),
    }


def aligned_blocks(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Align ``documents(doc_id, text)``; a row holds a block of texts as arrays."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text"):
            columns = {"doc_ids": block.column("doc_id"), **aligned_block(block.column("text"), vocabulary, model)}
            row = {name: _one_list(values) for name, values in columns.items()}
            yield pa.RecordBatch.from_arrays([pa.array([number]), *row.values()], ["block", *row])
            number += 1

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, _ALIGNED)


def _one_list(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how many texts hold each pair of ids, and whether no other pair of its first id has more."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x")).groupBy("x.pairs").agg(F.sum("x.holders").alias("n"))
    # An id has at most as many partners as the other vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pairs", 32))
    return counts.select(F.col("pairs").alias("pair"), "n", (F.col("n") == F.max("n").over(of_first)).alias("best"))


def text_alignments(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model align in ``documents(doc_id, text)``.

    Returns per row: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``;
    ``n_best``, the links whose pair of ids is in as many documents as any pair of
    its first id; ``count_sum``, those numbers of documents added up over all
    links; ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty, or not given back byte by
    byte by both tokenizers has zeros and an empty digest.  Rows that repeat a
    ``doc_id`` count as documents of their own.
    """
    aligned = stored(aligned_blocks(documents, vocabulary, model), "alignments", **{"parquet.block.row.count.limit": _GROUP_ROWS})
    pairs = aligned.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = pairs.join(pair_counts(aligned), "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "n", "best"))).alias("known"))
    placed = aligned.drop("pairs", "holders").join(known.select("block", "known.n", "known.best"), "block", "left")

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].values for name in batch.schema.names if name != "block"}
                places, links = block["places"].to_numpy(), block["links"].to_numpy()
                n, best = ((np.asarray(block[x])[places] if len(places) else np.zeros(0, np.int64)) for x in ("n", "best"))
                first = block["first"].to_numpy()
                sums = [pa.array(sums_by(first, links.astype(np.int64) * x)) for x in (best, n)]
                columns = [block[x] for x in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([*columns, *sums, block["groups_sha256"]], [x.split()[0] for x in _TEXTS.split(", ")])

    return placed.mapInArrow(add_up, _TEXTS)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two public tokenizers over all documents."""
    return text_alignments(table(spark, tables_dir, "documents"), vocabulary_path(), model_path())
