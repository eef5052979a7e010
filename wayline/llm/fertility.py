"""Quality rules from how well public vocabularies fit a text.

Ordinary prose needs few tokens for its characters, hardly any bytes that the
vocabulary has no piece for, and many different tokens.  Encoded data, noise
and repetition do not.  What is usual differs between languages, so the bounds
of each measure come from the quartiles of all documents of a language.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.arrays import SPACE, Spans, Texts, blocks, gather, prefix_sums, span_hashes, sums_by, window_hashes, words
from wayline.llm.tables import stored, table

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
#: How many interquartile ranges a measure may lie beyond its quartile, and the least range assumed.
#: Entropy also falls with length, so its band is wide.
BANDS = {"chars_per_token": (2.0, 0.04), "byte_share": (2.0, 0.05), "token_entropy": (4.0, 0.05)}
#: Bands are twice as wide for a text of this many words, and near their width for long ones.
SHORT_WORDS = 50
#: Languages with fewer documents take the bounds of the whole corpus.
MIN_DOCUMENTS = 100

_MEASURES = (
    "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " chars_per_token double, byte_share double, token_entropy double"
)


@lru_cache(maxsize=2)
def _pieces(path: str):
    """A vocabulary with byte fallback, and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _owner_keys(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Keys equal for equal values of one text."""
    return (owner.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))


def _lines(texts: Texts) -> Spans:
    """Lines between line feeds, without them."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    start = np.sort(np.r_[texts.offsets[:-1], feeds + 1])
    # A line feed that ends a text leaves an empty line at the next one's start; both are empty here.
    end = np.sort(np.r_[feeds, texts.offsets[1:]])
    return Spans(start, end, np.r_[0, np.cumsum(sums_by(np.searchsorted(feeds, texts.offsets), np.ones(len(feeds), np.int64)) + 1)])


def _repeats(texts: Texts, spans: Spans, hashes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier one, and words in windows that occur twice or more."""
    lines = _lines(texts)
    filled = np.searchsorted(spans.start, lines.end) > np.searchsorted(spans.start, lines.start)
    keys = np.sort(_owner_keys(lines.text[filled], span_hashes(sums, lines.start[filled], lines.end[filled])))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)
    dup_lines = np.bincount(again.astype(np.int64), minlength=len(texts))

    start, values = window_hashes(hashes, spans.first, REPEAT_WORDS)
    keys = _owner_keys(spans.text[start], values)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    repeated = start[order[np.r_[equal, False] | np.r_[False, equal]]] if len(order) else start
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, repeated, 1)
    np.add.at(depth, repeated + REPEAT_WORDS, -1)
    return dup_lines, sums_by(spans.first, (np.cumsum(depth[:-1]) > 0).astype(np.int64))


def text_measures(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Measure whole texts of ``documents(doc_id, text, lang)``.

    ``token_entropy`` is a share of the most that as many tokens could have.
    Texts without words, nulls included, have counts of 0 and no token measures.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = Texts.of(block.column("text"))
            spans, sums = words(texts), prefix_sums(texts.data)
            hashes = span_hashes(sums, spans.start, spans.end)
            dup_lines, repeat_words = _repeats(texts, spans, hashes, sums)
            chars = sums_by(texts.offsets, ((texts.data & 0xC0 != 0x80) & ~SPACE[texts.data]).astype(np.int64))
            symbols = sums_by(texts.offsets, np.isin(texts.data, np.frombuffer(b"#*$%&|<>", np.uint8)).astype(np.int64))

            model, is_byte = _pieces(vocabulary)
            _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            ids = model.encode([texts.data[a:b].tobytes().decode() for a, b in zip(spans.start[index], spans.end[index])], num_threads=1)
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int64, int(length.sum()))
            tokens = gather(flat, (np.cumsum(length) - length)[inverse], length[inverse])
            first = np.r_[0, np.cumsum(length[inverse])][spans.first].astype(np.int64)
            total = np.diff(first)
            keys = np.sort((np.repeat(np.arange(len(total)), total) << 20) | tokens)
            cuts = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.diff(np.r_[cuts, len(keys)])
            spread = np.bincount(keys[cuts] >> 20, times * np.log2(times), minlength=len(total))
            with np.errstate(divide="ignore", invalid="ignore"):
                entropy = np.where(total > 1, (np.log2(total) - spread / total) / np.log2(total), 1.0)
                shares = [chars / total, sums_by(first, is_byte[tokens].astype(np.int64)) / total, entropy]
            counts = [spans.counts, chars, symbols, dup_lines, repeat_words]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("lang"), *(pa.array(x, pa.int64()) for x in counts), *(pa.array(x, pa.float64(), mask=total == 0) for x in shares)],
                ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars_per_token", "byte_share", "token_entropy"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(measure, _MEASURES)


def usual_ranges(measures: DataFrame) -> DataFrame:
    """Quartiles and margin of each measure per language; the row with ``overall = 1`` is of the whole corpus."""
    quartiles = [F.percentile_approx(x, [0.25, 0.75], 1000).alias(x) for x in BANDS]
    found = measures.where(f"n_words >= {MIN_WORDS}").rollup("lang").agg(F.grouping("lang").alias("overall"), F.count("*").alias("n"), *quartiles)
    found = found.where(f"overall = 1 OR lang IS NOT NULL AND n >= {MIN_DOCUMENTS}")
    for x, (width, least) in BANDS.items():
        margin = width * F.greatest(F.col(x)[1] - F.col(x)[0], F.lit(least))
        found = found.withColumn(x, F.struct(F.col(x)[0].alias("low"), F.col(x)[1].alias("high"), margin.alias("margin")))
    return found.select("overall", F.col("lang").alias("range_lang"), F.struct(*BANDS).alias("usual"))


def fertility_rules(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Judge ``documents``: base counts, token measures and ``kept``, one row per document.

    ``base_failed`` marks texts that are too short or repeat themselves.  Others
    are kept unless a measure leaves its usual range.  A null ``lang`` takes the
    ranges of the whole corpus.
    """
    measures = stored(text_measures(documents, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), "fertility")
    ranges = usual_ranges(measures)
    overall = ranges.where("overall = 1").select(F.col("usual").alias("any_usual"))
    own = ranges.where("overall = 0").select("range_lang", "usual")
    judged = measures.join(own, F.col("lang") == F.col("range_lang"), "left").join(F.broadcast(overall), F.lit(True), "left")
    usual = F.coalesce("usual", "any_usual")
    unusual = F.lit(False)
    widening = 1 + F.sqrt(SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    for x in BANDS:
        # Rare bytes and much variety are no fault.
        margin = usual[x]["margin"] * widening
        below = F.lit(False) if x == "byte_share" else F.col(x) < usual[x]["low"] - margin
        above = F.lit(False) if x == "token_entropy" else F.col(x) > usual[x]["high"] + margin
        unusual = unusual | F.coalesce(below | above, F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select(*measures.columns, failed.alias("base_failed"), (~failed & ~unusual).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return fertility_rules(table(spark, tables_dir, "documents"))
