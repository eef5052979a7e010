"""Toxicity scores from boosted trees over a few dense features.

The features of a text are the density of words from two lexicons, how often
such words stand near a second-person pronoun, and the rates of capitals,
exclamation and question marks, and obfuscated words.  One lexicon is a short
list of common insults; the other is learned from labelled texts, as whole
words and as word beginnings, which also catches inflected forms.  An isotonic
fit turns the trees' output into the share of toxic texts at that output.

Labelled texts are dealt by the CRC-32 of their ``doc_id`` modulo 4.  Remainder 2 is
held out.  Trees and calibration learn from halves of 1 and 3, with a lexicon from
0, so that they see how well a lexicon does on new texts; the lexicon for scoring
comes from all three.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.arrays import LOWER, SPACE, Texts, blocks, mix, prefix_sums, span_hashes, sums_by, words
from wayline.llm.tables import stored, table

THRESHOLD = 0.3
#: The models are fitted on at most about this many labelled texts.
LABELLED_ROWS = 40_000
LEXICON_TERMS = 10_000
PREFIX_BYTES = (4, 5, 6)
NEAR_WORDS = 5

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = (
    "idiot idiots idiotic moron morons moronic stupid dumb loser losers pathetic worthless disgusting scum trash garbage clown clowns "
    "imbecile cretin filthy vermin bastard bitch asshole idioten dumm dummkopf trottel arschloch abschaum widerlich wertlos versager "
    "idiote stupide connard connasse salaud imbécile ordure minable idiota estúpido estúpida imbécil basura asqueroso patético escoria"
).split()
PRONOUNS = (
    "you your yours yourself ya u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro"
).split()

FEATURES = ("insults", "learned", "learned_share", "near_pronoun", "capitals", "marks", "obfuscated", "length")


def _hashes(terms: Iterable[str]) -> np.ndarray:
    data = [x.encode() for x in terms]
    ends = np.cumsum([len(x) for x in data])
    joined = np.frombuffer(b"".join(data), np.uint8)
    return np.sort(span_hashes(prefix_sums(joined, LOWER), ends - [len(x) for x in data], ends))


def _word_terms(texts: Texts) -> tuple:
    """Words without edge punctuation, and the hashes of each and of its beginnings."""
    spans = words(texts)
    letter = (texts.data >= 0x80) | ((LOWER[texts.data] >= 97) & (LOWER[texts.data] <= 122))
    end = spans.end.copy()
    for _ in range(3):
        end -= (end - spans.start > 1) & ~letter[end - 1]
    sums = prefix_sums(texts.data, LOWER)
    whole = span_hashes(sums, spans.start, end)
    starts = [span_hashes(sums, spans.start, np.minimum(spans.start + n, end)) for n in PREFIX_BYTES]
    return spans, end, letter, [whole, *starts]


def _known(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(hashes), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a block: in how many toxic and other texts it occurs."""
    for block in blocks(batches, "text"):
        spans, _, _, terms = _word_terms(Texts.of(block.column("text")))
        toxic = block.column("toxic").to_numpy()
        owner, values = np.tile(spans.text, len(terms)), np.concatenate(terms)
        # Each term counts once for a text.
        once = np.unique(mix(values + owner.astype(np.uint64)), return_index=True)[1]
        owner, values = owner[once], values[once]
        values, inverse = np.unique(values, return_inverse=True)
        n_toxic = np.bincount(inverse, toxic[owner], minlength=len(values)).astype(np.int64)
        total = np.bincount(inverse, minlength=len(values))
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n_toxic), pa.array(total - n_toxic)], ["term", "toxic", "other"])


def learned_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of at most ``LEXICON_TERMS`` terms that mark toxic texts of ``labelled(text, toxic)``."""
    counts = labelled.select("text", "toxic").mapInArrow(_count_terms, "term bigint, toxic bigint, other bigint")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = counts.where("toxic >= 3 AND toxic >= 9 * other").orderBy(F.desc("toxic"), "other", "term").limit(LEXICON_TERMS)
    return np.sort(np.array([x.term for x in telling.select("term").collect()], np.int64).view(np.uint64))


def text_features(documents: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``FEATURES`` of whole texts as an array; a null or empty text has zeros."""
    insults, pronouns = _hashes(INSULTS), _hashes(PRONOUNS)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = Texts.of(block.column("text"))
            spans, end, letter, terms = _word_terms(texts)
            insult = _known(terms[0], insults)
            learned = np.logical_or.reduce([_known(x, lexicon) for x in terms])
            near = np.r_[0, np.cumsum(_known(terms[0], pronouns))]
            at = np.flatnonzero(insult | learned)
            low, high = np.maximum(at - NEAR_WORDS, spans.first[:-1][spans.text[at]]), np.minimum(at + NEAR_WORDS + 1, spans.first[1:][spans.text[at]])
            addressed = np.zeros(len(insult), np.int64)
            addressed[at] = near[high] > near[low]
            # A digit or sign between letters, as in a word written to evade filters.
            odd = np.r_[0, np.cumsum(~letter & ~SPACE[texts.data] & (texts.data != 0x27) & (texts.data != 0x2D))]
            obfuscated = letter[spans.start] & letter[end - 1] & (odd[end] > odd[spans.start]) if len(end) else insult

            n_words, n_bytes = np.maximum(spans.counts, 1), np.maximum(np.diff(texts.offsets), 1)
            per_word = [sums_by(spans.first, x.astype(np.int64)) for x in (insult, learned, addressed, obfuscated)]
            capitals = sums_by(texts.offsets, ((texts.data >= 65) & (texts.data <= 90)).astype(np.int64))
            marks = sums_by(texts.offsets, ((texts.data == 0x21) | (texts.data == 0x3F)).astype(np.int64))
            columns = [
                1000 * per_word[0] / n_words, np.log1p(per_word[1]), 1000 * per_word[1] / n_words, 1000 * per_word[2] / n_words,
                capitals / n_bytes, marks / n_bytes, per_word[3] / n_words, np.log1p(spans.counts),
            ]
            flat = np.stack(columns, 1).ravel()
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(columns)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "features"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(measure, documents.select("doc_id", F.lit(None).cast("array<double>").alias("features")).schema)


def fold(doc_id: str | Column = "doc_id") -> Column:
    """0 to 3 by the id alone; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``documents(doc_id, text)`` after learning from ``labels(doc_id, toxic)``.

    Returns one row per document: ``doc_id, held_out, score, predicted``.  Of
    repeated labels the toxic one counts; null labels don't.  Without labels of
    both kinds to learn from, the score is the share of toxic labels.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(fold() != 2).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = known.count()
    if n > LABELLED_ROWS:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * LABELLED_ROWS / n))
    # The broadcast is bounded by LABELLED_ROWS.
    labelled = stored(documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id"), "toxicity")
    lexicon = learned_lexicon(labelled.where(fold() == 0))
    new = labelled.where(fold() != 0).withColumn("doc_id", F.struct(F.xxhash64("doc_id").alias("deal"), "toxic"))
    new = text_features(new, lexicon).select((F.pmod("doc_id.deal", F.lit(2)) == 0).alias("fits"), F.col("doc_id.toxic").cast("double").alias("toxic"), array_to_vector("features").alias("features"))
    new = new.coalesce(4).persist()
    kinds = {(x.fits, x.toxic): x["count"] for x in new.groupBy("fits", "toxic").count().collect()}
    rows = text_features(documents, learned_lexicon(labelled)).select("doc_id", array_to_vector("features").alias("features"))
    if not all(kinds.get((f, y)) for f in (True, False) for y in (0.0, 1.0)):
        toxic = sum(n for (_, y), n in kinds.items() if y)
        scored = rows.withColumn("score", F.lit(toxic / max(1, sum(kinds.values()))))
    else:
        trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.2, minInstancesPerNode=3, seed=7, predictionCol="")
        trees = trees.fit(new.where("fits"))
        raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
        calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw(new.where("NOT fits")))
        scored = calibrated.transform(raw(rows))
    new.unpersist()
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` less those that are predicted toxic."""
    toxic = toxicity_scores(documents, labels).where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return documents.join(toxic, documents["doc_id"].eqNullSafe(toxic["toxic_id"]), "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
