"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A rolling hash covers each two lines in turn, and a chunk ends where it is less
than at both neighbouring lines.  Borders thus depend on nearby lines only, so a
passage is cut alike in every document, whatever stands before it, and a chunk
has two lines or more.  A chunk that occurs more than once stays where it comes
first, in the document with the smallest id, and goes elsewhere once its bytes
are found equal to the first's.  The passage mostly begins and ends inside other
chunks, so lines next to an equal chunk that are also next to the first go, too.
Near its ends a passage may be cut in another way than the first, but by one
border at most, and that within its outer two lines, so the next chunk and two
lines of the one beyond hold all that can be shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.tables import table


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def chunks(text: Column) -> Column:
    """The chunks of a text in order: ``position`` (from 0) and ``chunk``; a null has none.

    Only a text of one line has a chunk of one line.
    """

    def ends(rolling: Column) -> Column:
        def border(i: Column) -> Column:
            here = F.get(rolling, i - 1)
            return (i > 1) & (i < F.size(rolling) - 1) & (here < F.get(rolling, i - 2)) & (here <= F.get(rolling, i))

        return F.filter(F.sequence(F.lit(1), F.size(rolling)), lambda i: (i == F.size(rolling)) | border(i))

    def cut(lines: Column, end: Column) -> Column:
        def one(last: Column, k: Column) -> Column:
            begin = F.when(k > 0, F.get(end, k - 1)).otherwise(0)
            return F.struct(k.alias("position"), F.array_join(F.slice(lines, begin + 1, last - begin), "\n").alias("chunk"))

        return F.transform(end, one)

    def rolling(lines: Column) -> Column:
        return F.transform(lines, lambda x, i: F.xxhash64(F.get(lines, i - 1), x))

    return _named(_lines(text), lambda lines: _named(rolling(lines), lambda hashes: _named(ends(hashes), lambda end: cut(lines, end))))


def _common_lines(lines: Column, others: Column) -> Column:
    """How many lines both begin with; none if ``others`` is null."""
    differs = F.array_position(F.transform(lines, lambda x, i: x.eqNullSafe(F.get(others, i))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(lines)).cast("int")


def _kept_lines(all_: Column, gone: Column) -> Column:
    """Lines of the chunks ``all_`` that stay, when the chunks ``gone`` and what they have in common around them go."""

    def shared(k: Column, hits: Column, step: int, side: str, turn) -> Column:
        """How many lines of chunk ``k``, from the side of the equal chunk one or two before it (``step`` 1) or after it (-1)."""
        near, far = F.get(hits, k - step)[side], F.get(hits, k - 2 * step)[side]
        here, between = turn(_lines(F.get(all_, k)["chunk"])), turn(_lines(F.get(all_, k - step)["chunk"]))
        past = _common_lines(F.concat(between, here), turn(_lines(far))) - F.size(between)
        return F.greatest(F.when(near.isNotNull(), _common_lines(here, turn(_lines(near)))), F.when(far.isNotNull(), past), F.lit(0))

    def kept(hits: Column) -> Column:
        def of_chunk(c: Column, k: Column) -> Column:
            lines = _lines(c["chunk"])
            front, back = shared(k, hits, 1, "after", lambda x: x), shared(k, hits, -1, "before", F.reverse)
            left = F.slice(lines, front + 1, F.greatest(F.size(lines) - front - back, F.lit(0)))
            return F.when(F.get(hits, k).isNull(), left).otherwise(F.array().cast("array<string>"))

        return F.flatten(F.transform(all_, of_chunk))

    same = lambda c: F.get(F.filter(gone, lambda g: (g["position"] == c["position"]) & (g["first_chunk"] == c["chunk"])), F.lit(0))
    return _named(F.transform(all_, same), kept)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages of several lines cut from ``text``, and ``removed_lines`` added.

    Every row and column stays, but for a column ``removed_lines``, which is
    replaced.  A null text stays null, and a text that is all repetition becomes
    empty.  Rows that share a ``doc_id`` share their first chunks; a null
    ``doc_id`` comes before all others.  Chunks without a visible character are
    left alone, as are single lines.
    """
    texts = documents.select(F.col("doc_id").alias("chunk_doc"), F.explode(chunks(F.col("text"))).alias("c"))
    texts = texts.where(F.contains("c.chunk", F.lit("\n"))).where(F.col("c.chunk").rlike(r"\S"))
    places = texts.select(F.xxhash64("c.chunk").alias("chunk_hash"), F.struct("chunk_doc", "c.position").alias("place"))
    repeated = places.groupBy("chunk_hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")

    # Whole rows are needed twice by doc_id.  Both joins take the same columns, so Spark shuffles the texts once;
    # inside an array a row isn't narrowed to the fields that one of them uses.
    rows = documents.select("doc_id", F.array(F.struct("*")).alias("rows"))
    row = F.element_at("rows", 1)

    # The bytes of the first occurrence and its neighbours go to all others, which are compared in place.
    owners = repeated.groupBy(F.col("first.chunk_doc").alias("owner")).agg(F.collect_list(F.struct("first.position", "chunk_hash")).alias("held"))
    held = rows.join(owners, F.col("doc_id").eqNullSafe(F.col("owner")))

    def around(all_: Column) -> Column:
        def one(h: Column) -> Column:
            at = h["position"]
            near = lambda step: F.get(all_, at + step)["chunk"]
            beyond = lambda step: F.substring_index(F.get(all_, at + 2 * step)["chunk"], "\n", 2 * step)
            return F.struct(
                h["chunk_hash"].alias("chunk_hash"), at.alias("first_position"), F.get(all_, at)["chunk"].alias("first_chunk"),
                F.when(at > 0, F.concat_ws("\n", beyond(-1), near(-1))).alias("before"), F.when(at < F.size(all_) - 1, F.concat_ws("\n", near(1), beyond(1))).alias("after"),
            )

        return F.transform(F.col("held"), one)

    firsts = held.select(F.col("doc_id").alias("first_doc"), F.explode(_named(chunks(row["text"]), around)).alias("h")).select("first_doc", "h.*")
    firsts = firsts.where(F.xxhash64("first_chunk") == F.col("chunk_hash")).dropDuplicates(["chunk_hash"])
    is_first = F.col("place.chunk_doc").eqNullSafe(F.col("first_doc")) & (F.col("place.position") == F.col("first_position"))
    later = places.join(firsts, "chunk_hash").where(~is_first)
    gone = later.groupBy(F.col("place.chunk_doc").alias("gone_doc")).agg(F.collect_set(F.struct("place.position", "first_chunk", "before", "after")).alias("gone"))

    joined = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_doc")), "left").select(row.alias("row"), "gone")
    kept = F.when(F.col("gone").isNotNull(), _named(chunks(F.col("row.text")), lambda all_: _kept_lines(all_, F.col("gone"))))
    joined = joined.select("row", kept.alias("kept"))
    removed = F.coalesce(F.size(_lines(F.col("row.text"))) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0))
    text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text"))
    columns = [(text if x == "text" else F.col("row").getField(x)).alias(x) for x in documents.columns if x != "removed_lines"]
    return joined.select(*columns, removed.alias("removed_lines"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return without_repeated_passages(table(spark, tables_dir, "documents"))
