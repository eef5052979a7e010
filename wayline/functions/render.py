"""Text renderings of results, matching the printed forms of the jobs.

A null field prints as ``null``, as string concatenation does in Java.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def word_count_line(word: Column | str, count: Column | str) -> Column:
    """``word : count``, the sliding word count's printed line."""
    w, c = F.col(word) if isinstance(word, str) else word, F.col(count) if isinstance(count, str) else count
    return F.concat(_text(w), F.lit(" : "), _text(c))


def tuple_line(word: Column | str, count: Column | str) -> Column:
    """``(word,count)``, a printed two-field tuple with no spaces added."""
    w, c = F.col(word) if isinstance(word, str) else word, F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), _text(w), F.lit(","), _text(c), F.lit(")"))


def transport_text(prod_id: Column, src: Column, dst: Column) -> Column:
    """``Transport{prodId=P, from=S, to=D}``; the leg's time is not printed."""
    return F.concat(
        F.lit("Transport{prodId="), _text(prod_id),
        F.lit(", from="), _text(src),
        F.lit(", to="), _text(dst), F.lit("}"),
    )


def stage_text(legs: Column) -> Column:
    """A stage's legs, ``[leg, leg, ...]``, from an array of leg structs
    with fields ``prod_id``, ``src`` and ``dst``."""
    rendered = F.transform(legs, lambda leg: transport_text(leg["prod_id"], leg["src"], leg["dst"]))
    return F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]"))


def last_stop_and_count(legs: Column) -> Column:
    """``struct<location, stops>`` of an ordered array of legs with a ``dst``
    field: the last leg's destination and the number of legs, or ``("", 0)``
    for an empty array.  A null destination of the last leg stays null."""
    n = F.size(legs)
    last = F.when(n > 0, F.try_element_at(legs, F.lit(-1))["dst"]).otherwise(F.lit(""))
    return F.struct(last.alias("location"), F.greatest(n, F.lit(0)).cast("int").alias("stops"))
