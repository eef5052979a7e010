"""Tokenizers with the JDK's ``String.split`` rule, as Column expressions.

The rule: split at every single delimiter character and drop trailing
empty tokens only.  So an empty line gives one empty token, a line of only
delimiters gives none, and doubled or leading delimiters give empty tokens.
Spark's ``split`` keeps trailing empty tokens, so the trailing delimiters
are stripped first.  Everything stays inside the JVM (no Python UDF).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters of the JDK's "\s" class:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def _char_class(chars: str) -> str:
    escaped = "".join(
        c if c.isalnum() else "\\x{%X}" % ord(c) if ord(c) < 128 else re.escape(c)
        for c in chars
    )
    return f"[{escaped}]"


def java_split(col: Column | str, delimiters: str) -> Column:
    """Split ``col`` at each character of ``delimiters``, JDK style.

    Returns ``array<string>``; null input gives null.
    """
    value = F.col(col) if isinstance(col, str) else col
    cls = _char_class(delimiters)
    body = F.rtrim(value, F.lit(delimiters))
    empty = F.array().cast("array<string>")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(body == "", empty)
        .otherwise(F.split(body, cls, -1))
    )


def split_whitespace(col: Column | str) -> Column:
    """Tokens of ``col`` split at each ASCII whitespace character."""
    return java_split(col, ASCII_WHITESPACE)


def split_space(col: Column | str) -> Column:
    """Tokens of ``col`` split at each space (U+0020) only."""
    return java_split(col, " ")
