"""Tokenizers follow the JDK's String.split rule for one-character
delimiters: trailing empty tokens dropped, all others kept."""

import time

import pytest
from pyspark.sql import functions as F

from wayline.functions.render import transport_text, tuple_line, word_count_line
from wayline.functions.text import split_space, split_whitespace

CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], [""]),
    ("  ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\t", ["a"], ["a\t"]),
    ("A a a,", ["A", "a", "a,"], ["A", "a", "a,"]),
    ("a\x0bb", ["a", "b"], ["a\x0bb"]),
    ("a\u00a0b", ["a\u00a0b"], ["a\u00a0b"]),
    ("a\r", ["a"], ["a\r"]),
    ("a\n", ["a"], ["a\n"]),
    ("\ufeffa\u3000b\f c", ["\ufeffa\u3000b", "", "c"], ["\ufeffa\u3000b\f", "c"]),
    (" \t\n", [], ["", "\t\n"]),
    ("x\ny", ["x", "y"], ["x\ny"]),
]


def python_split(value: str, delimiters: str) -> list[str]:
    """Brute-force model: split at every delimiter, drop trailing empties."""
    parts, cur = [], ""
    for ch in value:
        if ch in delimiters:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    if value == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i INT, value STRING")
    rows = df.select("i", split_whitespace("value").alias("ws"), split_space("value").alias("sp")).collect()
    return {r["i"]: (r["ws"], r["sp"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_split_matches_expected(tokens, i):
    value, ws, sp = CASES[i]
    assert tokens[i] == (ws, sp)
    assert python_split(value, " \t\n\x0b\f\r") == ws
    assert python_split(value, " ") == sp


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "value STRING")
    assert df.select(split_whitespace("value").alias("t")).first()["t"] is None


def test_renderings(spark):
    df = spark.createDataFrame([("w", 2, 1, "a", None), ("", 3, 1, None, "b")], "w STRING, c BIGINT, p BIGINT, s STRING, d STRING")
    rows = df.select(
        word_count_line("w", "c").alias("wc"),
        tuple_line("w", "c").alias("t"),
        transport_text(F.col("p"), F.col("s"), F.col("d")).alias("tr"),
    ).collect()
    assert [r["wc"] for r in rows] == ["w : 2", " : 3"]
    assert [r["t"] for r in rows] == ["(w,2)", "(,3)"]
    assert [r["tr"] for r in rows] == ["Transport{prodId=1, from=a, to=null}", "Transport{prodId=1, from=null, to=b}"]


def test_long_runs_of_whitespace_take_linear_time(spark):
    began = time.monotonic()
    rows = spark.createDataFrame([("a" + " " * 200_000 + "b",)], "value string").select(F.size(split_whitespace("value")).alias("n"))
    assert rows.first().n == 200_001
    assert time.monotonic() - began < 20
