"""Main text of web pages by wrappers inferred for each host.

Pages of a host come from few templates.  A page is a stream of tags and text
slots; neighbouring repetitions fold into one repeated group.  Streams that share
most slots outside menus and the like come from one template.  They are aligned
one after another, and parts that only some have become optional, which gives
one wrapper for each template.  Slots that every page fills with the same text
belong to the template.  Of the others, those of the article make up the main
text of a page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.tables import stored, table

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that stand inside a line of text, and those without an end tag.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and parts of class and id names, that hold no article text.
FURNITURE = frozenset("head nav header footer aside form button select textarea iframe menu dialog".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent|notice|popup|modal"
    r"|comments?|replies|disqus|share|social|related|newsletter|subscribe|login|search|pagination|widget|toolbar)(?:$|[\s_-])",
    re.I,
)
ARTICLE = re.compile(r"^(?:article|main)\b|(?:^|[\s._-])(?:article|main|content|post|entry|story)(?:$|[\s._-])", re.I)
_LONGEST_GROUP = 8


def slots(page: str) -> Iterator[tuple[str, str]]:
    """The blocks of a page in order: the path of the elements around each, and its text."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        if text := " ".join(html.unescape("".join(parts)).split()):
            yield "/".join(x for tag, x in stack if tag not in INLINE), text
        parts.clear()

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            continue
        else:
            yield from block()
            if token[2]:
                if any(x == tag for x, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in VOID:
                if stack and stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                    stack.pop()  # its end tag may be left out
                elif stack and stack[-1][0] == "p":
                    stack.pop()
                names = " ".join(filter(None, (x for found in _NAMES.findall(token[4]) for x in found)))
                names = re.sub(r"\d+", "0", names)  # numbers often tell pages apart, not templates
                stack.append((tag, f"{tag}.{names}".rstrip(".").replace("/", "-")))
    parts.append(page[at:] if "<" not in page[at:] else page[at:].split("<")[0])
    yield from block()


def fold(stream: list[str]) -> list[str]:
    """Leave one of each run of equal neighbouring groups."""
    out: list[str] = []
    for token in stream:
        out.append(token)
        for n in range(1, min(_LONGEST_GROUP, len(out) // 2) + 1):
            if out[-n:] == out[-2 * n : -n]:
                del out[-n:]
                break
    return out


def align(wrapper: list[tuple[str, bool]], stream: list[str]) -> list[tuple[str, bool]]:
    """Widen ``wrapper``, slots with a mark for optional ones, until it also matches ``stream``."""
    out: list[tuple[str, bool]] = []
    for kind, a, b, c, d in SequenceMatcher(None, [x for x, _ in wrapper], stream, autojunk=False).get_opcodes():
        if kind == "equal":
            out += wrapper[a:b]
        else:
            out += [(x, True) for x, _ in wrapper[a:b]] + [(x, True) for x in stream[c:d]]
    return out


def _is_furniture(path: str) -> bool:
    return any(x.split(".")[0] in FURNITURE or FURNITURE_NAMES.search(x.partition(".")[2]) for x in path.split("/"))


def article_slots(wrapper: list[tuple[str, bool]], varying: set[str]) -> list[str]:
    """Slots of a template's article: what its pages don't all share, within elements marked as an article if there are such.

    Where nothing varies, as with a single page, no slot can be told from the template's own text.
    """
    always = {x for x, optional in wrapper if not optional}
    open_ = [x for x in dict.fromkeys(x for x, _ in wrapper) if not _is_furniture(x)]
    own = [x for x in open_ if x in varying or x not in always] if varying.intersection(open_) else open_
    return [x for x in own if any(ARTICLE.search(y) for y in x.split("/"))] or [x for x in own if x in varying] or own


def templates(streams: list[list[str]]) -> list[list[int]]:
    """Indexes of the streams of each template: those that share at least half of the slots of the smaller one, furniture aside."""
    found: list[tuple[set[str], list[int]]] = []
    for i, stream in enumerate(streams):
        open_ = {x for x in stream if not _is_furniture(x)}
        shares = [len(open_ & held) / max(1, min(len(open_), len(held))) for held, _ in found]
        if shares and max(shares) >= 0.5:
            held, members = found[shares.index(max(shares))]
            held |= open_
            members.append(i)
        else:
            found.append((open_, [i]))
    return [members for _, members in found]


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """``(wrapper_host, templates)``: for each host of ``pages(host, html)``, all ``slots`` and the ``article`` slots of its templates."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                held: dict[str, list[str]] = {}
                found = list(slots(page or ""))
                for path, text in found:
                    held.setdefault(path, []).append(text)
                stream = "\n".join(fold([x for x, _ in found]))
                stream_id = int.from_bytes(blake2b(stream.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                rows.append({"host": host, "stream_id": stream_id, "stream": stream, "slot": None, "text": None})
                rows += [{"host": host, "stream_id": stream_id, "stream": None, "slot": x, "text": zlib.crc32("\n".join(texts).encode())} for x, texts in held.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("stream_id", pa.int64()), ("stream", pa.string()), ("slot", pa.string()), ("text", pa.int64())]))

    def infer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        named = sorted((x.stream.split("\n"), x.stream_id) for x in rows[rows["stream"].notna()].itertuples() if x.stream)
        texts = {stream_id: group for stream_id, group in rows[rows["slot"].notna()].groupby("stream_id")}
        out = []
        for members in templates([stream for stream, _ in named]):
            wrapper = [(x, False) for x in named[members[0]][0]]
            for i in members[1:]:
                wrapper = align(wrapper, named[i][0])
            span = pd.concat([texts[named[i][1]] for i in members]).groupby("slot").agg({"low": "min", "high": "max"})
            article = article_slots(wrapper, set(span.index[span["low"] != span["high"]]))
            out.append({"slots": sorted({x for x, _ in wrapper if not _is_furniture(x)}), "article": article})
        return pd.DataFrame({"wrapper_host": [key[0]], "templates": [out]})

    found = pages.select("host", "html").mapInArrow(describe, "host string, stream_id bigint, stream string, slot string, text bigint")
    # Pages with equal streams fall together here, so a host has few rows left.
    found = found.groupBy("host", "stream_id", "stream", "slot").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return found.groupBy("host").applyInPandas(infer, "wrapper_host string, templates array<struct<slots: array<string>, article: array<string>>>")


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``, one row per page.

    Character references are decoded, white space in a block becomes one space, and
    blocks follow each other with one space between.  A page without an article,
    or a null one, has an empty text.  Pages without a readable host share a wrapper.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, known in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist()):
                found = list(slots(page or ""))
                paths = {path for path, _ in found}
                template = max(known or (), key=lambda x: len(paths.intersection(x["slots"])), default={"article": ()})
                wanted = set(template["article"])
                texts.append(" ".join(text for path, text in found if path in wanted))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).withColumn("host", _host())
    known = stored(wrappers(pages), "wrappers")
    return pages.join(known, F.col("host") == F.col("wrapper_host"), "left").select("page_id", "url", "html", "templates").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, tables_dir, "pages"))
