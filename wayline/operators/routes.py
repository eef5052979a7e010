"""Route detection: time-bounded chains of connected legs per product.

A route pattern has an origin, a destination, a least number of middle legs
and a time bound.  Per product, legs are ordered by ``(t, key)``:

* every leg departing from the origin starts a chain;
* ``m1`` is the first later leg departing where the start arrived, and
  ``m(i+1)`` the first leg after ``m(i)`` departing where ``m(i)`` arrived;
  the chain stops at a missing link or at a leg not earlier than
  ``start + bound``;
* for each prefix ``m1..mk`` with ``k`` at least the minimum, the end is the
  first leg after ``mk`` departing where ``mk`` arrived and arriving at the
  destination; the prefix is a match if the end is earlier than
  ``start + bound``.

Locations compare null-safely.  Matches may share legs and one start may
give several.

A route ends within its bound, so legs are dealt by product and by stretches of
time, and each stretch also gets the legs that its last start can reach.  So one
shuffle brings together all that a chain needs, however long it is, and a busy
product is spread over as many tasks as its legs span stretches.  A task finds both
"first later leg" links for whole batches of legs and follows all chains of a batch
together, one link per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wayline.functions.render import stage_text
from wayline.operators.groups import whole_groups
from wayline.operators.ordered import time_bucket

DEFAULT_BUCKET_SECONDS = 3600
RULES_SCHEMA = "rule_id BIGINT, origin STRING, destination STRING, min_middle INT, within_ms BIGINT"


@dataclass(frozen=True)
class RoutePattern:
    """A route to detect.  The defaults are the standard pattern: from ``a``
    to ``h`` with at least four middle legs, within 24 hours."""

    origin: str = "a"
    destination: str = "h"
    min_middle: int = 4
    within_ms: int = 24 * 3600 * 1000
    rule_id: int = 1


def rules_frame(spark: SparkSession, patterns: list[RoutePattern]) -> DataFrame:
    return spark.createDataFrame(
        [(p.rule_id, p.origin, p.destination, p.min_middle, p.within_ms) for p in patterns], RULES_SCHEMA
    )


@dataclass(frozen=True)
class StageConditions:
    """What a route's first leg, middle legs and last leg must satisfy besides
    the rule: Boolean columns over the legs.  ``None`` sets no condition; a null
    result counts as false.  Legs that fail a stage's condition are passed over."""

    start: Column | None = None
    middle: Column | None = None
    end: Column | None = None


@dataclass
class RouteChains:
    """The chains that were followed, one row per rule and start: ``rule_id,
    prod_id, start_key, start_t``, ``path`` and ``ends``.

    ``path`` is an array of ``struct<key, t, src, dst>``, the start first.
    ``ends`` has a ``struct<n_middle, key, t, src, dst>`` for each match, in order."""

    starts: DataFrame

    @property
    def chains(self) -> DataFrame:
        """One row per leg of a chain; step 0 is the start itself."""
        legs = self.starts.select("rule_id", "prod_id", "start_key", "start_t", F.posexplode("path").alias("step", "leg"))
        return legs.select("rule_id", "prod_id", "start_key", "start_t", "step", "leg.*")

    def found(self) -> DataFrame:
        """One row per match without its path: ``rule_id, prod_id, start_key,
        end_key, n_middle, start_t, end_t``."""
        return self._found()

    def matches(self) -> DataFrame:
        """``found`` with ``middle_keys``, the chain's ``path`` and the places of
        the last leg, ``end_src`` and ``end_dst``."""
        middle = F.transform(F.slice("path", 2, F.col("n_middle")), lambda leg: leg["key"])
        return self._found("path", end_src="src", end_dst="dst").select("*", middle.alias("middle_keys")).select(
            "rule_id", "prod_id", "start_key", "end_key", "n_middle", "start_t", "end_t", "middle_keys", "path", "end_src", "end_dst"
        )

    def _found(self, *more: str, **of_end: str) -> DataFrame:
        ends = self.starts.select("rule_id", "prod_id", "start_key", "start_t", *more, F.explode("ends").alias("end"))
        return ends.select(
            "rule_id", "prod_id", "start_key", F.col("end.key").alias("end_key"), "end.n_middle", "start_t",
            F.col("end.t").alias("end_t"), *more, *[F.col("end")[x].alias(name) for name, x in of_end.items()],
        )


# A task follows about so many links at once; with more, it takes fewer starts at a time.
_LINKS_AT_ONCE = 500_000
_NEVER = np.iinfo(np.int64).min


class _LegBatch:
    """Legs of whole products and stretches, sorted by ``(prod_id, stretch, t, key)``."""

    def __init__(self, legs: pa.RecordBatch, begins: np.ndarray):
        self.legs, n = legs, len(legs)
        self.rows = np.arange(n)
        self.t = pc.fill_null(legs["t"].cast(pa.int64()), 0).to_numpy()
        self.has_t = legs["t"].is_valid().to_numpy(zero_copy_only=False)
        self.begins = legs["begins"].to_numpy(zero_copy_only=False)
        self.fits = legs["fits"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        # Places are numbered, a null like any other, and then apart for each product and stretch.
        named = pa.concat_arrays([legs["src"], legs["dst"]]).dictionary_encode(null_encoding="encode")
        self.src, dst = np.split(named.indices.to_numpy(), 2)
        self.names = {name: i for i, name in enumerate(named.dictionary.to_pylist())}
        self.dst = dst
        group = np.repeat(np.arange(len(begins)), np.diff([*begins, n])) * len(self.names)
        places = np.unique(np.r_[group + self.src, group + dst], return_inverse=True)[1]
        self.leaves, self.arrives = np.split(places, 2)
        self.known: dict[tuple, np.ndarray] = {}

    def first_later(self, fit: int | None, *destination: str | None) -> np.ndarray:
        """For each leg, the row of the first later one that departs where it arrived
        and fits, or -1."""
        if (fit, *destination) not in self.known:
            chosen = np.ones(len(self.rows), bool) if fit is None else self.fits[:, fit]
            if destination:
                chosen = chosen & (self.dst == self.names.get(destination[0], -1))
            n = len(self.rows)
            # The last one arrives nowhere, so every search ends at some departure.
            departures = np.r_[np.sort(self.leaves[chosen] * n + self.rows[chosen]), 2 * n * n]
            found = departures[np.searchsorted(departures, self.arrives * n + self.rows, side="right")]
            linked = (found // n == self.arrives) & self.legs["prod_id"].is_valid().to_numpy(zero_copy_only=False)
            self.known[(fit, *destination)] = np.where(linked, found % n, -1)
        return self.known[(fit, *destination)]

    def follow(self, rule: Row, begin: int | None, middle: int | None, end: int | None, matched_only: bool) -> Iterator[pa.RecordBatch]:
        """The chains of one rule; conditions are given by their places in ``fits``."""
        chosen = self.begins & (self.src == self.names.get(rule["origin"], -1))
        starts = self.rows[chosen if begin is None else chosen & self.fits[:, begin]]
        if len(starts):
            yield from self._follow(rule, starts, self.first_later(middle), self.first_later(end, rule["destination"]), matched_only)

    def _follow(self, rule: Row, starts: np.ndarray, nexts: np.ndarray, ends: np.ndarray, matched_only: bool) -> Iterator[pa.RecordBatch]:
        within = rule["within_ms"]
        limit = np.where(self.has_t[starts], self.t[starts] + within * 1000, _NEVER) if within is not None else np.full(len(starts), _NEVER)

        def linked(chain: np.ndarray, to: np.ndarray) -> np.ndarray:
            return (to >= 0) & (self.t[to] < limit[chain])

        chain, at = np.arange(len(starts)), starts
        steps, n_links = [], 0
        while len(at):
            steps.append((chain, at))
            n_links += len(at)
            if n_links > _LINKS_AT_ONCE and len(starts) > 1:
                for part in np.array_split(starts, 2):
                    yield from self._follow(rule, part, nexts, ends, matched_only)
                return
            to = nexts[at]
            more = linked(chain, to)
            chain, at = chain[more], to[more]

        def lists(found: list[tuple[np.ndarray, ...]], **own: np.ndarray) -> pa.ListArray:
            """One list of legs per start, in the order of steps."""
            chain, rows = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(chain, kind="stable")
            offsets = np.r_[0, np.cumsum(np.bincount(chain, minlength=len(starts)))].astype(np.int32)
            picked = {name: pa.array(x[order]) for name, x in own.items()}
            picked |= {x: self.legs[x].take(pa.array(rows[order])) for x in ("key", "t", "src", "dst")}
            return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([*picked.values()], [*picked]))

        none = np.zeros(0, np.int64)
        found, n_middle = [(none, none)], [none.astype(np.int32)]
        for step, (chain, at) in enumerate(steps):
            if rule["min_middle"] is not None and step >= rule["min_middle"]:
                ended = linked(chain, ends[at])
                found.append((chain[ended], ends[at][ended]))
                n_middle.append(np.full(ended.sum(), step, np.int32))
        if matched_only:
            matched = np.zeros(len(starts), bool)
            matched[np.concatenate([chain for chain, _ in found])] = True
            number = np.cumsum(matched) - 1
            steps = [(number[chain[matched[chain]]], at[matched[chain]]) for chain, at in steps]
            found = [(number[chain], to) for chain, to in found]
            starts = starts[matched]
            if not len(starts):
                return
        path = lists(steps)
        taken = pa.array(starts)
        yield pa.RecordBatch.from_pydict({
            "rule_id": pa.array([rule["rule_id"]] * len(starts), pa.int64()),
            "prod_id": self.legs["prod_id"].take(taken), "start_key": self.legs["key"].take(taken), "start_t": self.legs["t"].take(taken),
            "path": path, "ends": lists(found, n_middle=np.concatenate(n_middle)),
        })


def follow_chains(
    spark: SparkSession,
    legs: DataFrame,
    rules: DataFrame,
    work_dir: str,
    bucket_seconds: int | None = None,
    starts_where: Column | None = None,
    conditions: Mapping[int, StageConditions] | None = None,
    matched_only: bool = False,
) -> RouteChains:
    """Follow every chain of every rule over ``legs`` (``prod_id, key, t,
    src, dst``); the chains are written to ``work_dir``.  Equal rows are one leg;
    they meet in the shuffle that deals the legs, so callers needn't drop them.

    ``starts_where`` narrows the starts by a condition on ``legs``; incremental
    jobs use it to recompute only the starts a batch affects.
    ``conditions`` adds conditions per stage to rules, by ``rule_id``; they may
    use any column of ``legs``.
    ``matched_only`` keeps only the chains that have a match; most have none, so
    jobs that return matches write and read much less.

    A task holds a product's legs of one stretch and of the longest bound after it.
    Stretches are as long as that bound; shorter ones (``bucket_seconds``) spread a
    busy product further, but legs are sent more often.
    """
    rows = rules.select(*[c.split()[0] for c in RULES_SCHEMA.split(", ")]).collect()
    fits: list[Column] = []

    def place(condition: Column | None) -> int | None:
        if condition is None:
            return None
        fits.append(F.coalesce(condition, F.lit(False)))
        return len(fits) - 1

    placed = []
    for r in rows:
        extra = (conditions or {}).get(r["rule_id"], StageConditions())
        placed.append((r, place(extra.start), place(extra.middle), place(extra.end)))

    bound = max([-(-(r["within_ms"] or 0) // 1000) for r in rows], default=0)
    stretch = bucket_seconds or max(bound, DEFAULT_BUCKET_SECONDS)
    own = F.coalesce(time_bucket("t", stretch), F.lit(0))
    begins = F.lit(True) if starts_where is None else F.coalesce(starts_where, F.lit(False))
    dealt = (
        legs.select(
            "prod_id", F.explode(F.sequence(own - max(-(-bound // stretch), 0), own)).alias("stretch"), own.alias("own"), "t", "key", "src", "dst",
            begins.alias("begins"), (F.array(*fits) if fits else F.array().cast("array<boolean>")).alias("fits"),
        )
        .withColumn("begins", F.col("begins") & (F.col("stretch") == F.col("own")))
        .drop("own")
        .repartition("prod_id", "stretch")
        .distinct()
        .sortWithinPartitions("prod_id", "stretch", "t", "key")
    )

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first_rows in whole_groups(batches, 2):
            found = _LegBatch(batch, first_rows)
            for rule in placed:
                yield from found.follow(*rule, matched_only)

    key, prod_id = (legs.schema[x].dataType.simpleString() for x in ("key", "prod_id"))
    schema = (
        f"rule_id BIGINT, prod_id {prod_id}, start_key {key}, start_t TIMESTAMP, "
        f"path ARRAY<STRUCT<key: {key}, t: TIMESTAMP, src: STRING, dst: STRING>>, ends ARRAY<STRUCT<n_middle: INT, key: {key}, t: TIMESTAMP, src: STRING, dst: STRING>>"
    )
    dealt.mapInArrow(follow, schema).write.mode("overwrite").parquet(work_dir)
    return RouteChains(spark.read.schema(schema).parquet(work_dir))


def render_match_lines(matches: DataFrame) -> DataFrame:
    """Three cumulative text lines per match: the start stage, then start and
    middle, then start, middle and end; each stage is ``[leg, leg, ...]``."""

    def leg(x):
        return F.struct(F.col("prod_id").alias("prod_id"), x["src"].alias("src"), x["dst"].alias("dst"))

    start = stage_text(F.transform(F.slice("path", 1, 1), leg))
    middle = stage_text(F.transform(F.slice("path", 2, F.col("n_middle")), leg))
    end = stage_text(F.array(F.struct(F.col("prod_id").alias("prod_id"), F.col("end_src").alias("src"), F.col("end_dst").alias("dst"))))
    lines = F.array(start, F.concat(start, middle), F.concat(start, middle, end))
    return matches.select(
        "prod_id", "start_key", "n_middle", F.posexplode(lines).alias("line_no", "text")
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))
