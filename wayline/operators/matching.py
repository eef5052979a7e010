"""Route patterns whose conditions look at the legs matched so far, and earliest arrivals.

Both read one product's legs in order.  Since a route ends within a time bound, legs
are dealt by product and by stretches as long as the bound; a stretch also gets the
legs of the next one, and gives the routes that begin in it.  So a busy product is
spread over as many tasks as its legs span bounds, and a leg is read twice.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.groups import GroupFunction, apply_groups
from wayline.operators.routes import RoutePattern

Leg = Any  # A named tuple with the columns of the legs: t, key, src, dst and further ones.
Condition = Callable[[Leg, tuple], bool]


def _always(leg: Leg, matched: tuple) -> bool:
    return True


@dataclass(frozen=True)
class MatchConditions:
    """What a leg must satisfy, given the tuple of legs matched before it.

    A start is asked with an empty tuple.  These come on top of the pattern: a start
    leaves the origin, each leg leaves where the one before arrived, and the end
    arrives at the destination.  Legs that fail are passed over.
    """

    start: Condition = _always
    middle: Condition = _always
    end: Condition = _always


def _without_return(leg: Leg, matched: tuple) -> bool:
    touched = {x.dst for x in matched} | {matched[0].src if matched else leg.src}
    return leg.dst not in touched


# A route that touches no place twice.
NO_RETURN = MatchConditions(_without_return, _without_return, _without_return)


def _by_stretch(legs: DataFrame, bound_us: int, latest_first: bool, function: GroupFunction, columns: str) -> DataFrame:
    """Call ``function`` with ``(prod_id, stretch)`` and the legs of that stretch and the next."""
    own = F.floor(F.unix_micros("t") / F.lit(bound_us)).cast("bigint")
    dealt = legs.withColumn("_stretch", F.explode(F.array(own, own - 1)))
    order = [F.desc("t"), F.desc("key")] if latest_first else ["t", "key"]
    return apply_groups(dealt, ["prod_id", "_stretch"], function, columns, order).drop("_stretch")


def _legs(records: Iterable[pa.RecordBatch]) -> Iterator[Leg]:
    kind = None
    for batch in records:
        kind = kind or namedtuple("Leg", batch.schema.names)
        yield from map(kind._make, zip(*(x.to_pylist() for x in batch.columns)))


def _stretch_of(t: dt.datetime, bound_us: int) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=t.tzinfo)) // dt.timedelta(microseconds=bound_us)


def match_routes(
    legs: DataFrame, pattern: RoutePattern, conditions: MatchConditions, select: Callable[[tuple, Leg], Iterable[tuple]], columns: str
) -> DataFrame:
    """Find routes by conditions on the legs matched so far.

    ``legs`` has ``prod_id, key, t, src, dst`` and any columns that conditions use.
    Every start opens a chain, which takes the first later leg that fits, again and
    again.  For each chain of at least ``pattern.min_middle`` middle legs, the first
    later leg that fits as an end makes a match.

    ``select`` gets the matched legs before the end, and the end; it gives any number
    of tuples for ``columns``.  The result has ``prod_id`` and those columns.

    Open chains wait at the place where they arrived, so a leg only meets the chains
    that it may continue.
    """
    bound = dt.timedelta(milliseconds=pattern.within_ms)
    bound_us = pattern.within_ms * 1000

    def match(group: tuple, records: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chains, ends = defaultdict(list), defaultdict(list)
        for leg in _legs(records):
            # Chains that wait for their end.
            if leg.dst == pattern.destination and leg.src in ends:
                left = []
                for matched in ends.pop(leg.src):
                    if leg.t < matched[0].t + bound:
                        if conditions.end(leg, matched):
                            yield from select(matched, leg)
                        else:
                            left.append(matched)
                if left:
                    ends[leg.src] = left
            waiting = chains.pop(leg.src, [])
            grown, left = [], []
            for matched in waiting:
                if leg.t < matched[0].t + bound:
                    fits = conditions.middle(leg, matched)
                    (grown if fits else left).append((*matched, leg) if fits else matched)
            if left:
                chains[leg.src] = left
            if leg.src == pattern.origin and _stretch_of(leg.t, bound_us) == group[1] and conditions.start(leg, ()):
                grown.append((leg,))
            if grown:
                chains[leg.dst] += grown
                ends[leg.dst] += [x for x in grown if len(x) > pattern.min_middle]

    return _by_stretch(legs, bound_us, False, match, columns)


def earliest_arrivals(legs: DataFrame, pattern: RoutePattern) -> DataFrame:
    """For each start that has a route over any connected legs, the end that comes first.

    ``legs`` has ``prod_id, key, t, src, dst``.  Returns ``prod_id, start_key,
    start_t, end_key, end_t``.

    Legs are read from the last to the first.  For each place and each number of
    middle legs still asked for, only the earliest end of all later departures is
    kept; a leg takes over what is known where it arrives.  So the work grows with the
    legs, not with the routes.
    """
    bound = dt.timedelta(milliseconds=pattern.within_ms)
    bound_us, needs = pattern.within_ms * 1000, range(pattern.min_middle + 1)

    def arrive(group: tuple, records: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Per place: the earliest end with 0, 1, 2, ... middle legs still to come.
        known: dict[str | None, list] = {}
        nothing = [None for _ in needs]
        for leg in _legs(records):
            after = known.get(leg.dst, nothing)
            end = after[-1]
            if leg.src == pattern.origin and end and end[0] < leg.t + bound and _stretch_of(leg.t, bound_us) == group[1]:
                yield leg.key, leg.t, end[1], end[0]
            own = (leg.t, leg.key) if leg.dst == pattern.destination else None
            here = known.get(leg.src, nothing)
            ways = [[here[n], after[max(n - 1, 0)], own if n == 0 else None] for n in needs]
            known[leg.src] = [min((x for x in way if x), default=None) for way in ways]

    columns = "start_key BIGINT, start_t TIMESTAMP, end_key BIGINT, end_t TIMESTAMP"
    return _by_stretch(legs.select("prod_id", "t", "key", "src", "dst"), bound_us, True, arrive, columns)
