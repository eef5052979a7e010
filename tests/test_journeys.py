"""Routes with conditions on the legs so far, and earliest arrivals, against plain searches over random legs."""

import datetime as dt
import random
from collections import Counter, namedtuple

import pytest

from tests.helpers import assert_same_rows, duckdb_result
from wayline.operators.matching import NO_RETURN, MatchConditions, earliest_arrivals, match_routes
from wayline.operators.routes import RoutePattern
from wayline.plans import expected_sql
from wayline.plans.journeys import MATCH_COLUMNS, match_row, route_detection_no_return, route_reachable
from wayline.plans.routes import route_detection

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LEGS = "prod_id BIGINT, key BIGINT, t TIMESTAMP, src STRING, dst STRING, carrier STRING"
Leg = namedtuple("Leg", ["prod_id", "key", "t", "src", "dst", "carrier"])
PATTERN = RoutePattern("a", "h", 2, 10 * 3600 * 1000)
BOUND = dt.timedelta(hours=10)


@pytest.fixture(scope="module")
def legs():
    rng = random.Random(2)
    hours = [rng.randrange(60) / 2 for _ in range(420)]
    return [Leg(i % 3, i, T0 + dt.timedelta(hours=x), rng.choice("aabcdeh") if i % 9 else None, rng.choice("abcdeh") if i % 7 else None, rng.choice(["x", "y", None])) for i, x in enumerate(hours)]


def _later(legs, leg):
    return sorted((x for x in legs if x.prod_id == leg.prod_id and (x.t, x.key) > (leg.t, leg.key)), key=lambda x: (x.t, x.key))


def _search(legs, conditions):
    """Follow each chain by scanning all later legs again for every step."""
    for start in legs:
        if start.src != "a" or not conditions.start(start, ()):
            continue
        matched = (start,)
        while matched:
            later = [x for x in _later(legs, matched[-1]) if x.src == matched[-1].dst]
            if len(matched) > PATTERN.min_middle:
                end = next((x for x in later if x.dst == "h" and conditions.end(x, matched)), None)
                if end and end.t < start.t + BOUND:
                    yield matched, end
            step = next((x for x in later if x.t < start.t + BOUND and conditions.middle(x, matched)), None)
            matched = (*matched, step) if step else ()


def _same_carrier(leg, matched):
    return not matched or leg.carrier == matched[-1].carrier


@pytest.mark.parametrize("conditions", [MatchConditions(), NO_RETURN, MatchConditions(middle=_same_carrier, end=_same_carrier)])
def test_conditions_on_matched_legs_equal_a_plain_search(spark, legs, conditions):
    found = match_routes(spark.createDataFrame(legs, LEGS), PATTERN, conditions, match_row, MATCH_COLUMNS)
    expected = Counter((m[0].key, end.key, tuple(x.key for x in m[1:])) for m, end in _search(legs, conditions))
    assert expected
    assert Counter((x.start_leg_id, x.end_leg_id, tuple(x.middle_leg_ids)) for x in found.collect()) == expected


def test_a_callers_rows_for_each_match(spark, legs):
    """One row for each change of carrier on the way."""

    def changes(matched, end):
        way = [*matched, end]
        return [(matched[0].key, b.key, f"{a.carrier} to {b.carrier}") for a, b in zip(way, way[1:]) if a.carrier != b.carrier]

    found = match_routes(spark.createDataFrame(legs, LEGS), PATTERN, MatchConditions(), changes, "start BIGINT, leg BIGINT, change STRING")
    expected = Counter(x for m, end in _search(legs, MatchConditions()) for x in changes(m, end))
    assert Counter((x.start, x.leg, x.change) for x in found.collect()) == expected


def test_earliest_arrivals_equal_a_search_over_all_routes(spark, legs):
    expected = {}
    for start in legs:
        open_, seen = [(start, 1)], set()
        while start.src == "a" and open_:
            leg, n = open_.pop()
            for x in _later(legs, leg):
                if x.src == leg.dst and x.t < start.t + BOUND:
                    if x.dst == "h" and n > PATTERN.min_middle:
                        expected[start.key] = min(expected.get(start.key, (x.t, x.key)), (x.t, x.key))
                    state = (x, min(n + 1, PATTERN.min_middle + 1))
                    if state not in seen:
                        seen.add(state)
                        open_.append(state)
    found = earliest_arrivals(spark.createDataFrame(legs, LEGS), PATTERN).collect()
    assert expected
    assert {x.start_key: x.end_key for x in found} == {k: key for k, (_, key) in expected.items()}
    assert len(found) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_equal_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(route_detection_no_return(spark, folder).toPandas(), duckdb_result(expected_sql("routes_without_return"), folder))
    reachable = route_reachable(spark, folder)
    assert_same_rows(reachable.toPandas(), duckdb_result(expected_sql("earliest_route_arrivals"), folder))
    ends = {x.start_leg_id: x.end_ts for x in reachable.collect()}
    assert all(ends[x.start_leg_id] <= x.end_ts for x in route_detection(spark, folder).collect())
