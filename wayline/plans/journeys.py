"""Routes that the first-match detection doesn't give: any connected route, and routes with conditions on the way taken."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.legs import legs_for_routes
from wayline.operators.matching import NO_RETURN, Leg, MatchConditions, earliest_arrivals, match_routes
from wayline.operators.routes import RoutePattern
from wayline.sources.tables import read_legs, table_path


def route_reachable(spark: SparkSession, tables_dir: str, pattern: RoutePattern = RoutePattern()) -> DataFrame:
    """For each leg leaving the origin, the earliest arrival over any connected legs.

    The detection of first matches loses a product's route when the next connecting
    leg leads into a dead end; this finds out whether another way was open.
    """
    found = earliest_arrivals(legs_for_routes(read_legs(spark, table_path(tables_dir, "legs"))), pattern)
    return found.toDF("prod_id", "start_leg_id", "start_ts", "end_leg_id", "end_ts")


def match_row(matched: tuple, end: Leg) -> Iterable[tuple]:
    """One row for each match, with its middle legs as a list."""
    yield matched[0].key, end.key, len(matched) - 1, matched[0].t, end.t, [x.key for x in matched[1:]]


MATCH_COLUMNS = "start_leg_id BIGINT, end_leg_id BIGINT, n_middle INT, start_ts TIMESTAMP, end_ts TIMESTAMP, middle_leg_ids ARRAY<BIGINT>"


def route_detection_no_return(
    spark: SparkSession, tables_dir: str, conditions: MatchConditions = NO_RETURN,
    select: Callable[[tuple, Leg], Iterable[tuple]] = match_row, columns: str = MATCH_COLUMNS, pattern: RoutePattern = RoutePattern(),
) -> DataFrame:
    """Routes that never touch a place twice.

    Other ``conditions`` may look at the legs matched so far, carriers included, and
    ``select`` turns each match into any number of rows of ``columns``.
    """
    legs = legs_for_routes(read_legs(spark, table_path(tables_dir, "legs")), keep=["carrier"])
    return match_routes(legs, pattern, conditions, select, columns)
