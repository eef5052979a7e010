"""Operators on transport legs: de-duplication, per-product order, the next
connecting leg, and departure counts.

Legs of one product are ordered by ``(t, key)``: a time column and a key that
is unique within the product (``(ts, leg_id)`` by default).  Order-dependent
values are computed per time bucket with a small per-bucket summary carrying
what crosses bucket borders (``wayline.operators.ordered``), so a product with
a large share of all legs is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.operators.ordered import rank_and_previous, time_bucket

DEFAULT_BUCKET_SECONDS = 3600


def distinct_legs(legs: DataFrame) -> DataFrame:
    """One row per ``leg_id``.  Repeated deliveries are exact copies, so a
    distinct over whole rows is the same as keeping one row per id, and runs
    as a hash aggregation with a map-side step."""
    return legs.distinct()


def leg_sequence(legs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each product's distinct legs in ``(ts, leg_id)`` order.

    Returns ``leg_id, prod_id, pos, prev_dst, connected``: ``pos`` runs
    1..n per product, ``prev_dst`` is the previous leg's ``dst`` and
    ``connected`` tells whether ``src`` equals it null-safely (false for a
    product's first leg).
    """
    ranked = rank_and_previous(
        distinct_legs(legs).select("leg_id", "prod_id", "src", "dst", "ts"),
        keys=["prod_id"],
        order=["ts", "leg_id"],
        bucket=time_bucket("ts", bucket_seconds),
        carry="dst",
        rank_out="pos",
        prev_out="prev_dst",
        has_prev_out="has_prev",
    )
    return ranked.select(
        "leg_id",
        "prod_id",
        "pos",
        "prev_dst",
        (F.col("has_prev") & F.col("src").eqNullSafe(F.col("prev_dst"))).alias("connected"),
    )


def _eq_null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def next_departures(
    legs: DataFrame,
    destinations: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    fits: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """For every leg, the product's first later leg departing where it arrived.

    ``legs`` has ``prod_id, key, t, src, dst`` with ``(t, key)`` unique per
    product.  Locations compare null-safely (a null ``dst`` connects to a null
    ``src``).  Returns the input columns plus ``nxt`` (``struct<t, key>`` of
    that leg, or null) and, for each destination ``d`` in ``destinations``,
    ``to_<i>``: the first later such leg whose own ``dst`` is ``d``.  For each
    Boolean column of ``fits`` over ``legs``, ``fit_<i>`` is the first later
    such leg for which it is true.  Columns named in ``keep`` stay.

    Each leg becomes an arrival event at its ``dst`` and a departure event at
    its ``src``.  Within a (product, location, time bucket) the events are
    scanned from latest to earliest, remembering the latest departure seen;
    an arrival with none left in its bucket takes the first departure of the
    nearest later bucket, found by the same scan over one summary row per
    bucket.  Work is linear and no task holds more than one bucket.
    """
    tests = [f"_fits_{i}" for i in range(len(fits))]
    own = ["src", "dst", *keep]
    base = legs.select("prod_id", "key", "t", *own, *[fit.alias(name) for fit, name in zip(fits, tests)])
    # One arrival event at dst and one departure event at src per leg, from a
    # single scan so both uses below share it.
    sides = F.array(
        F.struct(F.lit(1).alias("kind"), F.col("dst").alias("loc")),
        F.struct(F.lit(0).alias("kind"), F.col("src").alias("loc")),
    )
    departing = F.col("kind") == 0
    events = (
        base.select("*", F.explode(sides).alias("side"))
        .select(
            "prod_id", F.col("side.loc").alias("loc"), "t", "key", F.col("side.kind").alias("kind"), *own, *tests,
            F.when(departing, F.struct(F.col("t"), F.col("key"))).alias("dep"),
            F.when(departing, F.col("dst")).alias("dep_dst"),
        )
        .withColumn("bucket", time_bucket("t", bucket_seconds))
    )

    # The departures that each further pointer may lead to.
    chosen = {f"to_{i}": F.when(F.col("dep_dst").eqNullSafe(F.lit(d)), F.col("dep")) for i, d in enumerate(destinations)}
    chosen |= {f"fit_{i}": F.when(F.col(name), F.col("dep")) for i, name in enumerate(tests)}

    later_first = (
        Window.partitionBy("prod_id", "loc", "bucket")
        .orderBy(F.desc("t"), F.desc("key"), F.desc("kind"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = events.select(
        "prod_id", "loc", "bucket", "kind", "key", "t", *own,
        F.last("dep", ignorenulls=True).over(later_first).alias("nxt_local"),
        *[F.last(dep, ignorenulls=True).over(later_first).alias(f"{name}_local") for name, dep in chosen.items()],
    ).filter(F.col("kind") == 1)

    summary = events.groupBy("prod_id", "loc", "bucket").agg(
        F.min("dep").alias("first"),
        *[F.min(dep).alias(f"first_{name}") for name, dep in chosen.items()],
    )
    later_bucket = (
        Window.partitionBy("prod_id", "loc").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        "prod_id", "loc", "bucket",
        F.last("first", ignorenulls=True).over(later_bucket).alias("nxt_later"),
        *[F.last(f"first_{name}", ignorenulls=True).over(later_bucket).alias(f"{name}_later") for name in chosen],
    )
    joined = _eq_null_safe_join(scanned, carried, ["prod_id", "loc", "bucket"])
    return joined.select(
        "prod_id", "key", "t", *own,
        F.coalesce("nxt_local", "nxt_later").alias("nxt"),
        *[F.coalesce(f"{name}_local", f"{name}_later").alias(name) for name in chosen],
    )


def delivered_legs(legs: DataFrame, time_col: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """Legs as ``prod_id, key, t, src, dst`` ordered by ``(time_col, leg_id)``,
    with the columns named in ``keep``; repeated deliveries are still there."""
    return legs.select("prod_id", F.col("leg_id").alias("key"), F.col(time_col).alias("t"), "src", "dst", *keep)


def legs_for_routes(legs: DataFrame, time_col: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """``delivered_legs`` without repeated deliveries."""
    return delivered_legs(legs, time_col, keep).distinct()


def next_connecting_leg(legs: DataFrame, within_hours: int = 24, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per leg, the first later leg of its product departing where it
    arrived, if that leg starts less than ``within_hours`` later."""
    nxt = next_departures(legs_for_routes(legs), bucket_seconds=bucket_seconds)
    limit = F.col("t") + F.make_dt_interval(hours=F.lit(within_hours))
    return nxt.select(
        F.col("key").alias("leg_id"),
        "prod_id",
        F.when(F.col("nxt.t") < limit, F.col("nxt.key")).alias("next_leg_id"),
    )


def departures_hourly(legs: DataFrame) -> DataFrame:
    """Distinct legs departing each location per one-hour window of ``ts``,
    with the number of distinct products."""
    counted = distinct_legs(legs).groupBy(F.window("ts", "1 hour").alias("w"), "src").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.countDistinct("prod_id").alias("n_products"),
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "src", "n_legs", "n_products"
    )


# Location codes that a well-formed leg uses: the single lower-case letters a to t.
LOCATION_PATTERN = "^[a-t]\\z"


def legs_quality(legs: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Validation report per UTC day of ``ts``: records, distinct legs,
    repeats, missing and malformed locations, late records and time ties.

    Three aggregations, each combined map-side: per ``leg_id`` (copies),
    per ``(prod_id, ts)`` (ties) and per day.
    """
    per_leg = legs.groupBy("leg_id", "prod_id", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("src").alias("src"),
        F.first("dst").alias("dst"),
        F.first("recorded_at").alias("recorded_at"),
    )

    def bad(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(LOCATION_PATTERN)

    late = F.col("recorded_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(late_after_hours))
    per_time = per_leg.groupBy("prod_id", "ts").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_legs"),
        F.count_if(F.col("src").isNull()).alias("n_null_src"),
        F.count_if(F.col("dst").isNull()).alias("n_null_dst"),
        F.count_if(bad("src") | bad("dst")).alias("n_bad_location"),
        F.count_if(late).alias("n_late"),
    )
    # Days of UTC, whatever the session's zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    per_day = per_time.groupBy(day.alias("day")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_legs").cast("bigint").alias("n_legs"),
        F.sum("n_null_src").cast("bigint").alias("n_null_src"),
        F.sum("n_null_dst").cast("bigint").alias("n_null_dst"),
        F.sum("n_bad_location").cast("bigint").alias("n_bad_location"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.sum(F.when(F.col("n_legs") > 1, F.col("n_legs")).otherwise(0)).cast("bigint").alias("n_tied"),
    )
    return per_day.select(
        "day", "n_rows", "n_legs", (F.col("n_rows") - F.col("n_legs")).alias("n_repeats"),
        "n_null_src", "n_null_dst", "n_bad_location", "n_late", "n_tied",
    )
