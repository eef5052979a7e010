"""Route jobs over the leg records.

Each job de-duplicates legs by ``leg_id`` (a repeated delivery is one leg),
orders each product's legs by ``(ts, leg_id)`` and follows the chains of the
standard pattern, or of every rule in ``route_rules``
(``wayline.operators.routes``).  Results that the jobs keep are written to a
table in the run folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wayline.operators import legs as L
from wayline.operators.routes import RouteChains, RoutePattern, StageConditions, follow_chains, render_match_lines, rules_frame
from wayline.plans.printed import printed
from wayline.session import run_dir
from wayline.sources.tables import read_legs, read_route_patterns, read_route_rules, table_path

MATCH_COLUMNS = ["prod_id", "start_leg_id", "end_leg_id", "n_middle", "start_ts", "end_ts", "middle_leg_ids"]


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_legs(spark, table_path(tables_dir, "legs"))


def standard_chains(
    spark: SparkSession, legs: DataFrame, time_col: str = "ts", pattern: RoutePattern = RoutePattern(), name: str = "routes",
    matched_only: bool = False,
) -> RouteChains:
    """Chains of ``pattern`` over distinct legs ordered by ``(time_col, leg_id)``."""
    return follow_chains(spark, L.delivered_legs(legs, time_col), rules_frame(spark, [pattern]), run_dir(spark, name), matched_only=matched_only)


def match_rows(chains: RouteChains, time_name: str = "ts") -> DataFrame:
    m = chains.matches()
    return m.select(
        "prod_id",
        F.col("start_key").alias("start_leg_id"),
        F.col("end_key").alias("end_leg_id"),
        "n_middle",
        F.col("start_t").alias(f"start_{time_name}"),
        F.col("end_t").alias(f"end_{time_name}"),
        F.col("middle_keys").alias("middle_leg_ids"),
    )


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = f"{run_dir(spark, name)}/table"
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def route_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every a-to-h route with at least four middle legs inside 24 hours,
    written to a table."""
    chains = standard_chains(spark, _legs(spark, tables_dir), matched_only=True)
    return _written(spark, match_rows(chains), "route_detection")


def route_detection_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of ``route_rules`` run over the legs in one pass: the
    rules' chains share the pointer table and the per-step joins."""
    rules = read_route_rules(spark, table_path(tables_dir, "route_rules"))
    chains = follow_chains(
        spark, L.delivered_legs(_legs(spark, tables_dir)), rules, run_dir(spark, "route_detection_by_rule"), matched_only=True
    )
    m = chains.matches()
    return m.select(
        "rule_id", "prod_id", F.col("start_key").alias("start_leg_id"), F.col("end_key").alias("end_leg_id"),
        "n_middle", F.col("start_t").alias("start_ts"), F.col("end_t").alias("end_ts"),
        F.col("middle_keys").alias("middle_leg_ids"),
    )


def route_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every leg leaving ``a``, the chain of connected legs after it
    within 24 hours: one row per start (step 0) and per chain leg."""
    chains = standard_chains(spark, _legs(spark, tables_dir)).chains
    return chains.select(
        "prod_id", F.col("start_key").alias("start_leg_id"), "step", F.col("key").alias("leg_id"),
        "src", "dst", F.col("t").alias("ts"),
    )


def route_summary_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with a start: starts, matches, longest match and fastest
    match in milliseconds."""
    chains = standard_chains(spark, _legs(spark, tables_dir))
    starts = chains.starts.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n_starts"))
    m = chains.found().groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.max("n_middle").alias("max_middle"),
        F.min((F.unix_micros("end_t") - F.unix_micros("start_t")) / 1000).cast("bigint").alias("min_duration_ms"),
    )
    return starts.join(m, "prod_id", "left").select(
        "prod_id", "n_starts", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        "max_middle", "min_duration_ms",
    )


def route_duration_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of match durations in seconds, from
    a mergeable quantile summary; exact match count."""
    m = standard_chains(spark, _legs(spark, tables_dir), matched_only=True).found()
    dur = (F.unix_micros("end_t") - F.unix_micros("start_t")) / F.lit(1_000_000.0)
    q = m.agg(F.count(F.lit(1)).alias("n_matches"), F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "n_matches", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50_s", "p90_s", "p99_s"])]
    )


def route_starts_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg leaving ``a`` that completes no route, with the length of its
    chain and where the chain's last leg arrived."""
    chains = standard_chains(spark, _legs(spark, tables_dir))
    last = F.element_at("path", -1)
    return chains.starts.filter(F.size("ends") == 0).select(
        "prod_id", F.col("start_key").alias("start_leg_id"), F.col("start_t").alias("start_ts"),
        (F.size("path") - 1).alias("n_chain"), last["key"].alias("last_leg_id"), last["dst"].alias("last_dst"),
    )


def route_match_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match flattened to one row per leg: the start (position 0), the
    middle legs (1..k) and the end (k + 1)."""
    m = standard_chains(spark, _legs(spark, tables_dir), matched_only=True).matches()
    head = m.select(
        "prod_id", "start_key", "n_middle", F.posexplode(F.slice("path", 1, F.col("n_middle") + 1)).alias("position", "leg")
    ).select(
        "prod_id", "start_key", "n_middle",
        F.when(F.col("position") == 0, F.lit("start")).otherwise(F.lit("middle")).alias("stage"),
        F.col("position").cast("int").alias("position"),
        F.col("leg.key").alias("leg_id"), F.col("leg.src").alias("src"), F.col("leg.dst").alias("dst"),
        F.col("leg.t").alias("ts"),
    )
    tail = m.select(
        "prod_id", "start_key", "n_middle", F.lit("end").alias("stage"), (F.col("n_middle") + 1).cast("int").alias("position"),
        F.col("end_key").alias("leg_id"), F.col("end_src").alias("src"), F.col("end_dst").alias("dst"),
        F.col("end_t").alias("ts"),
    )
    return head.unionByName(tail).withColumnRenamed("start_key", "start_leg_id")


def route_match_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match rendered as three cumulative lines, also written to a text
    folder through a single writer."""
    m = standard_chains(spark, _legs(spark, tables_dir), matched_only=True).matches()
    lines = render_match_lines(m).withColumnRenamed("start_key", "start_leg_id")
    return printed(lines, run_dir(spark, "route_match_print"), "text")


def leg_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's distinct legs numbered in time order."""
    return L.leg_sequence(_legs(spark, tables_dir))


def next_connecting_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg, the product's first later leg departing where it arrived,
    within 24 hours."""
    return L.next_connecting_leg(_legs(spark, tables_dir))


def departures_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs departing each location per one-hour window of leg time."""
    return L.departures_hourly(_legs(spark, tables_dir))


def legs_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of the leg records per day."""
    return L.legs_quality(_legs(spark, tables_dir))


def route_rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule of ``route_rules``: how many legs start its chains, how many
    matches it finds in how many products, and its longest match.  All rules
    share one pass over the legs."""
    rules = read_route_rules(spark, table_path(tables_dir, "route_rules"))
    chains = follow_chains(
        spark, L.delivered_legs(_legs(spark, tables_dir)), rules, run_dir(spark, "route_rule_summary")
    )
    starts = chains.starts.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_starts"))
    found = chains.found().groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.countDistinct("prod_id").alias("n_products"),
        F.max("n_middle").alias("max_middle"),
    )
    return (
        rules.select("rule_id", "rule_name")
        .join(starts, "rule_id", "left")
        .join(found, "rule_id", "left")
        .select(
            "rule_id", "rule_name",
            F.coalesce("n_starts", F.lit(0)).cast("bigint").alias("n_starts"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
            F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
            "max_middle",
        )
    )


def _pattern_conditions(pattern: Row) -> StageConditions:
    """The carrier lists and the avoided locations of a ``route_patterns`` row."""

    def both(carriers: list[str] | None, avoid: list[str] | None) -> Column | None:
        fits = [] if carriers is None else [F.coalesce(F.col("carrier").isin(carriers), F.lit(False))]
        fits += [] if avoid is None else [~F.coalesce(F.col("dst").isin(avoid), F.lit(False))]
        return (fits[0] & fits[-1]) if fits else None

    return StageConditions(
        both(pattern["start_carriers"], pattern["avoid"]),
        both(pattern["middle_carriers"], pattern["avoid"]),
        both(pattern["end_carriers"], None),
    )


def route_patterns_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pattern of ``route_patterns`` run over the legs in one pass: rules
    with carriers allowed per stage and locations to avoid on the way."""
    patterns = read_route_patterns(spark, table_path(tables_dir, "route_patterns")).collect()
    # Numbered, so that patterns that share an id stay apart.
    rules = [RoutePattern(*[p[c] for c in ("origin", "destination", "min_middle", "within_ms")], i) for i, p in enumerate(patterns)]
    chains = follow_chains(
        spark, L.delivered_legs(_legs(spark, tables_dir), keep=["carrier"]), rules_frame(spark, rules),
        run_dir(spark, "route_patterns_custom"), conditions={i: _pattern_conditions(p) for i, p in enumerate(patterns)},
        matched_only=True,
    )
    ids = spark.createDataFrame([(i, p["pattern_id"]) for i, p in enumerate(patterns)], "rule_id BIGINT, pattern_id BIGINT")
    return chains.matches().join(ids, "rule_id").select(
        "pattern_id", "prod_id", F.col("start_key").alias("start_leg_id"), F.col("end_key").alias("end_leg_id"),
        "n_middle", F.col("start_t").alias("start_ts"), F.col("end_t").alias("end_ts"),
        F.col("middle_keys").alias("middle_leg_ids"),
    )


def route_waits_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location on the way of a standard route, how long products wait for
    their next leg.  Two consecutive legs are one stop, however many matches
    share them."""
    found = standard_chains(spark, _legs(spark, tables_dir), matched_only=True).starts
    # A start's matches are prefixes of one chain, so the longest has all stops but those before an end.
    longest = F.element_at("ends", -1)["n_middle"]
    on_the_way = F.arrays_zip(F.slice("path", 1, longest).alias("leg"), F.slice("path", 2, longest).alias("then"))
    before_end = F.transform("ends", lambda end: F.struct(F.element_at("path", end["n_middle"] + 1).alias("leg"), end.alias("then")))
    stops = [found.select("prod_id", F.explode(x).alias("stop")) for x in (on_the_way, before_end)]
    stop = ["prod_id", "stop.leg.key", "stop.leg.dst", "stop.leg.t", F.struct("stop.then.key", "stop.then.t").alias("then")]
    waits = stops[0].select(*stop).union(stops[1].select(*stop)).distinct()
    wait_us = F.unix_micros("then.t") - F.unix_micros("t")
    return waits.groupBy(F.col("dst").alias("location")).agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.countDistinct("prod_id").alias("n_products"),
        (F.sum(wait_us) / F.count(F.lit(1)) / 1_000_000).alias("mean_wait_s"),
        (F.max(wait_us) / 1_000_000).alias("max_wait_s"),
    )
