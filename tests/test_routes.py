"""Route semantics on hand-built legs, checked against expected matches and
against a brute-force event-by-event model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wayline.operators.routes import RULES_SCHEMA, RoutePattern, StageConditions, follow_chains, rules_frame
from wayline.session import run_dir

T0 = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(hours=24)

# (case, legs as "xy" pairs with "_" for null, expected (start, end, n_middle))
CASES = [
    (1, "ab bc cd de ef fg gh", [(0, 6, 5)]),
    (2, "ab bc cd de ef fh", [(0, 5, 4)]),
    (3, "ab bc cd de eh", []),
    (4, "ab xy bc cd xy de ef xy fh", [(0, 8, 4)]),
    (5, "ab bc cd xe ef fg gh", []),
    (6, "ab bx bc cd de ef fh", []),
    (7, "ab ab bc cd de ef fh", [(0, 6, 4), (1, 6, 4)]),
    (8, "ab bc cd de ef fg fh gh", [(0, 6, 4), (0, 7, 5)]),
    (9, "ab bc cd de ef fh hg gh", [(0, 5, 4), (0, 7, 6)]),
    (10, "ab bc cd de ef fh fh", [(0, 5, 4)]),
    (11, "ab bc cd de ef fh", [(0, 5, 4)]),
    (12, "ab bc cd de ef fh", []),
    (13, "ab b_ _d de ef fh", [(0, 5, 4)]),
    (14, "ab bc cd de ef ff fh", [(0, 6, 4), (0, 6, 5)]),
    (15, "ab bc cd de ef fh", [(0, 5, 4)]),
]


def case_legs(case, spec):
    rows = []
    pairs = spec.split()
    for seq, pair in enumerate(pairs):
        src, dst = (None if c == "_" else c for c in pair)
        ts = T0 + dt.timedelta(milliseconds=seq)
        if case == 11 and seq == len(pairs) - 1:
            ts = T0 + DAY - dt.timedelta(milliseconds=1)
        if case == 12 and seq == len(pairs) - 1:
            ts = T0 + DAY
        if case == 15:
            ts = T0
        rows.append((case, case * 1000 + seq, ts, src, dst))
    return rows


def brute_force(rows, pattern=RoutePattern()):
    """Event-by-event model of the route rule."""
    within = dt.timedelta(milliseconds=pattern.within_ms)
    out = set()
    by_prod = {}
    for r in rows:
        by_prod.setdefault(r[0], []).append(r)
    for prod, legs in by_prod.items():
        legs.sort(key=lambda r: (r[2], r[1]))

        def first_after(i, loc, dest=None, any_dest=True):
            for j in range(i + 1, len(legs)):
                if legs[j][3] == loc and (any_dest or legs[j][4] == dest):
                    return j
            return None

        for i, s in enumerate(legs):
            if s[3] != pattern.origin:
                continue
            cur, k = i, 0
            while True:
                if k >= pattern.min_middle:
                    e = first_after(cur, legs[cur][4], pattern.destination, any_dest=False)
                    if e is not None and legs[e][2] < s[2] + within:
                        out.add((prod, s[1], legs[e][1], k))
                nxt = first_after(cur, legs[cur][4])
                if nxt is None or legs[nxt][2] >= s[2] + within:
                    break
                cur, k = nxt, k + 1
    return out


def run_routes(spark, rows, patterns=(RoutePattern(),)):
    legs = spark.createDataFrame(rows, "prod_id BIGINT, key BIGINT, t TIMESTAMP, src STRING, dst STRING")
    chains = follow_chains(spark, legs, rules_frame(spark, list(patterns)), run_dir(spark, "test_routes"))
    return chains


@pytest.fixture(scope="module")
def case_matches(spark):
    rows = [r for case, spec, _ in CASES for r in case_legs(case, spec)]
    m = run_routes(spark, rows).matches().select("prod_id", "start_key", "end_key", "n_middle").collect()
    return rows, {(r[0], r[1], r[2], r[3]) for r in m}


@pytest.mark.parametrize("case,spec,expected", CASES)
def test_route_case(case_matches, case, spec, expected):
    rows, got = case_matches
    mine = {(s % 1000, e % 1000, k) for p, s, e, k in got if p == case}
    assert mine == set(expected)


def test_cases_agree_with_brute_force(case_matches):
    rows, got = case_matches
    assert got == brute_force(rows)


def test_random_legs_agree_with_brute_force(spark):
    rng = random.Random(7)
    rows = []
    key = 0
    for prod in range(12):
        t = T0
        for _ in range(rng.randint(1, 60)):
            t += dt.timedelta(minutes=rng.choice([0, 0, 5, 60, 240, 600]))
            src = rng.choice("aabbcdefgh") if rng.random() > 0.05 else None
            dst = rng.choice("abcdefghh") if rng.random() > 0.05 else None
            rows.append((prod, key, t, src, dst))
            key += 1
    patterns = [RoutePattern(), RoutePattern("a", "h", 1, 6 * 3600 * 1000, 2), RoutePattern("e", "e", 0, 86400000, 3)]
    chains = run_routes(spark, rows, patterns)
    got = chains.matches().select("rule_id", "prod_id", "start_key", "end_key", "n_middle").collect()
    for p in patterns:
        mine = {(r[1], r[2], r[3], r[4]) for r in got if r[0] == p.rule_id}
        assert mine == brute_force(rows, p)


def test_middle_legs_are_connected_and_within_bound(spark):
    rows = [r for case, spec, _ in CASES for r in case_legs(case, spec)]
    m = run_routes(spark, rows).matches()
    for r in m.select("path", "n_middle", "start_t", "end_t").collect():
        legs = r["path"][: r["n_middle"] + 1]
        assert all(b["src"] == a["dst"] for a, b in zip(legs, legs[1:]))
        assert r["end_t"] - r["start_t"] < DAY
        assert r["n_middle"] >= 4


def test_match_lines_render_like_the_sample(spark):
    from wayline.operators.routes import render_match_lines

    rows = case_legs(1, CASES[0][1])
    m = run_routes(spark, rows).matches().withColumn("end_src", F.lit("g")).withColumn("end_dst", F.lit("h"))
    lines = [r["text"] for r in render_match_lines(m).orderBy("line_no").collect()]
    s = "[Transport{prodId=1, from=a, to=b}]"
    mid = "[" + ", ".join(f"Transport{{prodId=1, from={x}, to={y}}}" for x, y in ["bc", "cd", "de", "ef", "fg"]) + "]"
    e = "[Transport{prodId=1, from=g, to=h}]"
    assert lines == [s, s + mid, s + mid + e]


def test_busy_product_across_many_buckets_agrees_with_brute_force(spark):
    """One product holds most legs and spans many small time buckets, so most
    links cross a bucket border and go through the per-bucket summary."""
    rng = random.Random(11)
    rows, key = [], 0
    for prod, n in [(1, 900), (2, 40), (3, 25)]:
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rng.choice([0, 1, 30, 90, 400]))
            rows.append((prod, key, t, rng.choice("abcdefgh"), rng.choice("abcdefghh")))
            key += 1
    pattern = RoutePattern("a", "h", 2, 2 * 3600 * 1000)
    legs = spark.createDataFrame(rows, "prod_id BIGINT, key BIGINT, t TIMESTAMP, src STRING, dst STRING")
    chains = follow_chains(spark, legs, rules_frame(spark, [pattern]), run_dir(spark, "test_busy"), bucket_seconds=60)
    got = {tuple(r) for r in chains.matches().select("prod_id", "start_key", "end_key", "n_middle").collect()}
    assert got == brute_force(rows, pattern)
    assert len(got) > 0


@pytest.mark.parametrize("n_rules", [0, 1001])
def test_any_number_of_rules(spark, tmp_path, n_rules):
    legs = spark.createDataFrame([(1, i, 10 * i, x, y) for i, (x, y) in enumerate(["ab", "bc", "cd", "de", "ef", "fh"])], "prod_id bigint, key bigint, t bigint, src string, dst string").withColumn("t", F.timestamp_millis("t"))
    rules = spark.createDataFrame([(i, "a", "h", 4, 1000) for i in range(n_rules)], RULES_SCHEMA)
    assert follow_chains(spark, legs, rules, str(tmp_path / "work")).matches().count() == n_rules


def jobs_of(spark, group, run):
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_long_chains_take_no_more_jobs(spark):
    """Legs are shuffled once, not once for each link of the longest chain."""
    rows = [(1, i, T0 + dt.timedelta(minutes=i), "a" if i == 0 else "b", "h" if i == 59 else "b") for i in range(60)]
    found = []
    assert jobs_of(spark, "long chains", lambda: found.extend(run_routes(spark, rows).matches().select("n_middle").collect())) < 20
    assert {r["n_middle"] for r in found} == set(range(4, 59))


def test_conditions_take_no_more_jobs(spark):
    """Conditions of a stage are sent as flags with the legs, not as further links of every leg."""
    rows = [(1, i, T0 + dt.timedelta(minutes=i), "a" if i == 0 else "b", "h" if i == 59 else "b") for i in range(60)]
    legs = spark.createDataFrame(rows, "prod_id BIGINT, key BIGINT, t TIMESTAMP, src STRING, dst STRING")
    even, last = F.col("key") % 2 == 0, F.col("key") == 59
    found = []

    def run():
        chains = follow_chains(
            spark, legs, rules_frame(spark, [RoutePattern()]), run_dir(spark, "test_conditions"), conditions={1: StageConditions(even, even, last)}
        )
        found.extend(chains.matches().select("n_middle", "middle_keys").collect())

    assert jobs_of(spark, "conditions", run) < 20
    assert {r["n_middle"]: r["middle_keys"] for r in found} == {k: [*range(2, 2 * k + 1, 2)] for k in range(4, 30)}


def test_only_chains_with_a_match_are_kept_on_request(spark):
    rows = [row for case, spec, _ in CASES for row in case_legs(case, spec)]
    legs = spark.createDataFrame(rows, "prod_id BIGINT, key BIGINT, t TIMESTAMP, src STRING, dst STRING")
    rules = rules_frame(spark, [RoutePattern(), RoutePattern("b", "h", 2, rule_id=2)])
    every = follow_chains(spark, legs, rules, run_dir(spark, "test_every"))
    matched = follow_chains(spark, legs, rules, run_dir(spark, "test_matched"), matched_only=True)
    assert every.starts.filter(F.size("ends") == 0).count() > 0
    assert sorted(matched.starts.collect()) == sorted(every.starts.filter(F.size("ends") > 0).collect())


def test_repeated_legs_make_one_match(spark):
    rows = case_legs(1, CASES[0][1])
    matches = run_routes(spark, rows + rows[::2]).matches()
    assert [(r["start_key"], r["end_key"], r["n_middle"]) for r in matches.collect()] == [(1000, 1006, 5)]


def test_matches_have_the_places_of_their_last_leg(spark):
    matches = run_routes(spark, case_legs(8, CASES[7][1])).matches()
    assert {(r["end_key"], r["end_src"], r["end_dst"]) for r in matches.collect()} == {(8006, "f", "h"), (8007, "g", "h")}
