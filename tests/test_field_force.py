"""Call lists, coverage, headcounts, equal-volume tiers and sampled estimates.

All providers here are invented for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA, Tier
from tierplan.functions.tiers import TierPlan
from tierplan.operators import ranking, resampling, staffing
from tierplan.operators import segmentation as seg
from tierplan.sources.providers import InputValidationError

PLAN = TierPlan()


def table(spark, n, seed=1, regions=("East", "East", "West", " West", None), most=60):
    rng = random.Random(seed)
    rows = [(f"HCP{i}", f"Dr. A{i}", rng.choice(regions), "Cardiology", rng.choice([0, 11, 11, rng.randint(0, most)]), 5) for i in range(n)]
    return spark.createDataFrame(rows + rows[:3], PROVIDER_SCHEMA)


def fewest_reps(items: tuple, capacity: int) -> int:
    """Fewest bins by trying every rep for every provider."""
    for reps in itertools.count(1):
        rooms = {tuple([capacity] * reps)}
        for item in items:
            rooms = {
                tuple(sorted((*room[:i], room[i] - item, *room[i + 1 :])))
                for room in rooms
                for i in range(reps)
                if room[i] >= item
            }
        if rooms:
            return reps


@pytest.mark.parametrize("capacity", [4, 5, 6, 7, 9, 10])
def test_reps_are_as_few_as_possible(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        counts = {4: rng.randint(0, 4), 2: rng.randint(0, 4), 1: rng.randint(0, 4)}
        items = tuple(v for v, n in counts.items() for _ in range(n))
        if not items:
            continue
        loads = defaultdict(int)
        steps = staffing.fill_reps(counts, capacity)
        for visits, n in counts.items():
            for place in range(n):
                _, start, rep, each = max(s for s in steps if s[0] == visits and s[1] <= place)
                loads[rep + (place - start) // each] += visits
        assert sorted(loads) == list(range(1, fewest_reps(items, capacity) + 1)) and max(loads.values()) <= capacity


@pytest.mark.parametrize("limit", [ranking.TIE_GROUP_LIMIT, 10])
def test_call_lists_keep_their_laws(spark, monkeypatch, limit):
    monkeypatch.setattr(ranking, "TIE_GROUP_LIMIT", limit)
    providers = table(spark, 300)
    targets = seg.tiers_only(providers, PLAN, "qcut").checkpoint()
    lists = staffing.call_lists(targets, PLAN).checkpoint()
    assert sorted(map(str, lists.drop("rep_number").collect())) == sorted(map(str, targets.collect()))
    loads = defaultdict(dict)
    for r in lists.groupBy("region", "rep_number").agg(F.sum("monthly_visit_target").alias("visits")).collect():
        loads[r.region][r.rep_number] = r.visits
    for region in loads.values():
        assert max(region.values()) <= 40 and sorted(region) == list(range(1, -(-sum(region.values()) // 40) + 1))
    shuffled = staffing.call_lists(targets.orderBy(F.rand(4)).repartition(5).checkpoint(), PLAN)
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, lists.collect()))


def test_call_lists_of_nobody_and_too_small_capacity(spark):
    targets = seg.tiers_only(table(spark, 5), PLAN, "qcut").checkpoint()
    assert staffing.call_lists(targets.limit(0), PLAN).count() == 0
    with pytest.raises(ValueError):
        staffing.call_lists(targets, PLAN, capacity=3)


@pytest.mark.parametrize("capacity", [7, 40])
def test_coverage_curve_matches_a_walk(spark, capacity):
    targets = seg.tiers_only(table(spark, 200), PLAN, "ntile").checkpoint()
    walks = defaultdict(list)
    for r in sorted(targets.collect(), key=lambda r: (-r.trx_count, r.volume_tile)):
        walks[r.region].append((r.monthly_visit_target, r.trx_count))
    expected = set()
    for region, rows in walks.items():
        for reps in range(1, -(-sum(v for v, _ in rows) // capacity) + 1):
            n = max(i for i in range(len(rows) + 1) if sum(v for v, _ in rows[:i]) <= reps * capacity)
            trx, total = sum(t for _, t in rows[:n]), sum(t for _, t in rows)
            expected.add((region, reps, n, trx, trx / total if total else None))
    assert {tuple(r) for r in staffing.coverage_curve(targets, capacity).collect()} == expected


def test_headcount_is_shared_by_largest_remainder(spark):
    visits = [("b", 3), ("a", 3), (None, 3), ("c", 1), ("d", 0)]
    regions = spark.createDataFrame(visits, "region string, visits long")
    share = lambda n: {r.region: r.reps for r in staffing.share_headcount(regions, "visits", n, "reps").collect()}
    # Shares of 4: three of 1.2 and one of 0.4; the one left over goes to the largest fraction.
    assert share(4) == {"b": 1, "a": 1, None: 1, "c": 1, "d": 0}
    # Shares of 2: three of 0.6; ties go to null, then to the first region.
    assert share(2) == {"b": 0, "a": 1, None: 1, "c": 0, "d": 0}
    assert sum(share(10**12 + 7).values()) == 10**12 + 7
    assert set(v.reps for v in staffing.share_headcount(regions.where("visits = 0"), "visits", 5, "reps").collect()) == {0}


def by_volume(rows, k):
    """Tiles by walking all rows in one place."""
    order = lambda r: (-r[4], *[(v is not None, v) for v in (r[0], r[5], r[1], r[2], r[3])])
    total, before, found = sum(r[4] for r in rows), 0, []
    for r in sorted(rows, key=order):
        found.append((r, min(k, k * before // total + 1) if total else 1))
        before += r[4]
    return sorted(found, key=str)


@pytest.mark.parametrize("limit", [ranking.DEFAULT_DISTINCT_LIMIT, 3])
@pytest.mark.parametrize("k, most", [(3, 60), (5, 0), (4, 5000), (1, 9)])
def test_equal_volume_tiles_match_a_walk(spark, k, most, limit):
    for n in (0, 1, 2, 150):
        df = table(spark, n, seed=n, most=most).limit(n + 3 if n > 2 else n)
        rows = [tuple(r) for r in df.collect()]
        tiled = ranking.equal_volume_tiles(df, k, distinct_limit=limit).collect()
        assert sorted(((tuple(r)[:6], r.volume_tile) for r in tiled), key=str) == by_volume(rows, k)


def test_equal_volume_tiles_refuse_bad_volumes(spark):
    for bad in (None, -1):
        df = spark.createDataFrame([("HCP1", "A", "East", "x", 5, 1), ("HCP2", "A", "East", "x", bad, 1)], PROVIDER_SCHEMA)
        with pytest.raises(InputValidationError):
            seg.equal_volume_tiers(df, PLAN)


def test_sampled_ranges_hold_the_true_figure(spark):
    providers = table(spark, 3000, regions=("East", "East", "East", "West", "North"), most=2000).checkpoint()
    true = {
        r.region: r.v / 40
        for r in seg.tiers_only(providers, PLAN, "ntile").groupBy("region").agg(F.sum("monthly_visit_target").alias("v")).collect()
    }
    held = []
    for seed in range(12):
        rows = resampling.reps_ranges(providers, PLAN, n=400, seed=seed, replicates=150).collect()
        assert sum(r.sampled_hcps for r in rows) == 400
        held += [r.reps_low <= true[r.region] <= r.reps_high for r in rows]
        assert all(r.reps_low <= r.reps_estimate <= r.reps_high for r in rows)
    assert sum(held) >= 0.8 * len(held)


def test_sample_of_everything_is_exact(spark):
    providers = table(spark, 40)
    rows = resampling.reps_ranges(providers, PLAN, n=100, replicates=20).collect()
    targets = seg.tiers_only(providers, PLAN, "ntile").groupBy("region").agg(F.sum("monthly_visit_target").alias("v"))
    assert {r.region: round(r.reps_low, 9) for r in rows} == {r.region: r.v / 40 for r in targets.collect()}
    assert all(r.reps_low == r.reps_estimate == r.reps_high for r in rows)
    assert resampling.reps_ranges(providers.limit(0), PLAN).count() == 0


def test_plans_of_other_sizes(spark):
    plan = TierPlan((Tier(1, "A", 8), Tier(2, "B", 4)))
    lists = staffing.call_lists(seg.tiers_only(table(spark, 50), plan, "qcut").checkpoint(), plan, capacity=12)
    assert lists.groupBy("region", "rep_number").agg(F.sum("monthly_visit_target").alias("v")).agg(F.max("v")).first()[0] == 12
