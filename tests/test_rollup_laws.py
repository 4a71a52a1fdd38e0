"""Laws the summaries and roll-ups keep: parts add up to totals, empty input keeps totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA
from tierplan.functions.tiers import TierPlan
from tierplan.operators import rollups
from tierplan.operators import segmentation as seg
from tierplan.operators import summaries as S

PLAN = TierPlan()


@pytest.fixture()
def targets(spark):
    # Invented providers with null regions and specialties and repeated rows.
    rows = []
    for i in range(120):
        rows.append(
            (
                f"HCP{i % 97:010d}",
                f"Dr. {i}",
                ["East", "West", None, "South"][i % 4],
                ["Cardiology", "Neurology", None][i % 3],
                (i * 13) % 50,
                i % 7,
            )
        )
    df = spark.createDataFrame(rows + rows[:10], PROVIDER_SCHEMA)
    return seg.segment_qcut(df, PLAN).cache()


def test_regional_totals_add_up(targets):
    total = targets.agg(F.count(F.lit(1)), F.sum("trx_count"), F.sum("nrx_count"), F.sum("monthly_visit_target")).first()
    regions = S.regional_workload(targets, PLAN).collect()
    assert sum(r.total_hcps for r in regions) == total[0]
    assert sum(r.total_trx_volume for r in regions) == total[1]
    assert sum(r.total_nrx_volume for r in regions) == total[2]
    assert sum(r.total_monthly_visits_required for r in regions) == total[3]
    assert all(r.tier1_hcp_count + r.tier2_hcp_count + r.tier3_hcp_count == r.total_hcps for r in regions)


def test_pivot_subtotals_add_up(targets):
    rows = rollups.specialty_tier_pivot(targets).collect()
    pairs = [r for r in rows if r.level == "specialty_tier"]
    subs = {r.specialty: r for r in rows if r.level == "specialty"}
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    for spec, sub in subs.items():
        mine = [p for p in pairs if p.specialty == spec]
        assert sum(p.sum_trx for p in mine) == sub.sum_trx and sum(p.hcp_count for p in mine) == sub.hcp_count
    assert sum(s.sum_trx for s in subs.values()) == total[0].sum_trx
    assert total[0].hcp_count == targets.count()


def test_region_pivot_reps_add_up(targets):
    rows = rollups.region_workload_pivot(targets).collect()
    total = [r for r in rows if r.level == "total"][0]
    assert sum(r.estimated_reps_needed for r in rows if r.level == "region") == pytest.approx(total.estimated_reps_needed)


def test_cube_levels_agree(targets):
    rows = rollups.workload_cube(targets).collect()
    grand = [r for r in rows if not (r.by_region or r.by_specialty or r.by_tier)]
    assert len(grand) == 1 and grand[0].hcp_count == targets.count()
    for flags in [(True, False, False), (False, True, False), (False, False, True), (True, True, True)]:
        level = [r for r in rows if (r.by_region, r.by_specialty, r.by_tier) == flags]
        assert sum(r.hcp_count for r in level) == grand[0].hcp_count
        assert sum(r.total_visits for r in level) == grand[0].total_visits


def test_empty_slice_keeps_only_zero_totals(targets):
    rows = rollups.sliced_dashboard(targets, []).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.level, r.hcp_count, r.total_trx, r.total_nrx, r.total_visits, r.reps_needed) == ("all", 0, 0, 0, 0, 0.0)


def test_slice_levels_equal_all_row(targets):
    rows = rollups.sliced_dashboard(targets, [PLAN.label_of(1), PLAN.label_of(3)]).collect()
    everything = [r for r in rows if r.level == "all"][0]
    for level in ("specialty_tier", "specialty", "region"):
        assert sum(r.hcp_count for r in rows if r.level == level) == everything.hcp_count
    assert everything.hcp_count == targets.where(F.col("volume_tile") != 2).count()


def test_empty_cube_keeps_grand_total(spark):
    empty = seg.segment_ntile(spark.createDataFrame([], PROVIDER_SCHEMA), PLAN)
    rows = rollups.workload_cube(empty).collect()
    assert len(rows) == 1 and rows[0].hcp_count == 0 and rows[0].reps_needed == 0.0


def test_kpis_on_empty_input(spark):
    empty = seg.segment_qcut(spark.createDataFrame([], PROVIDER_SCHEMA), PLAN)
    k = S.global_kpis(empty).first()
    assert (k.total_hcps, k.total_trx, k.total_nrx, k.total_visits, k.estimated_reps_needed) == (0, 0, 0, 0, 0.0)
    dist = S.tier_distribution(empty, PLAN).collect()
    assert [(r.volume_tile, r.hcp_count) for r in dist] == [(1, 0), (2, 0), (3, 0)]


def test_summaries_from_pre_aggregate_equal_row_level(targets):
    grain = S.pre_aggregate(targets)
    pairs = [
        (S.global_kpis(targets), S.global_kpis(grain, weight="hcp_rows")),
        (S.tier_distribution(targets, PLAN), S.tier_distribution(grain, PLAN, weight="hcp_rows")),
        (S.regional_workload(targets, PLAN, "half_even"), S.regional_workload(grain, PLAN, "half_even", weight="hcp_rows")),
        (S.specialty_summary(targets, "half_even"), S.specialty_summary(grain, "half_even", weight="hcp_rows")),
    ]
    for rows_level, grained in pairs:
        assert rows_level.columns == grained.columns
        key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
        assert sorted(map(tuple, rows_level.collect()), key=key) == sorted(map(tuple, grained.collect()), key=key)
