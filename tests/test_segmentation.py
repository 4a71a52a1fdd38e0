"""Ranking and tiering on invented rows with known answers, and small or odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA
from tierplan.functions.tiers import TierPlan
from tierplan.operators import ranking
from tierplan.operators import segmentation as seg
from tierplan.operators import summaries as S

PLAN = TierPlan()

# Invented providers: id, region, specialty, TRx, NRx, then the expected trx_rank, nrx_rank,
# equal-count tile, tercile tile, half-up ratio and half-even ratio.
FIXTURE = [
    ("H1", "East", "Cardiology", 90, 40, 1, 1, 1, 1, 0.444, 0.444),
    ("H2", "West", "Cardiology", 80, 40, 2, 1, 1, 1, 0.5, 0.5),
    ("H3", "East", "Neurology", 48, 15, 3, 4, 1, 2, 0.313, 0.312),
    ("H4", "West", "Oncology", 48, 27, 3, 3, 2, 1, 0.563, 0.562),
    ("H5", "East", "Oncology", 32, 8, 5, 5, 2, 2, 0.25, 0.25),
    ("H6", "South", "Neurology", 20, 5, 6, 6, 2, 3, 0.25, 0.25),
    ("H7", "South", "Cardiology", 10, 1, 7, 7, 3, 3, 0.1, 0.1),
    ("H8", "North", "Oncology", 0, 1, 8, 7, 3, 3, None, None),
]


def providers(spark, rows):
    return spark.createDataFrame([(r[0], f"Dr. {r[0]}", *r[1:5]) for r in rows], PROVIDER_SCHEMA)


@pytest.fixture()
def fixture_df(spark):
    return providers(spark, FIXTURE)


def test_segment_ntile_fixture(fixture_df):
    got = {r.hcp_id: r for r in seg.segment_ntile(fixture_df, PLAN).collect()}
    for hid, _, _, _, _, trank, nrank, tile, _, up, _ in FIXTURE:
        r = got[hid]
        assert (r.trx_rank, r.nrx_rank, r.volume_tile, r.nrx_to_trx_ratio) == (trank, nrank, tile, up)
        assert r.priority_tier == PLAN.label_of(tile)


def test_segment_qcut_fixture(fixture_df):
    got = {r.hcp_id: r for r in seg.segment_qcut(fixture_df, PLAN).collect()}
    for hid, _, _, _, _, trank, nrank, _, qtile, _, even in FIXTURE:
        r = got[hid]
        assert (r.trx_rank, r.nrx_rank, r.volume_tile, r.nrx_to_trx_ratio) == (trank, nrank, qtile, even)


def test_regional_visits_and_reps_fixture(fixture_df):
    out = S.regional_workload(seg.tiers_only(fixture_df, PLAN, "ntile"), PLAN)
    got = {r.region: (r.total_monthly_visits_required, r.estimated_reps_needed) for r in out.collect()}
    assert got == {"East": (10, 0.25), "West": (6, 0.15), "South": (3, 0.08), "North": (1, 0.03)}


@pytest.mark.parametrize("method", ["ntile", "qcut"])
def test_empty_one_and_two_rows(spark, method):
    assert seg.segment(providers(spark, []), PLAN, method).count() == 0
    one = seg.segment(providers(spark, FIXTURE[:1]), PLAN, method).first()
    assert one.volume_tile == 1 and one.trx_rank == 1
    two = sorted(r.volume_tile for r in seg.segment(providers(spark, FIXTURE[:2]), PLAN, method).collect())
    assert two == ([1, 2] if method == "ntile" else [1, 3])


def test_all_values_equal(spark):
    rows = [(f"H{i:02d}", "East", "Cardiology", 7, 3) for i in range(10)]
    df = providers(spark, rows)
    nt = {r.hcp_id: r.volume_tile for r in ranking.assign_tiles(df, 3, "ntile").collect()}
    assert [nt[f"H{i:02d}"] for i in range(10)] == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]
    qc = {r.hcp_id: r.volume_tile for r in ranking.assign_tiles(df, 3, "qcut").collect()}
    # Ascending positions follow the id, so the larger ids get the better tiles.
    assert [qc[f"H{i:02d}"] for i in range(10)] == [3, 3, 3, 2, 2, 2, 1, 1, 1, 1]
    ranks = {r.trx_rank for r in seg.add_ranks(df).collect()}
    assert ranks == {1}


def test_null_region_is_its_own_group(spark):
    rows = [("H1", None, "Cardiology", 5, 1), ("H2", "East", "Cardiology", 4, 1), ("H3", None, None, 3, 1)]
    out = S.group_count(providers(spark, rows), "region")
    assert {r.region: r.hcp_count for r in out.collect()} == {None: 2, "East": 1}


def test_extra_columns_pass_through(spark, fixture_df):
    df = fixture_df.withColumn("territory", F.concat(F.lit("T-"), F.col("hcp_id")))
    out = seg.segment_qcut(df, PLAN)
    assert out.columns[6] == "territory"
    assert {r.territory for r in out.collect()} == {f"T-H{i}" for i in range(1, 9)}


def test_tier_within_specialty_puts_every_large_specialty_in_tier1(fixture_df):
    out = seg.tier_within_specialty(fixture_df, PLAN).collect()
    top = {r.specialty for r in out if r.volume_tile == 1}
    assert top == {"Cardiology", "Neurology", "Oncology"}


def test_top_priority_cut_does_not_extend_on_ties(spark):
    rows = [(f"H{i}", "East", "Cardiology", 100, 1) for i in range(9)] + [("H9", "East", "Cardiology", 1, 1)]
    top = seg.top_priority(seg.tiers_only(providers(spark, rows), PLAN, "qcut"), 2).collect()
    assert [r.position for r in top] == [1, 2]
    # Tile 1 holds the four highest ascending positions, H5 to H8.
    assert [r.hcp_id for r in top] == ["H5", "H6"]


def test_flag_tiers_exactly_one_true(fixture_df):
    rows = seg.flag_tiers(seg.segment_qcut(fixture_df, PLAN), PLAN).collect()
    assert all([r.is_tier1, r.is_tier2, r.is_tier3].count(True) == 1 for r in rows)


def test_filter_tier_keeps_computed_tiers(fixture_df):
    targets = seg.segment_qcut(fixture_df, PLAN)
    kept = seg.filter_tier(targets, [PLAN.label_of(2)]).collect()
    assert sorted(r.hcp_id for r in kept) == ["H3", "H5"]
    assert seg.filter_tier(targets, []).count() == 0
    assert seg.filter_tier(targets, ["no such tier"]).count() == 0


def test_sort_by_rank_positions(fixture_df):
    rows = seg.sort_by_rank(seg.segment_ntile(fixture_df, PLAN)).collect()
    order = [r.hcp_id for r in sorted(rows, key=lambda r: r.position)]
    assert order == ["H1", "H2", "H3", "H4", "H5", "H6", "H7", "H8"]
