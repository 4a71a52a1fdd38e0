"""Jobs replace their earlier output, streams resume, and tiers honour their parameters."""

from __future__ import annotations

import pytest

from tierplan.functions.tiers import TierPlan
from tierplan.operators import segmentation as seg
from tierplan.plans import cleaning, jobs, segmentation, streams, summaries
from tierplan.sources.outputs import read_published
from tierplan.sources.providers import InputValidationError

SCHEMA = "hcp_id string, hcp_name string, region string, specialty string, trx_count long, nrx_count long"
# Invented providers: two regions, volumes without ties.
ROWS = [(f"HCP{i}", f"Dr. A{i} B", "East" if i < 6 else "West", "Cardiology", 100 - i, 10) for i in range(9)]


def test_rerun_replaces_output(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = jobs.sink_targets(spark, folder, out=scratch).count()
    again = jobs.sink_targets(spark, folder, out=scratch).count()
    assert read_published(spark, scratch, "export").count() == first == again


def test_default_output_is_stable(spark, data_root):
    from tierplan.sources.storage import output_folder

    assert output_folder(spark, data_root, "job") == output_folder(spark, data_root + "/", "job")


def test_second_stream_call_adds_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = sorted(map(str, streams.regional_volume_stream(spark, folder, out=scratch).collect()))
    assert sorted(map(str, streams.regional_volume_stream(spark, folder, out=scratch).collect())) == first


def test_default_region_is_a_parameter(spark, data_root):
    found = cleaning.map_region(spark, f"{data_root}/sf0.001", default="Elsewhere")
    assert found.where("region = 'Elsewhere'").count() > 0


def test_null_volume_is_an_error(spark):
    providers = spark.createDataFrame([*ROWS, ("HCPx", "Dr. X Y", "East", "Cardiology", None, 1)], SCHEMA)
    for tier in (seg.segment_ntile, seg.segment_qcut, seg.tiers_only, seg.tier_within_specialty):
        with pytest.raises(InputValidationError):
            tier(providers, TierPlan())


def test_tiers_within_region(spark, scratch, data_root):
    providers = spark.createDataFrame(ROWS, SCHEMA)
    providers.write.parquet(f"{scratch}/hcp_prescriptions.parquet")
    providers.where("hcp_id <> 'HCP8'").write.parquet(f"{scratch}/hcp_prescriptions_next.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/tier_plan.parquet").write.parquet(f"{scratch}/tier_plan.parquet")
    rows = {r.region: r for r in summaries.region_tier_reps_within_region(spark, scratch).collect()}
    # East: 2 * 4 + 2 * 2 + 2 * 1 visits; West: 4 + 2 + 1.
    assert rows["East"].total_monthly_visits_required == 14 and rows["East"].estimated_reps_needed == 0.35
    assert rows["West"].total_monthly_visits_required == 7 and rows["West"].estimated_reps_needed == 0.18
    tiles = segmentation.tier_within_specialty(spark, scratch, k=4).groupBy("volume_tile").count().collect()
    assert sorted((r.volume_tile, r["count"]) for r in tiles) == [(1, 3), (2, 2), (3, 2), (4, 2)]
    # Nine rows make tiles of 3, 3, 3 and eight rows of 3, 3, 2: no tile changes.
    assert tuple(segmentation.tier_stability(spark, scratch).first()) == (8, 0, 0, 0.0)
    assert summaries.specialty_summary(spark, scratch).first().specialty == "Cardiology"
