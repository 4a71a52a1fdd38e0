"""Jobs that take in a new release of the provider table and show what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_COLUMNS, REP_CAPACITY
from tierplan.functions.tiers import TierPlan
from tierplan.operators import releases, staffing
from tierplan.operators import segmentation as seg
from tierplan.plans.jobs import publish_targets, read_export
from tierplan.sources.outputs import has_output
from tierplan.sources.storage import output_folder
from tierplan.sources.tables import ProjectTables


def replace_targets(release: DataFrame, plan: TierPlan, out: str) -> DataFrame:
    """Publish the targets of a new release in ``out`` and list the providers whose tier changed.

    The comparison is between what readers of ``out`` found before and what they find now; with
    no earlier export every provider is new. A release that lacks a column or holds a null measure
    is refused, and the earlier export stays as it was.
    """
    spark = release.sparkSession
    before = read_export(spark, out) if has_output(spark, out) else None
    run = publish_targets(release, plan, out)
    after = run.read(spark, "export")
    return releases.tier_changes(after.limit(0) if before is None else before, after, plan)


def refresh_targets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace the published targets by those of the next release; returns the changed providers."""
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    out = output_folder(spark, folder, "refresh_targets", out)
    publish_targets(t.read("hcp_prescriptions"), plan, out)
    return replace_targets(t.read("hcp_prescriptions_next"), plan, out)


def headcount_reallocation(spark: SparkSession, folder: str, headcount: int | None = None) -> DataFrame:
    """Whole reps per region under two releases when their number is fixed.

    ``headcount`` is by default what all visits of the first release need, rounded up.
    """
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    visits = [
        seg.tiers_only(table.select(*PROVIDER_COLUMNS), plan, "ntile")
        .groupBy("region")
        .agg(F.sum("monthly_visit_target").alias("visits"))
        for table in (t.providers(), t.next_providers())
    ]
    regions = releases.side_by_side(*visits, "region", "visits").checkpoint(eager=True)
    if headcount is None:
        headcount = -(-(regions.agg(F.sum("visits_before")).first()[0] or 0) // REP_CAPACITY)
    for release in ("before", "after"):
        regions = staffing.share_headcount(regions, f"visits_{release}", headcount, f"reps_{release}")
    return regions.withColumn("reps_change", F.col("reps_after") - F.col("reps_before"))


def regional_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's TRx change between two releases, by what its providers did."""
    t = ProjectTables(spark, folder)
    before, after = t.providers(), t.next_providers()
    for release in (before, after):
        seg.require_volumes(release)
    return releases.volume_bridge(before, after)


def tier_cuts_update(spark: SparkSession, folder: str, out: str | None = None, k: int = 3) -> DataFrame:
    """Counts and volume ranges of the tiers before and after the next release is taken in."""
    t = ProjectTables(spark, folder)
    out = output_folder(spark, folder, "tier_cuts_update", out)
    releases.start_cuts(t.providers(), out)
    before = releases.stored_cuts(spark, out, k)
    releases.update_cuts(t.next_providers(), out)
    after = releases.stored_cuts(spark, out, k)
    rename = lambda cuts, when: cuts.select("volume_tile", *[F.col(c).alias(f"{c}_{when}") for c in cuts.columns[1:]])
    return rename(before, "before").join(rename(after, "after"), "volume_tile")
