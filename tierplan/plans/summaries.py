"""Regional, specialty and tier summaries of the tiered provider list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_COLUMNS, REP_CAPACITY
from tierplan.functions.rounding import reps_half_up
from tierplan.functions.tiers import TierPlan
from tierplan.operators import ranking
from tierplan.operators import segmentation as seg
from tierplan.operators import summaries as S
from tierplan.sources.tables import ProjectTables


def _tiered(spark: SparkSession, folder: str, method: str):
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    return seg.tiers_only(t.providers(), plan, method), plan


def regional_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: providers, volumes, tier mix, visits and reps on global equal-count tiers."""
    targets, plan = _tiered(spark, folder, "ntile")
    return S.regional_workload(targets, plan, rounding="half_up")


def regional_workload_qcut(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: providers, volumes, visits and reps on the target list's tercile tiers."""
    targets, plan = _tiered(spark, folder, "qcut")
    return S.regional_workload(targets, plan, rounding="half_even", tier_counts=False)


def specialty_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialty: providers, TRx, mean TRx (half up) and tile-1 providers, global tiles."""
    targets = seg.tiers_only(ProjectTables(spark, folder).providers(), TierPlan())
    return S.specialty_summary(targets, rounding="half_up")


def specialty_summary_qcut(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialty on the tercile tiers, mean TRx rounded half to even."""
    targets, _ = _tiered(spark, folder, "qcut")
    return S.specialty_summary(targets, rounding="half_even")


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per region, counting rows."""
    return S.group_count(ProjectTables(spark, folder).providers(), "region")


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """TRx, NRx and visits per region on equal-count tiers."""
    targets, _ = _tiered(spark, folder, "ntile")
    return S.group_sum(targets, "region")


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TRx per specialty under both rounding rules."""
    return S.group_mean(ProjectTables(spark, folder).providers(), "specialty")


def conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """Providers of each tier per specialty on equal-count tiers, zeros included."""
    targets, plan = _tiered(spark, folder, "ntile")
    return S.conditional_count(targets, plan, "specialty")


def reps_needed(spark: SparkSession, folder: str, capacity: int = REP_CAPACITY) -> DataFrame:
    """Visits and reps per region under both rounding rules."""
    targets, _ = _tiered(spark, folder, "ntile")
    return S.reps_needed(targets, capacity, "region")


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures over the target list."""
    targets, _ = _tiered(spark, folder, "qcut")
    return S.global_kpis(targets)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per tier of the target list, all tiers listed."""
    targets, plan = _tiered(spark, folder, "qcut")
    return S.tier_distribution(targets, plan)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty summary with each specialty's share of providers, TRx and tile 1."""
    targets = seg.tiers_only(ProjectTables(spark, folder).providers(), TierPlan())
    return S.share_of_total(S.specialty_summary(targets, rounding="half_up"))


def tier_volume_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per equal-count tier: providers, TRx range and total, and share of all TRx."""
    targets, _ = _tiered(spark, folder, "ntile")
    return S.tile_bands(targets).select(
        "volume_tile", "priority_tier", "hcp_count", "min_trx", "max_trx", "total_trx", "trx_share"
    )


def decile_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume concentration over ten equal-count deciles, with cumulative share from the top."""
    providers = ProjectTables(spark, folder).providers().select(*PROVIDER_COLUMNS)
    deciles = ranking.assign_tiles(providers, 10, "ntile")
    bands = S.tile_bands(deciles, with_label=False)
    # At most ten aggregated rows: the running sums are over deciles, not providers. The
    # cumulative share is the running TRx over the total, the sum of the shares computed
    # with one rounding, so it is exactly 1 at the last decile.
    upto = Window.orderBy("volume_tile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return bands.select(
        "volume_tile",
        "hcp_count",
        "min_trx",
        "max_trx",
        "total_trx",
        "trx_share",
        F.try_divide(F.sum("total_trx").over(upto).cast("double"), F.sum("total_trx").over(whole)).alias(
            "cumulative_trx_share"
        ),
    )


def region_specialty_workload(spark: SparkSession, folder: str, capacity: int = REP_CAPACITY) -> DataFrame:
    """Per (region, specialty): providers, TRx, tier mix, visits and reps, global tiers."""
    targets, plan = _tiered(spark, folder, "ntile")
    out = targets.groupBy("region", "specialty").agg(
        F.count(F.lit(1)).alias("hcp_count"),
        F.sum("trx_count").alias("total_trx"),
        *[S.tier_count(t.tile).alias(f"tier{t.tile}_count") for t in plan.tiers],
        F.sum("monthly_visit_target").alias("total_visits"),
    )
    return out.withColumn("estimated_reps_needed", reps_half_up("total_visits", capacity))


def specialty_tiered_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Regional workload when tiers are set within each specialty."""
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    targets = seg.tier_within_specialty(t.providers().select(*PROVIDER_COLUMNS), plan)
    return S.regional_workload(targets, plan, rounding="half_up")


def sort_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The regional workload ordered by descending TRx, each row's place made visible."""
    summary = regional_workload(spark, folder)
    # One row per region: the numbering runs over the summary, not over providers.
    order = Window.orderBy(F.col("total_trx_volume").desc(), F.col("region").asc_nulls_last())
    return summary.withColumn("position", F.row_number().over(order).cast("bigint"))


def region_tier_reps_within_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: providers, volumes, tier mix, visits and reps when each region has its own tiers."""
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    providers = t.providers()
    targets = seg.tier_within_specialty(providers.select(*PROVIDER_COLUMNS), plan, by="region", k=3)
    return S.regional_workload(targets, plan, rounding="half_up")
