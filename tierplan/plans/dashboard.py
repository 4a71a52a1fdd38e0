"""Dashboard tables: the two pivots, the tier slicer and the full workload cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierplan.operators import rollups
from tierplan.operators import segmentation as seg
from tierplan.sources.tables import ProjectTables


def _tiered(spark: SparkSession, folder: str, method: str):
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    return seg.tiers_only(t.providers(), plan, method), plan


def specialty_tier_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """TRx, NRx and providers by specialty and tier with subtotals, on the target list."""
    targets, _ = _tiered(spark, folder, "qcut")
    return rollups.specialty_tier_pivot(targets)


def region_workload_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """TRx, visits, providers and unrounded reps by region with a total, on the target list."""
    targets, _ = _tiered(spark, folder, "qcut")
    return rollups.region_workload_pivot(targets)


def sliced_dashboard(spark: SparkSession, folder: str, tiers=None) -> DataFrame:
    """Both pivots and the KPI cards under a tier slicer (all tiers by default)."""
    targets, plan = _tiered(spark, folder, "qcut")
    return rollups.sliced_dashboard(targets, plan.labels if tiers is None else tiers)


def workload_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Providers, volumes, visits and reps for every region, specialty and tier combination."""
    targets, _ = _tiered(spark, folder, "ntile")
    return rollups.workload_cube(targets)
