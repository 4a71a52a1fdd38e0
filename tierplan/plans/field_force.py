"""Field-force planning: who visits whom, and where further sales reps pay most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_COLUMNS, REP_CAPACITY, SAMPLE_SEED, SAMPLE_SIZE
from tierplan.operators import resampling, staffing
from tierplan.operators import segmentation as seg
from tierplan.sources.providers import require_measures
from tierplan.sources.storage import ensure_checkpoint_dir
from tierplan.sources.tables import ProjectTables


def rep_call_lists(spark: SparkSession, folder: str, capacity: int = REP_CAPACITY) -> DataFrame:
    """Every provider of the target list with the rep of its region who makes the visits."""
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    providers = t.providers()
    require_measures(providers)
    ensure_checkpoint_dir(spark)
    targets = seg.tiers_only(providers.select(*PROVIDER_COLUMNS), plan, "qcut").checkpoint(eager=True)
    return staffing.call_lists(targets, plan, capacity).select(
        "region", "rep_number", "hcp_id", "hcp_name", "specialty", "trx_count", "priority_tier", "monthly_visit_target"
    )


def rep_coverage_curve(spark: SparkSession, folder: str, capacity: int = REP_CAPACITY) -> DataFrame:
    """Per region and number of reps: the providers and the share of TRx they can cover."""
    t = ProjectTables(spark, folder)
    ensure_checkpoint_dir(spark)
    return staffing.coverage_curve(seg.tiers_only(t.providers(), t.tier_plan(), "ntile"), capacity)


def equal_volume_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The provider table in tiers that each hold about the same number of prescriptions."""
    t = ProjectTables(spark, folder)
    providers = t.providers().select(*PROVIDER_COLUMNS)
    return seg.equal_volume_tiers(providers, t.tier_plan())


def sampled_reps_ranges(
    spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, capacity: int = REP_CAPACITY
) -> DataFrame:
    """Reps per region estimated from a fixed-size sample, each with a 95% range."""
    t = ProjectTables(spark, folder)
    providers = t.providers().select(*PROVIDER_COLUMNS)
    seg.require_volumes(providers)
    return resampling.reps_ranges(providers, t.tier_plan(), n, seed, capacity)
