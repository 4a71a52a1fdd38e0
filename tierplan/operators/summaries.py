"""Group summaries over the tiered provider list.

Every summary is a hash aggregation with map-side partial aggregation, so a region or
specialty holding a large share of providers adds one partial row per task to the shuffle.
Null keys form their own group, and counts count rows (repeated rows each time).

The summaries also accept a pre-aggregated list: pass ``weight`` naming a column of row
counts, with the measure columns already summed per row (see :func:`pre_aggregate`). Counts
then sum the weight, so several reports can share one aggregation pass over the providers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierplan.config import REP_CAPACITY
from tierplan.functions.rounding import half_even_quotient, half_up_quotient, reps_half_even, reps_half_up
from tierplan.functions.tiers import TierPlan


def _reps(visits: Column | str, rounding: str, capacity: int) -> Column:
    if rounding == "half_up":
        return reps_half_up(visits, capacity)
    if rounding == "half_even":
        return reps_half_even(visits, capacity)
    raise ValueError(f"unknown rounding {rounding!r}")


def _mean(total: str, count: str, rounding: str, places: int = 1) -> Column:
    if rounding == "half_up":
        return half_up_quotient(total, count, places)
    return half_even_quotient(total, count, places)


def rows(weight: str | None = None) -> Column:
    """Providers in a group: rows, or the sum of a row-count column."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def tier_count(tile: int, weight: str | None = None) -> Column:
    """Providers in tile ``tile``: rows, or the sum of a row-count column."""
    if weight is None:
        return F.count_if(F.col("volume_tile") == F.lit(tile))
    return F.coalesce(F.sum(F.when(F.col("volume_tile") == F.lit(tile), F.col(weight))), F.lit(0)).cast("bigint")


def pre_aggregate(targets: DataFrame, keys=("region", "specialty", "volume_tile", "priority_tier")) -> DataFrame:
    """Rows and summed measures per (region, specialty, tile): the grain every summary needs.

    Much smaller than the provider list; the result carries ``hcp_rows`` as its weight.
    """
    return targets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hcp_rows"),
        F.sum("trx_count").alias("trx_count"),
        F.sum("nrx_count").alias("nrx_count"),
        F.sum("monthly_visit_target").alias("monthly_visit_target"),
    )


def regional_workload(
    targets: DataFrame,
    plan: TierPlan,
    rounding: str = "half_up",
    tier_counts: bool = True,
    capacity: int = REP_CAPACITY,
    by: str = "region",
    weight: str | None = None,
) -> DataFrame:
    """Per region: providers, TRx, NRx, providers per tier, visits and fractional reps."""
    aggs = [
        rows(weight).alias("total_hcps"),
        F.sum("trx_count").alias("total_trx_volume"),
        F.sum("nrx_count").alias("total_nrx_volume"),
    ]
    if tier_counts:
        aggs += [tier_count(t.tile, weight).alias(f"tier{t.tile}_hcp_count") for t in plan.tiers]
    aggs.append(F.sum("monthly_visit_target").alias("total_monthly_visits_required"))
    out = targets.groupBy(by).agg(*aggs)
    return out.withColumn("estimated_reps_needed", _reps("total_monthly_visits_required", rounding, capacity))


def specialty_summary(
    targets: DataFrame, rounding: str = "half_up", by: str = "specialty", weight: str | None = None
) -> DataFrame:
    """Per specialty: providers, total TRx, mean TRx to one place, providers in tile 1."""
    out = targets.groupBy(by).agg(
        rows(weight).alias("hcp_count"),
        F.sum("trx_count").alias("total_trx"),
        tier_count(1, weight).alias("tier1_count"),
    )
    return out.select(
        by, "hcp_count", "total_trx", _mean("total_trx", "hcp_count", rounding).alias("avg_trx_per_hcp"), "tier1_count"
    )


def group_count(providers: DataFrame, by: str = "region") -> DataFrame:
    """Rows per group (not distinct ids)."""
    return providers.groupBy(by).agg(F.count(F.lit(1)).alias("hcp_count"))


def group_sum(targets: DataFrame, by: str = "region") -> DataFrame:
    """Sums of TRx, NRx and monthly visits per group."""
    return targets.groupBy(by).agg(
        F.sum("trx_count").alias("total_trx"),
        F.sum("nrx_count").alias("total_nrx"),
        F.sum("monthly_visit_target").alias("total_visits"),
    )


def group_mean(providers: DataFrame, by: str = "specialty") -> DataFrame:
    """Mean TRx per group to one place, under both rounding rules."""
    out = providers.groupBy(by).agg(F.count(F.lit(1)).alias("hcp_count"), F.sum("trx_count").alias("_tp_sum"))
    return out.select(
        by,
        "hcp_count",
        half_up_quotient("_tp_sum", "hcp_count", 1).alias("avg_half_up"),
        half_even_quotient("_tp_sum", "hcp_count", 1).alias("avg_half_even"),
    )


def conditional_count(targets: DataFrame, plan: TierPlan, by: str = "specialty") -> DataFrame:
    """Providers of each priority tier per group, 0 for an empty tier."""
    return targets.groupBy(by).agg(
        *[F.count_if(F.col("priority_tier") == F.lit(t.label)).alias(f"tier{t.tile}_count") for t in plan.tiers]
    )


def reps_needed(targets: DataFrame, capacity: int = REP_CAPACITY, by: str = "region") -> DataFrame:
    """Visits per group and reps needed under both rounding rules."""
    out = targets.groupBy(by).agg(F.sum("monthly_visit_target").alias("total_visits"))
    return out.select(
        by,
        "total_visits",
        reps_half_up("total_visits", capacity).alias("reps_half_up"),
        reps_half_even("total_visits", capacity).alias("reps_half_even"),
    )


def global_kpis(targets: DataFrame, capacity: int = REP_CAPACITY, weight: str | None = None) -> DataFrame:
    """One row: providers, TRx, NRx, visits and reps needed from total visits (half even).

    An aggregation without grouping always returns its one row; empty input gives zeros.
    """
    out = targets.agg(
        rows(weight).alias("total_hcps"),
        F.coalesce(F.sum("trx_count"), F.lit(0)).cast("bigint").alias("total_trx"),
        F.coalesce(F.sum("nrx_count"), F.lit(0)).cast("bigint").alias("total_nrx"),
        F.coalesce(F.sum("monthly_visit_target"), F.lit(0)).cast("bigint").alias("total_visits"),
    )
    return out.withColumn("estimated_reps_needed", reps_half_even("total_visits", capacity))


def tier_distribution(targets: DataFrame, plan: TierPlan, weight: str | None = None) -> DataFrame:
    """Providers per tier, one row for every tier of the plan, empty tiers giving 0."""
    counts = targets.agg(*[tier_count(t.tile, weight).alias(f"_tp_t{t.tile}") for t in plan.tiers])
    rows = [
        F.struct(
            F.lit(t.tile).cast("bigint").alias("volume_tile"),
            F.lit(t.label).alias("priority_tier"),
            F.col(f"_tp_t{t.tile}").alias("hcp_count"),
        )
        for t in plan.tiers
    ]
    return counts.select(F.inline(F.array(*rows)))


def share_of_total(summary: DataFrame) -> DataFrame:
    """Add each group's share of providers, TRx and tile-1 providers (unrounded).

    The totals are sums over the summary itself, which already has one row per group, so the
    window runs over a handful of aggregated rows, never over provider rows. A share is null
    when its total is 0.
    """
    whole = Window.partitionBy()
    return summary.select(
        "*",
        F.try_divide(F.col("hcp_count").cast("double"), F.sum("hcp_count").over(whole)).alias("hcp_share"),
        F.try_divide(F.col("total_trx").cast("double"), F.sum("total_trx").over(whole)).alias("trx_share"),
        F.try_divide(F.col("tier1_count").cast("double"), F.sum("tier1_count").over(whole)).alias("tier1_share"),
    )


def tile_bands(targets: DataFrame, with_label: bool = True) -> DataFrame:
    """Per tile: providers, TRx range and total, and share of all TRx (unrounded)."""
    keys = ["volume_tile", "priority_tier"] if with_label else ["volume_tile"]
    out = targets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hcp_count"),
        F.min("trx_count").alias("min_trx"),
        F.max("trx_count").alias("max_trx"),
        F.sum("trx_count").alias("total_trx"),
    )
    whole = Window.partitionBy()
    return out.withColumn(
        "trx_share", F.try_divide(F.col("total_trx").cast("double"), F.sum("total_trx").over(whole))
    )
