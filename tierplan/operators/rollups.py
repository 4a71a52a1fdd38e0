"""Pivot-style roll-ups with subtotals, as a dashboard shows them.

Each roll-up reads the provider rows once: they are aggregated at the finest grain (map-side
partial aggregation, so skewed keys stay cheap), and the subtotal levels are a ``cube`` over
that small table, keeping only the levels asked for. A grouped aggregation returns no grand
total over empty input, so a constant zero row for the grand-total level is merged in; the
total row is therefore always present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.config import REP_CAPACITY
from tierplan.functions.rounding import reps_half_up

_SUMS = {"trx_count": "total_trx", "nrx_count": "total_nrx", "monthly_visit_target": "total_visits"}
GID = "_tp_gid"


def _gid(keys: list[str], grouped: list[str]) -> int:
    """Spark's grouping_id for a level: one bit per key, most significant first, 1 = rolled up."""
    gid = 0
    for k in keys:
        gid = (gid << 1) | (0 if k in grouped else 1)
    return gid


def rollup_levels(targets: DataFrame, keys: list[str], levels: list[list[str]], sums: dict) -> DataFrame:
    """Aggregates at each grouping in ``levels`` (lists of keys), with a ``_tp_gid`` level id.

    Keys not grouped at a level are null; null data values are told apart by the level id.
    """
    measures = list(sums.values())
    finest = targets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hcp_count"), *[F.sum(src).alias(dst) for src, dst in sums.items()]
    )
    wanted = [_gid(keys, lv) for lv in levels]
    cubed = finest.cube(*keys).agg(
        F.sum("hcp_count").alias("hcp_count"), *[F.sum(m).alias(m) for m in measures], F.grouping_id().alias(GID)
    )
    cubed = cubed.where(F.col(GID).isin(wanted))
    total_gid = _gid(keys, [])
    if total_gid in wanted:
        zero = targets.sparkSession.range(1).select(
            *[F.lit(None).cast(targets.schema[k].dataType).alias(k) for k in keys],
            F.lit(0).cast("bigint").alias("hcp_count"),
            *[F.lit(0).cast("bigint").alias(m) for m in measures],
            F.lit(total_gid).cast(cubed.schema[GID].dataType).alias(GID),
        )
        cubed = cubed.unionByName(zero).groupBy(GID, *keys).agg(
            F.sum("hcp_count").alias("hcp_count"), *[F.sum(m).alias(m) for m in measures]
        )
    return cubed.select(
        GID,
        *keys,
        F.col("hcp_count").cast("bigint").alias("hcp_count"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def _level_name(keys: list[str], names: dict) -> F.Column:
    expr = None
    for grouped, name in names.items():
        cond = F.col(GID) == F.lit(_gid(keys, list(grouped)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def specialty_tier_pivot(targets: DataFrame) -> DataFrame:
    """TRx, NRx and providers by specialty then tier, specialty subtotals and a grand total."""
    keys = ["specialty", "priority_tier"]
    names = {("specialty", "priority_tier"): "specialty_tier", ("specialty",): "specialty", (): "total"}
    out = rollup_levels(targets, keys, [list(g) for g in names], {"trx_count": "sum_trx", "nrx_count": "sum_nrx"})
    return out.select(
        _level_name(keys, names).alias("level"), "specialty", "priority_tier", "sum_trx", "sum_nrx", "hcp_count"
    )


def region_workload_pivot(targets: DataFrame, capacity: int = REP_CAPACITY) -> DataFrame:
    """TRx, visits, providers and unrounded reps by region, with a grand total row."""
    keys = ["region"]
    names = {("region",): "region", (): "total"}
    sums = {"trx_count": "sum_trx", "monthly_visit_target": "sum_visits"}
    out = rollup_levels(targets, keys, [list(g) for g in names], sums)
    return out.select(
        _level_name(keys, names).alias("level"),
        "region",
        "sum_trx",
        "sum_visits",
        "hcp_count",
        (F.col("sum_visits").cast("double") / F.lit(float(capacity))).alias("estimated_reps_needed"),
    )


def sliced_dashboard(targets: DataFrame, tiers, capacity: int = REP_CAPACITY) -> DataFrame:
    """Both pivots and the KPI row over the tiers a slicer keeps, from one aggregation pass.

    Tiers are whatever the targets already carry; the slicer filters, it never re-tiers.
    """
    tiers = list(tiers)
    sliced = targets.where(F.col("priority_tier").isin(tiers)) if tiers else targets.where(F.lit(False))
    keys = ["specialty", "priority_tier", "region"]
    names = {
        ("specialty", "priority_tier"): "specialty_tier",
        ("specialty",): "specialty",
        ("region",): "region",
        (): "all",
    }
    out = rollup_levels(sliced, keys, [list(g) for g in names], _SUMS)
    return out.select(
        _level_name(keys, names).alias("level"),
        *keys,
        "hcp_count",
        "total_trx",
        "total_nrx",
        "total_visits",
        (F.col("total_visits").cast("double") / F.lit(float(capacity))).alias("reps_needed"),
    )


def workload_cube(targets: DataFrame, capacity: int = REP_CAPACITY) -> DataFrame:
    """Every combination of region, specialty and tier, with all subtotals and the total."""
    keys = ["region", "specialty", "priority_tier"]
    levels = [[k for i, k in enumerate(keys) if mask & (1 << i)] for mask in range(8)]
    out = rollup_levels(targets, keys, levels, _SUMS)
    bit = {k: 1 << (len(keys) - 1 - i) for i, k in enumerate(keys)}
    return out.select(
        ((F.col(GID).bitwiseAND(F.lit(bit["region"]))) == 0).alias("by_region"),
        ((F.col(GID).bitwiseAND(F.lit(bit["specialty"]))) == 0).alias("by_specialty"),
        ((F.col(GID).bitwiseAND(F.lit(bit["priority_tier"]))) == 0).alias("by_tier"),
        *keys,
        "hcp_count",
        "total_trx",
        "total_nrx",
        "total_visits",
        reps_half_up("total_visits", capacity).alias("reps_needed"),
    )
