"""Ranking providers, tiering them and attaching labels, visit targets and ratios.

Two tiering rules are supported, because the two published paths differ:

* ``"ntile"`` - equal-count tiles over the volume order, spare rows to the top tiles; ratios
  rounded half up in exact decimals. This is the SQL report.
* ``"qcut"`` - positional terciles of the ascending volume order (the middle tile is the
  smaller one when n mod 3 = 2, and among tied volumes the larger id wins); ratios rounded
  half to even in double precision. This is the target list behind the export and dashboard.

Tiles are computed once over the whole table with :mod:`tierplan.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierplan.config import (
    EXPORT_COLUMNS,
    NTILE_REPORT_COLUMNS,
    PROVIDER_COLUMNS,
    TIE_BREAKERS,
    TOP_N,
)
from tierplan.functions.rounding import ratio_half_even, ratio_half_up
from tierplan.functions.tiers import TierPlan
from tierplan.operators import ranking
from tierplan.sources.providers import require_no_nulls
from tierplan.operators.ranking import (
    OrderKey,
    ValueOffsets,
    assign_tiles,
    competition_rank,
    exact_positions,
    positions_in_groups,
    ties,
    value_offsets,
)

METHODS = ("ntile", "qcut")
ROUNDING = {"ntile": "half_up", "qcut": "half_even"}


def add_ratio(df: DataFrame, rounding: str = "half_up", out_col: str = "nrx_to_trx_ratio") -> DataFrame:
    """NRx / TRx to 3 places under the chosen rounding rule; null when TRx is 0."""
    if rounding == "half_up":
        return df.withColumn(out_col, ratio_half_up())
    if rounding == "half_even":
        return df.withColumn(out_col, ratio_half_even())
    raise ValueError(f"unknown rounding {rounding!r}")


def add_ranks(df: DataFrame, offsets: ValueOffsets | None = None) -> DataFrame:
    """trx_rank and nrx_rank: competition ranks by descending TRx and NRx, global."""
    if offsets is None:
        offsets = value_offsets(df, ["trx_count", "nrx_count"])
    ranked = competition_rank(df, "trx_count", "trx_rank", offsets=offsets)
    return competition_rank(ranked, "nrx_count", "nrx_rank", offsets=offsets)


def add_tiers(
    df: DataFrame,
    plan: TierPlan,
    method: str = "ntile",
    offsets: ValueOffsets | None = None,
    partition_by=(),
    k: int | None = None,
) -> DataFrame:
    """volume_tile, priority_tier and monthly_visit_target by the chosen rule.

    There are as many tiles as the plan has tiers, unless ``k`` says otherwise.
    """
    tiled = assign_tiles(df, k or plan.k, method, offsets=offsets, partition_by=partition_by)
    return tiled.withColumn("priority_tier", plan.label()).withColumn("monthly_visit_target", plan.visits())


def segment(
    providers: DataFrame,
    plan: TierPlan,
    method: str = "ntile",
    rounding: str | None = None,
    ranks: bool = True,
    ratio: bool = True,
    offsets: ValueOffsets | None = None,
) -> DataFrame:
    """The ranked, tiered provider list.

    Both measures are counted per distinct value in one scan; ranks and tiles then come from
    that small table. Columns beyond the six provider columns pass through unchanged. The
    column order is the SQL report's for ``ntile`` and the export's for ``qcut``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown tiling method {method!r}")
    rounding = rounding or ROUNDING[method]
    if offsets is None:
        offsets = value_offsets(providers, ["trx_count", "nrx_count"] if ranks else ["trx_count"])
    require_no_nulls(offsets.nulls)
    out = add_tiers(providers, plan, method, offsets=offsets)
    if ranks:
        out = add_ranks(out, offsets)
    if ratio:
        out = add_ratio(out, rounding)
    extra = [c for c in providers.columns if c not in PROVIDER_COLUMNS]
    order = NTILE_REPORT_COLUMNS if method == "ntile" else EXPORT_COLUMNS
    added = [c for c in order if c not in PROVIDER_COLUMNS and c in out.columns]
    return out.select(*PROVIDER_COLUMNS, *extra, *added)


def segment_ntile(providers: DataFrame, plan: TierPlan) -> DataFrame:
    """Equal-count tiers with half-up ratios, in the SQL report's column order."""
    return segment(providers, plan, "ntile")


def segment_qcut(providers: DataFrame, plan: TierPlan) -> DataFrame:
    """Positional-tercile tiers with half-even ratios, in the export's column order."""
    return segment(providers, plan, "qcut")


def tiers_only(providers: DataFrame, plan: TierPlan, method: str = "ntile") -> DataFrame:
    """Providers with tile, label and visit target only (what the roll-ups need)."""
    return segment(providers, plan, method, ranks=False, ratio=False)


def require_volumes(providers: DataFrame) -> None:
    """Raise when any TRx is null; the scan reads one column and pushes the filter down."""
    if not providers.where(F.col("trx_count").isNull()).select("trx_count").isEmpty():
        require_no_nulls({"trx_count": providers.where(F.col("trx_count").isNull()).count()})


def tier_within_specialty(providers: DataFrame, plan: TierPlan, by: str = "specialty", k: int | None = None) -> DataFrame:
    """Equal-count tiles computed inside each value of ``by`` (null is its own group)."""
    require_volumes(providers)
    return add_tiers(providers, plan, "ntile", partition_by=[by], k=k).select(
        *providers.columns, "volume_tile", "priority_tier", "monthly_visit_target"
    )


def equal_volume_tiers(providers: DataFrame, plan: TierPlan) -> DataFrame:
    """Tiers that each hold about the same TRx rather than the same number of providers."""
    tiled = ranking.equal_volume_tiles(providers, plan.k)
    return tiled.withColumn("priority_tier", plan.label()).withColumn("monthly_visit_target", plan.visits())


def filter_tier(targets: DataFrame, tiers) -> DataFrame:
    """Rows whose priority tier is one of ``tiers``; nothing is re-tiered."""
    tiers = list(tiers)
    if not tiers:
        return targets.where(F.lit(False))
    return targets.where(F.col("priority_tier").isin(tiers))


def flag_tiers(targets: DataFrame, plan: TierPlan) -> DataFrame:
    """is_tier1, is_tier2, ...: one boolean per tier, true exactly for the row's own tier."""
    flags = {
        f"is_tier{t.tile}": F.coalesce(F.col("priority_tier") == F.lit(t.label), F.lit(False))
        for t in plan.tiers
    }
    return targets.withColumns(flags)


def rank_order(tie_breakers=TIE_BREAKERS) -> list[OrderKey]:
    """trx_rank ascending, then the tie-breakers ascending with nulls first."""
    return [OrderKey("trx_rank")] + ties(tie_breakers)


def sort_by_rank(targets: DataFrame, position_col: str = "position", offsets: ValueOffsets | None = None) -> DataFrame:
    """The tiered list with each row's place in rank order, computed without a single task.

    Rank order is TRx descending, so a row's place is trx_rank - 1 plus its place among rows
    of the same TRx. With the TRx offsets at hand and no TRx value held by more than
    ``ranking.TIE_GROUP_LIMIT`` rows, that inner place is a window partitioned by TRx; otherwise the
    whole list goes through the balanced range-partitioned sort.
    """
    if offsets is None or "trx_count" not in offsets.measures or offsets.largest > ranking.TIE_GROUP_LIMIT:
        # The range sort numbers rows by a row id; a checkpoint keeps those ids fixed.
        return exact_positions(targets.checkpoint(eager=True), rank_order(), position_col)
    inner = positions_in_groups(targets, ties(), "_tp_inner", group_by=["trx_count"], largest_group=offsets.largest)
    return inner.withColumn(
        position_col, (F.col("trx_rank") - F.lit(1) + F.col("_tp_inner")).cast("bigint")
    ).drop("_tp_inner")


def top_priority(targets: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` tile-1 rows in rank order; ties at the cut never extend the list.

    A top-n selection: each task keeps its best n rows and only those are merged.
    """
    order = [OrderKey("trx_count", descending=True)] + ties()
    top = targets.where(F.col("volume_tile") == F.lit(1)).orderBy(*[k.expr() for k in order]).limit(n)
    w = Window.orderBy(*[k.expr() for k in order])
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "hcp_id",
        "hcp_name",
        "region",
        "specialty",
        "trx_count",
        "monthly_visit_target",
    )
