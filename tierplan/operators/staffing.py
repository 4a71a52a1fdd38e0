"""Turning visit targets into work for whole sales reps.

Call lists give every provider to one rep, the coverage curve shows what each further rep adds,
and a fixed headcount is shared out among regions. All of them are computed from counts per
region, visit target and volume, which stay small however many providers there are; providers
themselves are only numbered within their region.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierplan.config import REP_CAPACITY
from tierplan.functions.tiers import TierPlan
from tierplan.operators.ranking import (
    DEFAULT_DISTINCT_LIMIT,
    OrderKey,
    join_null_safe,
    positions_in_groups,
    running_sums,
    ties,
)


@dataclass(frozen=True)
class _Reps:
    """Neighbouring reps of a region with the same room left for visits."""

    first: int
    count: int
    room: int


def fill_reps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Deal the providers of one region out to reps, the greatest visit targets first.

    ``counts`` has the number of providers by visit target. Each goes to the first rep with room
    for it, which takes as few reps as possible when every target divides the next greater one.
    Returns (visits, first place, first rep, providers a rep takes): from that place on, the
    providers with this target go to the reps from ``first rep`` on, so many to each.
    """
    steps, open_reps, hired = [], [], 0
    for visits, n in sorted(counts.items(), reverse=True):
        place, left_over = 0, []
        # As many new reps as could be needed, behind those with room left.
        for reps in [*open_reps, _Reps(hired + 1, n, capacity)]:
            each = reps.room // visits if visits else n
            taken = min(n - place, each * reps.count)
            if taken:
                steps.append((visits, place, reps.first, each))
                place += taken
            full, part = divmod(taken, each) if each else (0, 0)
            rest = reps.count - full - (part > 0)
            left_over += [
                _Reps(reps.first, full, reps.room - each * visits),
                _Reps(reps.first + full, int(part > 0), reps.room - part * visits),
                _Reps(reps.first + reps.count - rest, rest, reps.room),
            ]
            hired = max(hired, reps.first + reps.count - rest - 1)
        open_reps = [
            _Reps(r.first, min(r.count, hired - r.first + 1), r.room) for r in left_over if r.count and r.first <= hired
        ]
    return steps


def call_lists(targets: DataFrame, plan: TierPlan, capacity: int = REP_CAPACITY, by: str = "region") -> DataFrame:
    """Add ``rep_number``: the rep of its region, from 1, who makes a provider's visits.

    No rep gets more than ``capacity`` monthly visits, and each region has as few reps as that
    allows if every visit target of the plan divides the next greater one. Providers of equal
    target are taken by descending volume, so the order of the rows does not matter.

    Only counts per region and target are planned in one place. The rows are numbered within
    region and target by a distributed sort where a group is large, and find their rep by
    arithmetic, so a region that holds most providers is no single task.
    """
    if capacity < max(t.monthly_visits for t in plan.tiers):
        raise ValueError(f"a rep with {capacity} visits a month cannot serve a provider who needs more")
    group = [by, "monthly_visit_target"]
    counts = targets.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sizes = counts.agg(F.max("n"), F.count(F.lit(1))).first()

    def steps(region: pd.DataFrame) -> pd.DataFrame:
        wanted = dict(zip(region["monthly_visit_target"].tolist(), region["n"].tolist()))
        out = pd.DataFrame(fill_reps(wanted, capacity), columns=["visits", "place", "rep", "each"])
        out.insert(0, "of", region[by].iloc[0])
        return out

    kind = dict(targets.dtypes)[by]
    planned = counts.groupBy(by).applyInPandas(steps, f"of {kind}, visits long, place long, rep long, each long")
    # One row per region and target, with its few steps in order.
    planned = planned.groupBy(F.col("of").alias(by), F.col("visits").alias("monthly_visit_target")).agg(
        F.sort_array(F.collect_list(F.struct("place", "rep", "each"))).alias("_tp_steps")
    )
    order = [OrderKey("trx_count", descending=True)] + ties()
    numbered = positions_in_groups(targets, order, "_tp_place", group_by=group, largest_group=sizes[0] or 0)
    few = sizes[1] <= DEFAULT_DISTINCT_LIMIT // 100
    placed = join_null_safe(numbered, planned, group, broadcast=few)
    step = F.element_at(F.filter("_tp_steps", lambda s: s["place"] < F.col("_tp_place")), -1)
    placed = placed.withColumn("_tp_step", step)
    within = F.expr("(_tp_place - 1 - _tp_step.place) div _tp_step.each")
    return placed.withColumn("rep_number", F.col("_tp_step.rep") + within).drop("_tp_place", "_tp_steps", "_tp_step")


def coverage_curve(targets: DataFrame, capacity: int = REP_CAPACITY, by: str = "region") -> DataFrame:
    """Providers and TRx that 1, 2, ... reps of a region cover, up to all of them.

    Each region visits its providers by descending volume, each with its full visit target, as
    far as the reps' visits go. ``targets`` are tiered by volume, so rows of equal volume and tile
    need equal visits, and a start of that order is known from counts per volume and tile.
    """
    groups = targets.groupBy(by, "trx_count", "volume_tile", "monthly_visit_target").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.checkpoint(eager=True)
    distinct = groups.groupBy(by).count().agg(F.max("count")).first()[0] or 0
    visits, volume = F.col("monthly_visit_target") * F.col("n"), F.col("trx_count") * F.col("n")
    order = [F.col("trx_count").desc(), F.col("volume_tile").asc()]
    before = {"_tp_visits": visits, "_tp_hcps": F.col("n"), "_tp_trx": volume}
    running = running_sums(groups, [by], order, before, in_one_task=distinct <= DEFAULT_DISTINCT_LIMIT)
    whole = groups.groupBy(by).agg(F.sum(visits).alias("_tp_all"), F.sum(volume).alias("_tp_total"))
    rows = join_null_safe(running, whole, [by])
    # The reps whose visits run out within these rows; the last rep covers the last row.
    end = F.col("_tp_visits") + visits
    first = F.greatest(F.lit(1), F.ceil(F.col("_tp_visits") / capacity))
    last = F.when(end == F.col("_tp_all"), F.ceil(end / capacity)).otherwise(F.ceil(end / capacity) - 1)
    rows = rows.where((visits > 0) & (first <= last)).withColumn("reps", F.explode(F.sequence(first, last)))
    room = F.expr(f"(reps * {int(capacity)} - _tp_visits) div monthly_visit_target")
    taken = F.least(F.col("n"), room)
    return rows.select(
        by,
        "reps",
        (F.col("_tp_hcps") + taken).alias("covered_hcps"),
        (F.col("_tp_trx") + taken * F.col("trx_count")).alias("covered_trx"),
        "_tp_total",
    ).select(
        by,
        "reps",
        "covered_hcps",
        "covered_trx",
        F.try_divide(F.col("covered_trx").cast("double"), F.col("_tp_total")).alias("covered_trx_share"),
    )


def share_headcount(regions: DataFrame, visits: str, headcount: int, out: str, by: str = "region") -> DataFrame:
    """Add ``out``: ``headcount`` whole reps shared among regions in proportion to their visits.

    Largest remainder in whole-number arithmetic: each region gets its share rounded down, and the
    reps left over go to the largest fractions, ties to the first region in byte order, null
    first. Without any visits nobody gets a rep. ``regions`` is a summary with a row per region.
    """
    whole = Window.partitionBy()
    exact = F.col(visits).cast("decimal(38,0)") * F.lit(int(headcount))
    shares = regions.withColumn("_tp_all", F.coalesce(F.sum(visits).over(whole), F.lit(0)).cast("decimal(20,0)"))
    shares = shares.withColumn("_tp_part", F.when(F.col("_tp_all") > 0, exact % F.col("_tp_all")))
    shares = shares.withColumn(
        "_tp_floor",
        F.when(F.col("_tp_all") > 0, ((exact - F.col("_tp_part")) / F.col("_tp_all")).cast("bigint")).otherwise(0),
    )
    turn = F.row_number().over(Window.orderBy(F.col("_tp_part").desc_nulls_last(), F.col(by).asc_nulls_first()))
    left = F.when(F.col("_tp_all") > 0, F.lit(int(headcount)) - F.sum("_tp_floor").over(whole)).otherwise(0)
    extra = F.when(turn <= left, 1).otherwise(0)
    return shares.withColumn(out, (F.col("_tp_floor") + extra).cast("bigint")).drop("_tp_all", "_tp_part", "_tp_floor")
