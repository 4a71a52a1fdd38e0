"""How far a report on a sample of providers can be off: ranges by a Poisson bootstrap.

Every replicate gives each drawn row a weight from a hash, as if it had been drawn that many times,
and tiers the weighted rows anew. All replicates are rows of one table, so one pass makes them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierplan.config import REP_CAPACITY, SAMPLE_SEED, SAMPLE_SIZE
from tierplan.functions.tiers import TierPlan
from tierplan.operators.ranking import join_null_safe, ordinal_position
from tierplan.operators.sampling import sample_fixed_n
from tierplan.operators.segmentation import tiers_only
from tierplan.sources.storage import ensure_checkpoint_dir

REPLICATES = 400
#: Standard errors to each side that hold 95% of a normal distribution.
Z_95 = 1.96
#: An event seen in none of n draws has a share below 3 / n, with 95% confidence.
UNSEEN = 3.0


def poisson_weight(*keys: Column) -> Column:
    """A whole number with Poisson(1) distribution, the same for the same keys."""
    uniform = F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))
    reached, weight = 0.0, F.lit(0)
    for k in range(12):
        reached += math.exp(-1) / math.factorial(k)
        weight = weight + (uniform >= F.lit(reached)).cast("int")
    return weight


def reps_ranges(
    providers: DataFrame,
    plan: TierPlan,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    capacity: int = REP_CAPACITY,
    by: str = "region",
    replicates: int = REPLICATES,
) -> DataFrame:
    """Reps per region estimated from ``n`` drawn providers, with a 95% range for the true figure.

    The drawn rows are tiered by themselves. The range is the estimate plus and minus 1.96
    standard deviations of the replicates, narrowed by the share of the table that was drawn: a
    sample of everything has no range. A region of which nothing was drawn has the estimate 0 and,
    as its upper end, what 3 rows in the sample would stand for.
    """
    if n < 1:
        raise ValueError("a sample needs at least one row")
    ensure_checkpoint_dir(providers.sparkSession)
    regions = providers.groupBy(by).agg(F.count(F.lit(1)).alias("_tp_rows")).checkpoint(eager=True)
    rows = regions.agg(F.sum("_tp_rows")).first()[0] or 0
    drawn = min(n, rows)
    sample = sample_fixed_n(providers, n, seed).checkpoint(eager=True)
    targets = tiers_only(sample, plan, "ntile")
    estimates = targets.groupBy(by).agg(F.count(F.lit(1)).alias("sampled"), F.sum("monthly_visit_target").alias("visits"))

    placed = ordinal_position(sample, "place", descending=True).select(by, "place")
    weighted = placed.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))).select(
        by, "place", "replicate", poisson_weight(F.lit(seed), "replicate", "place").alias("weight")
    )
    upto = Window.partitionBy("replicate").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = weighted.withColumn("end", F.sum("weight").over(upto)).withColumn(
        "size", F.sum("weight").over(Window.partitionBy("replicate"))
    )
    # Visits of the first x weighted rows: each tier holds an equal part of them.
    part = F.col("size") / plan.k
    visits_upto = lambda x: sum(
        (F.least(F.greatest(x - part * i, F.lit(0.0)), part) * t.monthly_visits for i, t in enumerate(plan.tiers)),
        F.lit(0.0),
    )
    share = (visits_upto(F.col("end")) - visits_upto(F.col("end") - F.col("weight"))) / F.col("size")
    spread = (
        weighted.where("weight > 0")
        .groupBy(by, "replicate")
        .agg(F.sum(share).alias("x"))
        .groupBy(by)
        .agg((F.sum(F.col("x") * F.col("x")) / replicates - F.pow(F.sum("x") / replicates, F.lit(2))).alias("variance"))
    )
    scale = rows / capacity
    left = math.sqrt(1 - drawn / rows) if rows else 0.0
    estimate = F.coalesce(F.col("visits"), F.lit(0)) * F.lit(scale) / F.lit(max(drawn, 1))
    reach = F.sqrt(F.greatest(F.coalesce("variance", F.lit(0.0)), F.lit(0.0))) * F.lit(Z_95 * left * scale)
    unseen = UNSEEN / max(drawn, 1) * scale * max(t.monthly_visits for t in plan.tiers)
    found = join_null_safe(join_null_safe(regions, estimates, [by], "left"), spread, [by], "left")
    return found.select(
        by,
        F.coalesce("sampled", F.lit(0)).alias("sampled_hcps"),
        estimate.alias("reps_estimate"),
        F.greatest(estimate - reach, F.lit(0.0)).alias("reps_low"),
        F.when(F.col("sampled").isNull(), F.lit(unseen)).otherwise(estimate + reach).alias("reps_high"),
    )
