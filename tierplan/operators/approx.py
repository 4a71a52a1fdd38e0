"""Approximate statistics for threshold setting and data profiling.

All are mergeable sketches (HLL and quantile summaries) computed with partial aggregation,
so a hot key costs one sketch per task and nothing is sorted globally.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(
    df: DataFrame, key: str = "Prscrbr_State_Abrvtn", value: str = "Prscrbr_NPI", lg_k: int = 14
) -> DataFrame:
    """Exact rows and approximate distinct ``value`` per group.

    The estimate is an HLL sketch with 2^lg_k buckets (relative standard error about
    1.04 / sqrt(2^lg_k), 0.8% at the default). Sketches are merged across tasks, so a hot
    group costs one sketch per task. The estimate is capped at the group's row count, which
    the exact distinct count can never exceed.
    """
    out = df.groupBy(F.col(key).alias("state")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias("_tp_est"),
    )
    return out.select("state", "row_count", F.least(F.col("_tp_est"), F.col("row_count")).alias("distinct_npis"))


def percentiles_per_group(
    df: DataFrame,
    by: str = "specialty",
    measure: str = "trx_count",
    probabilities=(0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact row count and approximate percentiles of ``measure`` per group.

    With ``accuracy`` a, each value lies within about n / a positions of the exact one.
    """
    names = [f"p{round(p * 100)}_trx" for p in probabilities]
    out = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("hcp_count"),
        F.percentile_approx(F.col(measure), list(probabilities), accuracy).alias("_tp_q"),
    )
    return out.select(
        by, "hcp_count", *[F.col("_tp_q")[i].cast("bigint").alias(name) for i, name in enumerate(names)]
    )


def tile_edges(df: DataFrame, k: int = 3, measure: str = "trx_count", eps: float = 0.001) -> DataFrame:
    """Approximate values where equal-count tiles split, walking down from the highest value.

    Edge j is the value at descending position ceil(j * n / k); it is the (j / k) quantile of
    the negated measure, so n is never needed up front. ``eps`` bounds the position error as a
    fraction of n.
    """
    accuracy = max(10_000, int(math.ceil(10.0 / eps)))
    probs = [j / k for j in range(1, k)]
    q = df.agg(F.percentile_approx(-F.col(measure), probs, accuracy).alias("_tp_q"))
    rows = [
        F.struct(F.lit(j).cast("bigint").alias("edge"), (-F.col("_tp_q")[j - 1]).cast("bigint").alias("trx_value"))
        for j in range(1, k)
    ]
    return q.select(F.inline(F.array(*rows))).where(F.col("trx_value").isNotNull())
