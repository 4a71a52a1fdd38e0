"""Repeatable fixed-size sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.config import SAMPLE_SEED, SAMPLE_SIZE
from tierplan.operators.ranking import OrderKey, exact_positions

# Up to this many rows the sample is a top-n by hash; beyond it, an exact distributed cut.
TOP_N_LIMIT = 100_000


def sample_fixed_n(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) rows, drawn without replacement, the same for the same seed.

    Each row gets a 64-bit hash of the seed and all its values; the rows with the smallest
    (hash, values) are kept. The draw depends only on the data and the seed, never on how the
    table is split into files or partitions. Copies of a row hash alike and are taken or left
    together, up to the cut, so no value is drawn more often than it occurs.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    cols = df.columns
    keyed = df.withColumn("_tp_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    order = [OrderKey("_tp_h")] + [OrderKey(c) for c in cols]
    if n <= TOP_N_LIMIT:
        return keyed.orderBy(*[k.expr() for k in order]).limit(n).drop("_tp_h")
    placed = exact_positions(keyed, order, "_tp_pos")
    return placed.where(F.col("_tp_pos") <= F.lit(n)).drop("_tp_h", "_tp_pos")
