"""Data-quality views of the provider table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_COLUMNS


def repeated_ids(providers: DataFrame, key: str = "hcp_id", columns=PROVIDER_COLUMNS) -> DataFrame:
    """Ids on two or more rows, with rows, distinct full rows and the TRx range among them.

    Identical rows are first collapsed with their count (map-side combine), so a heavily
    copied row costs one partial row per task; the second aggregation is per id.
    """
    copies = providers.groupBy(*columns).agg(F.count(F.lit(1)).alias("_tp_copies"))
    per_id = copies.groupBy(key).agg(
        F.sum("_tp_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("trx_count").alias("min_trx"),
        F.max("trx_count").alias("max_trx"),
    )
    return per_id.where(F.col("row_count") > 1)


def repeated_release_npis(raw: DataFrame, columns=None) -> DataFrame:
    """Provider numbers the release sends on two or more rows, and how those rows differ.

    Per number: rows, distinct rows over the release columns used by cleaning, the claim
    range, and whether the provider type changed between rows. Identical rows are collapsed
    with their count first, so a heavily copied row costs one partial row per task.
    """
    columns = list(columns or raw.columns)
    copies = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_tp_copies"))
    per_npi = copies.groupBy("Prscrbr_NPI").agg(
        F.sum("_tp_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("Tot_Clms").alias("min_claims"),
        F.max("Tot_Clms").alias("max_claims"),
        (F.count_distinct(F.coalesce(F.col("Prscrbr_Type"), F.lit("\u0000"))) > 1).alias("type_changed"),
    )
    return per_npi.where(F.col("row_count") > 1)
