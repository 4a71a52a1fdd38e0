"""State-to-region and provider-type-to-specialty lookups.

Both lookups are fixed configuration tables (dozens of rows that do not grow with the data),
so they are broadcast: the release rows, however skewed by state, are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import DEFAULT_REGION, DEFAULT_SPECIALTY_MAP, DEFAULT_STATE_REGIONS


def default_state_regions(spark: SparkSession) -> DataFrame:
    """The built-in (state_code, region) lookup."""
    rows = [(s, region) for region, states in DEFAULT_STATE_REGIONS.items() for s in states]
    return spark.createDataFrame(rows, "state_code string, region string")


def default_specialty_map(spark: SparkSession) -> DataFrame:
    """The built-in (provider_type, specialty) lookup."""
    return spark.createDataFrame(list(DEFAULT_SPECIALTY_MAP.items()), "provider_type string, specialty string")


def map_region(
    df: DataFrame,
    state_regions: DataFrame,
    state_col: str = "Prscrbr_State_Abrvtn",
    out_col: str = "region",
    default: str = DEFAULT_REGION,
) -> DataFrame:
    """Add the region of each row's state code, by exact, case-sensitive match.

    Codes without a lookup row, null included, get ``default``.
    """
    lookup = F.broadcast(
        state_regions.select(F.col("state_code").alias("_tp_state"), F.col("region").alias("_tp_region"))
    )
    joined = df.join(lookup, F.col(state_col) == F.col("_tp_state"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_tp_region"), F.lit(default))).drop("_tp_state", "_tp_region")


def map_specialty(
    df: DataFrame,
    specialty_map: DataFrame,
    type_col: str = "Prscrbr_Type",
    out_col: str = "specialty",
) -> DataFrame:
    """Add the specialty for each row's provider type; other types, and null, give null."""
    lookup = F.broadcast(
        specialty_map.select(F.col("provider_type").alias("_tp_type"), F.col("specialty").alias("_tp_spec"))
    )
    joined = df.join(lookup, F.col(type_col) == F.col("_tp_type"), "left")
    return joined.withColumn(out_col, F.col("_tp_spec")).drop("_tp_type", "_tp_spec")


def keep_mapped_types(df: DataFrame, specialty_map: DataFrame, type_col: str = "Prscrbr_Type") -> DataFrame:
    """Keep rows whose provider type exactly equals a lookup key (case and spaces matter)."""
    lookup = F.broadcast(specialty_map.select(F.col("provider_type").alias("_tp_type")))
    return df.join(lookup, F.col(type_col) == F.col("_tp_type"), "left_semi")
