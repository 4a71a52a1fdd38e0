"""Approximate statistics: tile edges, percentiles and distinct prescribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierplan.operators import approx
from tierplan.sources.tables import ProjectTables


def trx_tercile_edges_approx(spark: SparkSession, folder: str, eps: float = 0.001) -> DataFrame:
    """Approximate TRx values where the three equal-count tiers split, with no global sort."""
    return approx.tile_edges(ProjectTables(spark, folder).providers(), 3, "trx_count", eps)


def trx_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile TRx per specialty."""
    return approx.percentiles_per_group(ProjectTables(spark, folder).providers(), "specialty", "trx_count")


def distinct_prescribers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct provider numbers per raw state code."""
    return approx.distinct_per_group(ProjectTables(spark, folder).extract())
