"""The streaming jobs run over a folder of tables until every present row is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierplan.sources.storage import output_folder
from tierplan.sources.tables import ProjectTables
from tierplan.streaming.cleaning import start_cleaning_stream
from tierplan.streaming.current import current_providers, start_current_stream
from tierplan.streaming.progress import stream_folder
from tierplan.streaming.regional import latest_totals, start_regional_stream


def clean_providers_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the release as a stream; returns the provider table the stream appended."""
    t = ProjectTables(spark, folder)
    source = t.stream_path("prescriber_extract")
    out = stream_folder(spark, output_folder(spark, folder, "clean_providers_stream", out), source)
    streams = start_cleaning_stream(spark, source, t.state_regions(), t.specialty_map(), out)
    streams.await_termination()
    return spark.read.parquet(f"{out}/providers")


def regional_volume_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-region totals over the provider table read as a stream."""
    t = ProjectTables(spark, folder)
    source = t.stream_path("hcp_prescriptions")
    out = stream_folder(spark, output_folder(spark, folder, "regional_volume_stream", out), source)
    start_regional_stream(spark, source, out).awaitTermination()
    return latest_totals(spark, out)


def current_providers_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One current provider table from two releases read as streams, newer rows replacing older."""
    t = ProjectTables(spark, folder)
    sources = [t.stream_path("hcp_prescriptions"), t.stream_path("hcp_prescriptions_next")]
    out = stream_folder(spark, output_folder(spark, folder, "current_providers_stream", out), *sources)
    start_current_stream(spark, sources, out).awaitTermination()
    return current_providers(spark, out)
