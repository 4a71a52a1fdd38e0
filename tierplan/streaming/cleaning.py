"""Cleaning the release incrementally.

Each release row is cleaned on its own (broadcast lookups, no state), so the batch split
never changes the result: once every row has arrived, the output is the batch job's provider
table. Two queries read the same source: one appends cleaned rows, the other quarantines the
rows cleaning drops. Both write through Spark's file sink, whose commit log together with the
query checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierplan.operators.cleaning import clean_release, rejected_rows
from tierplan.sources.extract import scan_raw_extract


@dataclass
class CleaningStreams:
    providers: StreamingQuery
    rejected: StreamingQuery

    def await_termination(self) -> None:
        self.providers.awaitTermination()
        self.rejected.awaitTermination()


def start_cleaning_stream(
    spark: SparkSession,
    source: str,
    state_regions: DataFrame,
    specialty_map: DataFrame,
    out: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> CleaningStreams:
    """Start cleaning the Parquet release at ``source`` (a folder or glob) into ``out``.

    ``out/providers`` receives cleaned rows and ``out/rejected`` the dropped ones, each
    with its own checkpoint under ``out/_checkpoints``. With ``available_now`` the queries
    process everything present and stop; otherwise they keep running.
    """
    schema = spark.read.parquet(source).schema
    raw = scan_raw_extract(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    )

    def start(df: DataFrame, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{out}/_checkpoints/{name}"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(f"{out}/{name}")

    return CleaningStreams(
        providers=start(clean_release(raw, state_regions, specialty_map), "providers"),
        rejected=start(rejected_rows(raw, specialty_map), "rejected"),
    )
