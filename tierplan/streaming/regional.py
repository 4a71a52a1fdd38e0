"""Running provider counts and volume totals per region as the provider table arrives.

The totals are a streaming aggregation: each micro-batch is pre-aggregated per task and
merged into state kept in the query checkpoint, so a restart resumes from the last committed
batch and every row is counted exactly once. Each batch's complete totals are published as a
new run of the output folder (see :mod:`tierplan.sources.outputs`); a replayed batch publishes
the same totals again, and readers always see one complete set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierplan.sources.outputs import publish, read_published
from tierplan.sources.providers import scan_providers


def regional_totals(providers: DataFrame, by: str = "region") -> DataFrame:
    """Rows, TRx and NRx per region (works on batch and streaming frames)."""
    return providers.groupBy(by).agg(
        F.count(F.lit(1)).alias("hcp_count"),
        F.sum("trx_count").alias("total_trx"),
        F.sum("nrx_count").alias("total_nrx"),
    )


def start_regional_stream(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-region totals of the Parquet provider rows at ``source`` (folder or glob)."""
    schema = spark.read.parquet(source).schema
    rows = scan_providers(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch id first, so the newest run is the latest batch; a random suffix keeps a
        # replayed batch from colliding with its interrupted attempt.
        publish(batch, f"{out}/totals", run_id=f"{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    writer = (
        regional_totals(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoints/totals")
        .foreachBatch(publish_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete regional totals published by the stream."""
    return read_published(spark, f"{out}/totals")
