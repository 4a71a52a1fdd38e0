"""One current provider table while releases stream in, in whatever order their rows arrive.

Each batch is merged into the table of the batch before and the result is published whole (see
:mod:`tierplan.sources.outputs`). A batch that is run again after a stop starts from the same
earlier table, so no row is lost or repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierplan.config import PROVIDER_COLUMNS
from tierplan.operators.ranking import join_null_safe
from tierplan.sources.outputs import has_output, latest_run, publish, read_published
from tierplan.sources.providers import scan_providers


def merge_releases(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Provider rows with the newest ``release`` of their provider, out of both tables.

    Only providers in ``rows`` can change, so the releases of the others are never looked up, and a
    small batch is broadcast to the current table instead of shuffling that.
    """
    ids = rows.select(F.col("hcp_id").alias("_tp_id")).distinct()
    touched = current.join(ids, F.col("hcp_id").eqNullSafe(F.col("_tp_id")), "left_semi").unionByName(rows)
    newest = touched.groupBy("hcp_id").agg(F.max("release").alias("_tp_newest"))
    merged = join_null_safe(current.unionByName(rows), newest, ["hcp_id"], how="left")
    return merged.where("_tp_newest IS NULL OR release = _tp_newest").drop("_tp_newest")


def start_current_stream(
    spark: SparkSession,
    sources: list[str],
    out: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge the Parquet releases at ``sources`` (folders or globs), the oldest first, into one table.

    All rows of a provider's newest release stay, copies included; its older rows go, even if they
    arrive later.
    """
    streams = []
    for release, source in enumerate(sources):
        reader = spark.readStream.schema(spark.read.parquet(source).schema)
        rows = scan_providers(reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
        streams.append(rows.select(*PROVIDER_COLUMNS, F.lit(release).alias("release")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table, turn = f"{out}/current", f"{batch_id:012d}"
        known = has_output(spark, table, before=turn)
        current = latest_run(spark, table, before=turn).read(spark) if known else batch.limit(0)
        publish(merge_releases(current, batch), table, run_id=f"{turn}-{uuid.uuid4().hex[:12]}")

    writer = (
        reduce(DataFrame.unionByName, streams)
        .writeStream.option("checkpointLocation", f"{out}/_checkpoints/current")
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_providers(spark: SparkSession, out: str) -> DataFrame:
    """The provider table as of the newest batch."""
    return read_published(spark, f"{out}/current").select(*PROVIDER_COLUMNS)
