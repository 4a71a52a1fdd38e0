"""Where a stream keeps its progress, so that it goes on or begins anew as its input demands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.sources.outputs import has_output, publish, read_published
from tierplan.sources.storage import new_run_id


def stream_folder(spark: SparkSession, out: str, *sources: str) -> str:
    """The folder under ``out`` for the progress and output of a stream over files at ``sources``.

    A stream remembers its files by name and skips one that a new release has replaced. So the
    files are listed with their times and lengths, which reads none of them. While all files
    known from last time are there unchanged, the stream goes on in the folder it had, and takes in
    further files. Otherwise it gets a new folder and reads everything again.
    """
    columns = ("path", "modificationTime", "length")
    listed = reduce(
        DataFrame.unionAll, [spark.read.format("binaryFile").load(source).select(*columns) for source in sources]
    ).distinct()
    place = None
    if has_output(spark, f"{out}/files"):
        known = read_published(spark, f"{out}/files")
        if known.join(listed, list(columns), "left_anti").isEmpty():
            place = (known.first() or {"place": None})["place"]
    place = place or new_run_id()
    publish(listed.withColumn("place", F.lit(place)), f"{out}/files")
    return f"{out}/{place}"
