"""Versioned outputs that replace earlier output without ever deleting it.

A job writes all of its tables into a fresh run folder, ``<folder>/runs/<run_id>/<table>``,
and only then records the run in ``<folder>/commits/<run_id>``. Readers follow the newest
commit, so they see either the previous complete set of tables or the new complete set,
never a partial or mixed one. A job stopped before its commit leaves a run folder nobody
reads; rerunning it publishes a new complete run. Nothing is removed, so earlier runs stay
available until a retention policy of the owner's choosing clears them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierplan.sources.csv import CSV_WRITE_OPTIONS, read_csv
from tierplan.sources.storage import new_run_id

_COMMIT_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("tables", T.StringType())])

DEFAULT_TABLE = "data"


@dataclass
class PublishedRun:
    """One committed run: its folder and, per table, the rows written and the format."""

    run_id: str
    path: str
    tables: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return self.tables[DEFAULT_TABLE]["rows"] if DEFAULT_TABLE in self.tables else 0

    def table_path(self, name: str = DEFAULT_TABLE) -> str:
        return f"{self.path}/{name}"

    def read(self, spark: SparkSession, name: str = DEFAULT_TABLE) -> DataFrame:
        """One table of the run; CSV columns come back as text."""
        return _read_table(spark, self.table_path(name), self.tables[name])


class RunWriter:
    """Writes the tables of one run, then commits them together."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.folder}/runs/{self.run_id}"
        self.tables: dict = {}

    def write(self, df: DataFrame, name: str = DEFAULT_TABLE, fmt: str = "parquet") -> int:
        """Write one table of the run and return its row count, observed while writing."""
        obs = Observation(f"rows_{name}_{self.run_id.replace('-', '_')}")
        figures = [F.count(F.lit(1)).alias("rows")]
        if fmt == "csv":
            texts = [F.coalesce(F.col(c).rlike(r"[\r\n]"), F.lit(False)) for c, kind in df.dtypes if kind == "string"]
            figures.append(F.count_if(reduce(or_, texts, F.lit(False))).alias("broken"))
        writer = df.observe(obs, *figures).write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        writer.save(f"{self.path}/{name}")
        rows = int(obs.get.get("rows", 0))
        self.tables[name] = {"rows": rows, "format": fmt}
        if fmt == "csv":
            self.tables[name] |= {"columns": df.columns, "line_breaks": bool(obs.get.get("broken", 0))}
        return rows

    def read(self, name: str = DEFAULT_TABLE) -> DataFrame:
        """Read back a table this run has written (committed or not)."""
        return _read_table(self.spark, f"{self.path}/{name}", self.tables[name])

    def commit(self) -> PublishedRun:
        """Record the run; from now on readers of the folder see these tables."""
        record = self.spark.createDataFrame([(self.run_id, json.dumps(self.tables))], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.folder}/commits/{self.run_id}")
        return PublishedRun(self.run_id, self.path, dict(self.tables))


def publish(df: DataFrame, folder: str, fmt: str = "parquet", run_id: str | None = None) -> PublishedRun:
    """Write ``df`` as the single table of a new complete run of ``folder``."""
    run = RunWriter(df.sparkSession, folder, run_id)
    run.write(df, DEFAULT_TABLE, fmt)
    return run.commit()


def _commits(spark: SparkSession, folder: str, before: str | None) -> DataFrame:
    commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{folder}/commits/*")
    return commits if before is None else commits.where(F.col("run_id") < before)


def latest_run(spark: SparkSession, folder: str, before: str | None = None) -> PublishedRun:
    """The newest committed run of ``folder``, or the newest whose id sorts below ``before``.

    Commit records are one small row per run; only the newest is brought to the driver.
    """
    folder = folder.rstrip("/")
    row = _commits(spark, folder, before).orderBy(F.col("run_id").desc()).first()
    if row is None:
        raise FileNotFoundError(f"{folder} has no committed output")
    return PublishedRun(row.run_id, f"{folder}/runs/{row.run_id}", json.loads(row.tables))


def has_output(spark: SparkSession, folder: str, before: str | None = None) -> bool:
    """Whether a run of ``folder`` has been committed, with an id below ``before`` if given."""
    try:
        return not _commits(spark, folder.rstrip("/"), before).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _read_table(spark: SparkSession, path: str, written: dict) -> DataFrame:
    if written["format"] == "csv":
        return read_csv(spark, path, written.get("columns"), written.get("line_breaks"))
    return spark.read.format(written["format"]).load(path)


def read_published(spark: SparkSession, folder: str, name: str = DEFAULT_TABLE) -> DataFrame:
    """Read one table of the newest committed run of ``folder``; CSV columns come back as text."""
    return latest_run(spark, folder).read(spark, name)
