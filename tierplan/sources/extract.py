"""Reading the raw prescriber release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import EXTRACT_SCHEMA
from tierplan.sources.csv import read_csv


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")
        self.missing = missing


def scan_raw_extract(raw: DataFrame) -> DataFrame:
    """Keep the seven release columns the cleaning job uses, chosen by name and typed.

    Text is left exactly as released (no trimming, case change or Unicode normalisation);
    the provider number becomes bigint and the two counts double. Other columns are dropped
    here, so Spark reads only these seven from a columnar source.
    """
    missing = [f.name for f in EXTRACT_SCHEMA.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnsError("the prescriber release", missing)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


def read_raw_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV release as text, bind the seven columns by name and type them.

    Types are applied after the read because an explicit CSV schema binds by position. An empty
    field is a missing number whether it is quoted or not.
    """
    raw = read_csv(spark, path)
    numbers = [f.name for f in EXTRACT_SCHEMA.fields if f.dataType.typeName() != "string" and f.name in raw.columns]
    return scan_raw_extract(raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in numbers}))
