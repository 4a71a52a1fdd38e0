"""Reading and validating the provider table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import MEASURES, PROVIDER_COLUMNS, PROVIDER_SCHEMA
from tierplan.sources.csv import read_csv
from tierplan.sources.extract import MissingColumnsError


class InputValidationError(ValueError):
    """The provider table cannot be tiered: a required column is missing or a measure is null."""


def scan_providers(table: DataFrame) -> DataFrame:
    """Bind the six provider columns by name with fixed types; extra columns follow unchanged."""
    missing = [c for c in PROVIDER_COLUMNS if c not in table.columns]
    if missing:
        raise MissingColumnsError("the provider table", missing)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in PROVIDER_SCHEMA.fields]
    extra = [F.col(c) for c in table.columns if c not in PROVIDER_COLUMNS]
    return table.select(*typed, *extra)


def read_providers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed provider CSV as text and bind its columns by name."""
    return scan_providers(read_csv(spark, path))


def validation_report(
    table: DataFrame,
    required: tuple[str, ...] = PROVIDER_COLUMNS,
    non_null: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """One row per required column: present, null_count (null when absent) and blocking.

    A column blocks the job when it is absent, or is a measure that holds nulls. All null
    counts come from one aggregation pass.
    """
    present = [c for c in required if c in table.columns]
    counts = table.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(required) if c in present],
        F.count(F.lit(1)).alias("_rows"),
    )
    entries = []
    for i, c in enumerate(required):
        is_present = c in present
        nulls = F.col(f"n{i}") if is_present else F.lit(None).cast("bigint")
        blocking = F.lit(not is_present)
        if is_present and c in non_null:
            blocking = F.col(f"n{i}") > 0
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(is_present).alias("present"),
                nulls.alias("null_count"),
                blocking.alias("blocking"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))


def require_columns(table: DataFrame, required: tuple[str, ...] = PROVIDER_COLUMNS) -> None:
    """Raise :class:`InputValidationError` when required columns are missing (schema only)."""
    missing = [c for c in required if c not in table.columns]
    if missing:
        raise InputValidationError(f"the provider table cannot be tiered: missing {', '.join(missing)}")


def require_no_nulls(null_counts: dict) -> None:
    """Raise :class:`InputValidationError` when any measure has nulls."""
    bad = {c: n for c, n in null_counts.items() if n}
    if bad:
        detail = ", ".join(f"{c} ({n} nulls)" for c, n in bad.items())
        raise InputValidationError(f"the provider table cannot be tiered: {detail}")


def require_measures(table: DataFrame) -> None:
    """Raise :class:`InputValidationError` when a column is missing or a measure holds a null.

    The search for nulls reads the two measures only, lets Parquet skip row groups without
    nulls, and ends at the first one found. Counting them is left to the error message.
    """
    require_columns(table)
    null = F.col("trx_count").isNull() | F.col("nrx_count").isNull()
    if not table.select(*MEASURES).where(null).isEmpty():
        require_no_nulls(table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES]).first().asDict())


def require_valid(table: DataFrame, **kwargs) -> None:
    """Raise :class:`InputValidationError` when any required column blocks the job."""
    rows = validation_report(table, **kwargs).collect()
    blocking = [r for r in rows if r.blocking]
    if blocking:
        detail = ", ".join(
            f"{r.column_name} ({'missing' if not r.present else f'{r.null_count} nulls'})" for r in blocking
        )
        raise InputValidationError(f"the provider table cannot be tiered: {detail}")
