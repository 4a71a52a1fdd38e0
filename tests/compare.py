"""Compare a Spark result with a DuckDB result of the same SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "prescriber_extract",
    "hcp_prescriptions",
    "hcp_prescriptions_next",
    "state_regions",
    "specialty_map",
    "tier_plan",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two results as multisets of rows; empty when they agree."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if a != b:
        only_a = sorted((a - b).elements(), key=_key)[:limit]
        only_b = sorted((b - a).elements(), key=_key)[:limit]
        problems.append(f"rows differ ({sum(a.values())} vs {sum(b.values())}): spark-only {only_a} sql-only {only_b}")
    return problems
