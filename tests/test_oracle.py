"""Every query with a plain-SQL statement agrees with DuckDB running that statement.

Runs over the sf0.01 tables and over the small odd tables (nulls, repeated rows, repeated
keys), comparing columns and the multiset of rows.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from tierplan.plans import approx, cleaning, dashboard, field_force, jobs, releases, segmentation, streams, summaries
from tierplan.plans.sql import statements

MODULES = (cleaning, segmentation, summaries, dashboard, jobs, releases, field_force, streams, approx)
SQL = statements()


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = _query(name)(spark, path)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(path, SQL[name])
    assert diff(df.columns, rows, cols, expected) == []
