"""Queries without a SQL statement, checked on the sf0.01 tables against brute force."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from tierplan.plans import approx, cleaning
from tierplan.plans.sql import statement


def test_distinct_prescribers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = dict(
        duckdb.sql(
            f"SELECT Prscrbr_State_Abrvtn, count(DISTINCT Prscrbr_NPI) "
            f"FROM read_parquet('{folder}/prescriber_extract.parquet') GROUP BY 1"
        ).fetchall()
    )
    rows = approx.distinct_prescribers_approx(spark, folder).collect()
    assert {r.state for r in rows} == set(exact)
    for r in rows:
        assert abs(r.distinct_npis - exact[r.state]) <= 0.05 * exact[r.state]
        assert exact[r.state] <= r.row_count and r.distinct_npis <= r.row_count


def test_percentiles_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = {}
    for spec, trx in duckdb.sql(
        f"SELECT specialty, trx_count FROM read_parquet('{folder}/hcp_prescriptions.parquet')"
    ).fetchall():
        values.setdefault(spec, []).append(trx)
    for r in approx.trx_percentiles_approx(spark, folder).collect():
        vals = sorted(values[r.specialty])
        g = len(vals)
        assert r.hcp_count == g
        tol = max(1, int(0.01 * g))
        for p, got in ((0.5, r.p50_trx), (0.9, r.p90_trx), (0.99, r.p99_trx)):
            target = math.ceil(p * g)
            assert got in vals[max(0, target - 1 - tol): target + tol]


def test_tercile_edges_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    vals = sorted(
        (t for (t,) in duckdb.sql(f"SELECT trx_count FROM read_parquet('{folder}/hcp_prescriptions.parquet')").fetchall()),
        reverse=True,
    )
    n = len(vals)
    edges = {r.edge: r.trx_value for r in approx.trx_tercile_edges_approx(spark, folder).collect()}
    assert set(edges) == {1, 2} and edges[1] >= edges[2]
    for j in (1, 2):
        p = math.ceil(j * n / 3)
        tol = max(1, int(0.001 * n))
        assert edges[j] in vals[max(0, p - 1 - tol): p + tol]


def test_sampled_cleaning_draws_from_the_cleaned_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in ("prescriber_extract", "state_regions", "specialty_map"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cleaned = Counter(con.sql(statement("clean_providers")).fetchall())
    first = Counter(tuple(r) for r in cleaning.clean_providers_sampled(spark, folder).collect())
    second = Counter(tuple(r) for r in cleaning.clean_providers_sampled(spark, folder).collect())
    assert sum(first.values()) == min(500, sum(cleaned.values()))
    assert first == second
    assert all(c <= cleaned[row] for row, c in first.items())
