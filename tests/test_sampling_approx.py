"""Fixed-size sampling, approximate statistics and data-quality views."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA
from tierplan.operators import approx, quality
from tierplan.operators import sampling


@pytest.fixture()
def providers(spark):
    rows = [(f"HCP{i % 700:010d}", f"Dr. {i}", ["East", "West", None][i % 3], ["Cardiology", None][i % 2], (i * 37) % 211, i % 9) for i in range(1500)]
    rows += rows[:40]  # exact copies
    return spark.createDataFrame(rows, PROVIDER_SCHEMA)


@pytest.mark.parametrize("n", [0, 1, 500, 5000])
def test_sample_size_and_repeatability(providers, n):
    a = sampling.sample_fixed_n(providers, n, 42)
    rows = [tuple(r) for r in a.collect()]
    assert len(rows) == min(n, providers.count())
    again = [tuple(r) for r in sampling.sample_fixed_n(providers.repartition(7), n, 42).collect()]
    assert Counter(rows) == Counter(again)
    source = Counter(tuple(r) for r in providers.collect())
    assert all(c <= source[row] for row, c in Counter(rows).items())


def test_sample_large_n_uses_exact_cut(spark, providers, monkeypatch):
    monkeypatch.setattr(sampling, "TOP_N_LIMIT", 10)
    small = Counter(tuple(r) for r in sampling.sample_fixed_n(providers, 300, 7).collect())
    monkeypatch.setattr(sampling, "TOP_N_LIMIT", 100_000)
    assert small == Counter(tuple(r) for r in sampling.sample_fixed_n(providers, 300, 7).collect())


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(200_000).select(
        (F.col("id") % 50_000).alias("Prscrbr_NPI"), (F.col("id") % 3).cast("string").alias("Prscrbr_State_Abrvtn")
    )
    for r in approx.distinct_per_group(df).collect():
        exact = df.where(F.col("Prscrbr_State_Abrvtn") == r.state).select("Prscrbr_NPI").distinct().count()
        assert abs(r.distinct_npis - exact) <= 0.05 * exact and r.distinct_npis <= r.row_count


def test_percentiles_within_tolerance(spark, providers):
    for r in approx.percentiles_per_group(providers).collect():
        vals = sorted(
            x.trx_count for x in providers.where(F.col("specialty").eqNullSafe(F.lit(r.specialty))).collect()
        )
        g = len(vals)
        tol = max(1, int(0.01 * g))
        for p, got in ((0.5, r.p50_trx), (0.9, r.p90_trx), (0.99, r.p99_trx)):
            target = math.ceil(p * g)
            window = vals[max(0, target - 1 - tol): target + tol]
            assert got in window


def test_tercile_edges_within_tolerance(spark, providers):
    vals = sorted((r.trx_count for r in providers.collect()), reverse=True)
    n = len(vals)
    edges = {r.edge: r.trx_value for r in approx.tile_edges(providers).collect()}
    for j in (1, 2):
        p = math.ceil(j * n / 3)
        tol = max(1, int(0.001 * n))
        assert edges[j] in vals[max(0, p - 1 - tol): p + tol]
    assert edges[1] >= edges[2]


def test_repeated_ids(spark, providers):
    got = {r.hcp_id: r for r in quality.repeated_ids(providers).collect()}
    rows = [tuple(r) for r in providers.collect()]
    by_id = Counter(r[0] for r in rows)
    assert set(got) == {k for k, c in by_id.items() if c > 1}
    some = next(iter(got.values()))
    same = [r for r in rows if r[0] == some.hcp_id]
    assert some.row_count == len(same) and some.distinct_rows == len(set(same))
