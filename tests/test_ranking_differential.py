"""The distributed ranking and tiling equal Spark's single-task windows and pandas.

Random tables with many ties, repeated rows and nulls in the tie-breakers, split into
several partition counts.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA, TIE_BREAKERS
from tierplan.functions.rounding import ratio_half_even
from tierplan.operators import ranking


def tie_keys():
    return [F.col(c).asc_nulls_first() for c in TIE_BREAKERS]


def random_providers(spark, n, distinct, seed, partitions):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.1:
            rows.append(rows[rng.randrange(len(rows))])
            continue
        rows.append(
            (
                f"HCP{rng.randrange(n * 2):010d}",
                "Dr. X",
                rng.choice(["East", "West", None, "South"]),
                rng.choice(["Cardiology", "Neurology", None]),
                rng.randrange(distinct),
                rng.randrange(5),
            )
        )
    return spark.createDataFrame(rows, PROVIDER_SCHEMA).repartition(partitions)


def multiset(df, cols):
    return sorted(
        (tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t)
    )


CASES = [(0, 1, 1), (1, 1, 2), (2, 3, 2), (5, 2, 3), (61, 4, 1), (200, 3, 4), (500, 40, 3), (1001, 7, 5)]


@pytest.mark.parametrize("n,distinct,partitions", [(c[0], c[1], c[2]) for c in CASES])
@pytest.mark.parametrize("k", [3, 10])
def test_ntile_qcut_and_rank_match_windows(spark, n, distinct, partitions, k):
    df = random_providers(spark, n, distinct, seed=n * 31 + k, partitions=partitions)
    desc = Window.orderBy(F.col("trx_count").desc(), *tie_keys())
    asc = Window.orderBy(F.col("trx_count").asc(), *tie_keys())
    ref = (
        df.withColumn("nt", F.ntile(k).over(desc).cast("bigint"))
        .withColumn("_r", F.row_number().over(asc))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
        .withColumn(
            "qc",
            F.when(F.col("_n") == 1, F.lit(1)).otherwise(
                F.lit(k + 1) - F.least(F.lit(k), F.expr(f"((_r - 1) * {k}) div (_n - 1)") + 1)
            ).cast("bigint"),
        )
        .withColumn("tr", F.rank().over(Window.orderBy(F.col("trx_count").desc())).cast("bigint"))
        .withColumn("pos", F.row_number().over(asc).cast("bigint"))
    )
    off = ranking.value_offsets(df, ["trx_count"])
    got = ranking.assign_tiles(df, k, "ntile", offsets=off, tile_col="nt")
    got = ranking.assign_tiles(got, k, "qcut", offsets=off, tile_col="qc")
    got = ranking.competition_rank(got, "trx_count", "tr", offsets=off)
    got = ranking.ordinal_position(got, "pos")
    cols = list(df.columns) + ["nt", "qc", "tr", "pos"]
    assert multiset(got, cols) == multiset(ref, cols)


@pytest.mark.parametrize("n,distinct", [(300, 5), (90, 50)])
def test_grouped_tiles_match_partitioned_window(spark, n, distinct):
    df = random_providers(spark, n, distinct, seed=n, partitions=3)
    w = Window.partitionBy("specialty").orderBy(F.col("trx_count").desc(), *tie_keys())
    ref = df.withColumn("t", F.ntile(3).over(w).cast("bigint"))
    got = ranking.assign_tiles(df, 3, "ntile", partition_by=["specialty"], tile_col="t")
    assert multiset(got, df.columns + ["t"]) == multiset(ref, df.columns + ["t"])


@pytest.mark.parametrize("n", [2, 3, 4, 5, 8, 100, 1001])
def test_qcut_matches_pandas(spark, n):
    rng = np.random.default_rng(n)
    trx = rng.integers(0, max(2, n // 4), n)
    pdf = pd.DataFrame({"hcp_id": [f"HCP{i:010d}" for i in range(n)], "trx_count": trx})
    pdf = pdf.sort_values(["trx_count", "hcp_id"], kind="stable").reset_index(drop=True)
    expected = pd.qcut(pdf["trx_count"].rank(method="first"), q=3, labels=[3, 2, 1]).astype(int)
    pdf["expected"] = expected
    df = spark.createDataFrame(
        [(r.hcp_id, "Dr. X", "East", "Cardiology", int(r.trx_count), 1) for r in pdf.itertuples()], PROVIDER_SCHEMA
    )
    got = {r.hcp_id: r.volume_tile for r in ranking.assign_tiles(df, 3, "qcut").collect()}
    assert all(got[h] == e for h, e in zip(pdf["hcp_id"], pdf["expected"]))


def test_half_even_ratio_matches_pandas_round(spark):
    rng = np.random.default_rng(7)
    nrx = rng.integers(0, 3000, 4000)
    trx = rng.integers(1, 3000, 4000)
    expected = (pd.Series(nrx) / pd.Series(trx)).round(3).tolist()
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(nrx, trx)], "nrx_count bigint, trx_count bigint")
    got = [r[0] for r in df.select(ratio_half_even()).collect()]
    assert got == expected


def test_tile_laws(spark):
    df = random_providers(spark, 777, 9, seed=3, partitions=4)
    rows = ranking.assign_tiles(df, 3, "ntile").collect()
    sizes = [sum(1 for r in rows if r.volume_tile == t) for t in (1, 2, 3)]
    assert max(sizes) - min(sizes) <= 1 and sizes[0] >= sizes[-1]
    lo = {t: min(r.trx_count for r in rows if r.volume_tile == t) for t in (1, 2, 3)}
    hi = {t: max(r.trx_count for r in rows if r.volume_tile == t) for t in (1, 2, 3)}
    assert hi[2] <= lo[1] and hi[3] <= lo[2]


@pytest.mark.parametrize("n,distinct", [(400, 3), (333, 120)])
def test_large_data_paths_match_windows(spark, monkeypatch, n, distinct):
    """Force the paths used at scale: range-partitioned offsets and range-sorted tie groups."""
    monkeypatch.setattr(ranking, "TIE_GROUP_LIMIT", 0)
    base = [tuple(r) for r in random_providers(spark, n, distinct, seed=n + distinct, partitions=1).collect()]
    # One value held by more than a third of all rows, as a hot key would be.
    hot = [(h, name, region, spec, 1, nrx) for h, name, region, spec, _, nrx in base[: n // 2]]
    df = spark.createDataFrame(base + hot, PROVIDER_SCHEMA).repartition(3)
    desc = Window.orderBy(F.col("trx_count").desc(), *tie_keys())
    ref = df.withColumn("nt", F.ntile(3).over(desc).cast("bigint")).withColumn(
        "tr", F.rank().over(Window.orderBy(F.col("trx_count").desc())).cast("bigint")
    )
    ref = ref.withColumn("g", F.ntile(3).over(Window.partitionBy("region").orderBy(F.col("trx_count").desc(), *tie_keys())).cast("bigint"))
    off = ranking.value_offsets(df, ["trx_count"], distinct_limit=1)
    got = ranking.assign_tiles(df, 3, "ntile", offsets=off, tile_col="nt", distinct_limit=1)
    got = ranking.competition_rank(got, "trx_count", "tr", offsets=off, distinct_limit=1)
    got = ranking.assign_tiles(got, 3, "ntile", partition_by=["region"], tile_col="g", distinct_limit=1)
    cols = list(df.columns) + ["nt", "tr", "g"]
    assert multiset(got, cols) == multiset(ref, cols)
    asc = Window.orderBy(F.col("trx_count").asc(), *tie_keys())
    ref_pos = df.withColumn("pos", F.row_number().over(asc).cast("bigint"))
    got_pos = ranking.ordinal_position(df, "pos", offsets=off)
    assert multiset(got_pos, df.columns + ["pos"]) == multiset(ref_pos, df.columns + ["pos"])


def test_hot_tie_group_goes_through_range_sort(spark, monkeypatch):
    """With a small limit the straddling tie group is numbered by the range-partitioned sort."""
    calls = []
    real = ranking.exact_positions

    def spy(*args, **kwargs):
        calls.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(ranking, "TIE_GROUP_LIMIT", 5)
    monkeypatch.setattr(ranking, "exact_positions", spy)
    df = random_providers(spark, 300, 2, seed=11, partitions=3)
    desc = Window.orderBy(F.col("trx_count").desc(), *tie_keys())
    ref = df.withColumn("nt", F.ntile(3).over(desc).cast("bigint"))
    got = ranking.assign_tiles(df, 3, "ntile", tile_col="nt")
    assert multiset(got, df.columns + ["nt"]) == multiset(ref, df.columns + ["nt"])
    assert calls
