"""Vector operators against brute force. All vectors here are invented for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierplan.llm import centroids, hard_negatives, neighbour_graph, queries, topk

RNG = np.random.default_rng(11)


def whole_vectors(n: int, width: int, most: int = 40) -> np.ndarray:
    """Random whole-number vectors, a third of them near copies of one, with exact copies and a zero."""
    rows = RNG.integers(-most, most + 1, (n, width))
    rows[: n // 3] = rows[0] + RNG.integers(-1, 2, (n // 3, width))
    rows[n // 3 : n // 3 + 5] = rows[-1]
    rows[-2] = 0
    return rows


def table(spark, rows, **columns):
    names = ", ".join(f"{name} long" for name in columns)
    data = [(i, r.tolist(), *[int(c[i]) for c in columns.values()]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"vec_id long, vector array<long>{', ' * bool(columns)}{names}").repartition(3)


# --- centroids ---------------------------------------------------------------------------


@pytest.mark.parametrize("width, k", [(64, 16), (8, 30), (1, 3)])
def test_nearest_centroids_are_exact(width, k):
    rows, centres = whole_vectors(400, width, 5), RNG.integers(-5, 6, (k, width))
    centres[-1] = centres[0]
    distance = np.square(rows[:, None] - centres[None]).sum(axis=2)
    cluster, found = centroids.nearest_centroids(rows, centres)
    assert (cluster == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def clustered(rows, order, k, rounds):
    centres = rows[order[:k]].copy()
    distance = lambda: np.square(rows[:, None] - centres[None]).sum(axis=2)
    for _ in range(rounds):
        nearest = distance().argmin(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = rows[nearest == c].sum(axis=0) // (nearest == c).sum()
    return distance().argmin(axis=1), distance().min(axis=1), centres


@pytest.mark.parametrize("n, k, rounds", [(300, 5, 3), (300, 16, 1), (9, 16, 2)])
def test_clusters_match_brute_force(spark, n, k, rounds):
    rows = whole_vectors(n, 16)
    cluster, distance, centres = clustered(rows, list(range(n))[::-1], k, rounds)
    got = centroids.cluster_vectors(table(spark, rows, cluster=range(n)), -F.col("vec_id"), k, rounds).collect()
    assert len(got) == n
    for r in got:
        name = hashlib.sha256(",".join(map(str, centres[r.cluster].tolist())).encode()).hexdigest()
        inertia = distance[cluster == r.cluster].sum()
        expected = (cluster[r.vec_id], distance[r.vec_id], inertia, distance.sum(), name)
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) == expected


def test_clusters_of_nothing_and_of_too_large_components(spark):
    vectors = table(spark, whole_vectors(20, 4))
    assert centroids.cluster_vectors(vectors.limit(0), F.col("vec_id")).count() == 0
    large = vectors.withColumn("vector", F.transform("vector", lambda x: x + centroids.LARGEST * 2))
    with pytest.raises(Exception, match="exact distances"):
        centroids.cluster_vectors(large, F.col("vec_id")).count()


# --- neighbour graph ---------------------------------------------------------------------


def found_share(rows, got, asked, k) -> float:
    """Share of the true neighbours found; results must be ranked, exact and without the query."""
    by_query, hits = {}, 0
    for r in got:
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(by_query) == set(asked)
    for query, found in by_query.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(found) + 1))
        order = [(-score, i) for _, i, score in found]
        assert order == sorted(order) and query not in {i for _, i in order}
        assert np.allclose([f[2] for f in found], [rows[i] @ rows[query] for _, i, _ in found])
        scores = rows @ rows[query]
        true = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:k]
        hits += len({i for _, i, _ in found} & set(true)) / len(true)
    return hits / len(by_query)


@pytest.mark.parametrize("lengths", ["equal", "different"])
def test_graph_search_finds_the_true_neighbours(spark, lengths):
    rows = RNG.standard_normal((1500, 24))
    rows[:400] = rows[0] + 0.01 * rows[:400]  # a crowd of near copies
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if lengths == "different":
        rows *= RNG.uniform(0.5, 2, (1500, 1))
    rows[700:760] = rows[3]  # more exact copies than a query is given
    data = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id long, vector array<double>, shard int")
    graph = neighbour_graph.neighbour_graph(data, k=10, shard_rows=500)
    asked = range(0, 1500, 30)
    chosen = data.where("vec_id % 30 = 0")
    got = neighbour_graph.search_graph(graph, chosen.union(chosen.limit(3)), k=10, query_rows=20).collect()
    assert len(got) == 10 * len(asked) and found_share(rows, got, asked, 10) >= 0.9


def test_graph_of_few_vectors_and_of_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0]), (4, [0.5, 0.5])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    graph = neighbour_graph.neighbour_graph(data, k=5)
    got = neighbour_graph.search_graph(graph, data, k=5).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 1, 2, 0.5),
        (1, 2, 4, 0.5),
        (2, 1, 1, 0.5),
        (2, 2, 4, 0.5),
        (4, 1, 1, 0.5),
        (4, 2, 2, 0.5),
    ]
    nothing = neighbour_graph.neighbour_graph(data.limit(0))
    assert neighbour_graph.search_graph(nothing, data).count() == 0
    assert neighbour_graph.search_graph(graph, data.limit(0)).count() == 0


# --- hard negatives ----------------------------------------------------------------------


def negatives(rows, labels, anchors, positives, negatives):
    ids, expected = np.arange(len(rows)), set()
    for a in anchors:
        scores = rows @ rows[a]
        order = np.lexsort((ids, -scores))
        near = [p for p in order if labels[p] == labels[a] and p != a][:positives]
        for p in near:
            fits = [n for n in order if labels[n] != labels[a] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            expected |= {(a, int(p), r + 1, int(n), int(scores[p]), int(scores[n])) for r, n in enumerate(fits[:negatives])}
    return expected


@pytest.mark.parametrize("block, together", [(8192, 2048), (70, 9)])
def test_hard_negatives_match_brute_force(spark, block, together):
    rows = whole_vectors(600, 8)
    labels = np.where(RNG.random(600) < 0.4, 0, RNG.integers(0, 6, 600))
    data = table(spark, rows, label=labels, block=labels)
    anchors = data.where("vec_id % 9 = 0")
    got = hard_negatives.mine_hard_negatives(anchors.union(anchors.limit(4)), data, 3, 7, block=block, together=together)
    assert {tuple(r) for r in got.collect()} == negatives(rows, labels, range(0, 600, 9), 3, 7)
    assert got.count() == len(got.distinct().collect())


def test_hard_negatives_leave_out_unusable_rows(spark):
    rows = [(1, 0, [4, 0]), (2, 0, [5, 0]), (3, 1, [2, 0]), (4, None, [3, 0]), (5, 1, None), (None, 1, [3, 0]), (7, 1, [3]), (8, 1, [])]
    data = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = hard_negatives.mine_hard_negatives(data, data)
    assert {tuple(r) for r in got.collect()} == {(1, 2, 1, 3, 20, 8), (2, 1, 1, 3, 20, 10)}
    for a, b in ((data.limit(0), data), (data, data.limit(0))):
        assert hard_negatives.mine_hard_negatives(a, b).count() == 0


def test_shared_list_bounds_hold():
    members, rows = whole_vectors(40, 6).astype(float), whole_vectors(500, 6).astype(float)
    for shared in (hard_negatives.SharedList(members[:13], rows), hard_negatives.SharedList(members, rows)):
        assert (shared.members @ rows[shared.order].T <= shared.lengths[:, None] * shared.bound + 1e-6).all()


# --- the queries over a folder of tables ---------------------------------------------------


def test_vector_queries_leave_out_unusable_rows(spark, scratch):
    rows = [(i, RNG.standard_normal(64).tolist()) for i in range(45)]
    bad = [(60, None), (80, [None] + [1.0] * 63), (100, [float("nan")] * 64), (120, [float("inf")] + [0.0] * 63), (140, [0.0] * 64)]
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    clusters = {r.vec_id: r.cluster for r in queries.vector_clusters(spark, scratch).collect()}
    assert set(clusters) == {*range(45), 140}
    vectors = np.floor(64 * np.array([v for _, v in rows] + [[0.0] * 64])).astype(int)
    ids = [*range(45), 140]
    order = sorted(range(46), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    assert [clusters[i] for i in ids] == clustered(vectors, order, 16, 3)[0].tolist()
    got = queries.linked_neighbours(spark, scratch).collect()
    assert found_share(np.array([v for _, v in rows]), got, [0, 20, 40], 20) == 1
