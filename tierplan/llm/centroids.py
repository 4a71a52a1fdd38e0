"""Clustering whole-number vectors around centroids, with exact distances.

The nearest centroid is found in the Walsh-Hadamard domain. The transform adds and subtracts whole
numbers only and multiplies every squared distance by the length of the vectors, so nothing is
rounded. Its coefficients are read from coarse to fine. The differences read so far are a lower
bound of the distance, and a centroid whose bound is above the full distance of another is given
up. Those that remain are read to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierplan.llm.common import stage

#: Coefficients read by the end of each step of the search.
STEPS = (4, 12, 28, 64)
#: Largest component whose transformed, squared and summed differences fit 64 bits.
LARGEST = 1 << 22


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, a power of two long, with the coarsest patterns first."""
    n = rows.shape[1]
    out, half = rows.astype(np.int64), 1
    while half < n:
        pairs = out.reshape(len(rows), n // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    # A pattern is finer the more often it changes its sign from one component to the next.
    at = np.arange(n)
    parity = np.array([[bin(i & j).count("1") & 1 for j in at] for i in at])
    return out[:, np.argsort((parity[:, 1:] != parity[:, :-1]).sum(axis=1), kind="stable")]


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; ties go to the smaller number."""
    x, c = walsh_hadamard(rows), walsh_hadamard(centroids)
    steps = sorted({min(s, x.shape[1]) for s in STEPS} | {x.shape[1]})
    squares = lambda i, j, a, b: np.square(x[i, a:b] - c[j, a:b]).sum(axis=1)
    known = np.square(x[:, None, : steps[0]] - c[None, :, : steps[0]]).sum(axis=2)
    # The centroid that leads after the coarsest coefficients is read to the end first.
    every, lead = np.arange(len(x)), known.argmin(axis=1)
    best = known[every, lead] + squares(every, lead, steps[0], x.shape[1])
    i, j = np.nonzero(known <= best[:, None])
    total = known[i, j]
    for a, b in zip(steps, steps[1:]):
        total = total + squares(i, j, a, b)
        left = total <= best[i]
        i, j, total = i[left], j[left], total[left]
    order = np.lexsort((j, total, i))
    first = order[np.unique(i[order], return_index=True)[1]]
    return j[first], total[first] // x.shape[1]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
    if len(rows) and max(rows.max(), -rows.min()) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} do not allow exact distances")
    return rows


def _new_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each centroid's vectors; a centroid without any stays."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            if len(rows):
                cluster, _ = nearest_centroids(rows, centroids)
                np.add.at(total, cluster, rows)
                count += np.bincount(cluster, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": count[used], "total": total[used].tolist()}, _SUMS)

    rows = (
        vectors.select("vector")
        .mapInArrow(sums, "cluster long, n long, total array<long>")
        .select("cluster", "n", F.posexplode("total").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("n").alias("n"), F.sum("part").alias("part"))
        .collect()  # one row per component of each centroid
    )
    moved = centroids.copy()
    for r in rows:
        moved[r.cluster, r.place] = r.part // r.n
    return moved


_SUMS = pa.schema([("cluster", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 16, rounds: int = 3) -> DataFrame:
    """Group vectors around ``k`` centroids that move ``rounds`` times to the mean of their vectors.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of whole numbers up to :data:`LARGEST` that are
    all equally long, a power of two. The vectors with the smallest values of ``first`` are the
    first centroids, in that order; with fewer vectors there are fewer centroids.

    Returns per vector its ``cluster``, the squared ``distance`` to the centroid, the sum of
    distances in the cluster (``cluster_inertia``) and over all (``inertia``), and
    ``centroid_sha256``, a hash of the centroid's components as text, joined by commas. An empty
    table gives an empty result.

    Each round reads the vectors once and brings the sums of ``k`` centroids to the driver.
    """
    vectors = stage(vectors.select("vec_id", "vector"), "cluster_vectors")
    starts = vectors.orderBy(first, "vec_id", "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    if not starts:
        assigned = vectors.sparkSession.createDataFrame([], schema)
        centroids = np.zeros((0, 0), np.int64)
    else:
        centroids = np.array([r.vector for r in starts], np.int64)
        for _ in range(rounds):
            centroids = _new_centroids(vectors, centroids)
        arrow = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cluster, distance = nearest_centroids(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
                    columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)

        assigned = stage(vectors.mapInArrow(assign, schema), "clusters")
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = vectors.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    # At most k rows.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
