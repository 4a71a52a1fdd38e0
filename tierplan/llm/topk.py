"""Exact top-k search by inner product with an impact-ordered index.

The vectors are dealt into blocks, each an index of its own. Per dimension, a block's components
are cut into segments by quantised value. A query takes the segments of all dimensions by
descending impact, adding up scores as it goes, until the bounds prove that no other vector can
reach the best k. What may still belong to them is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


class ImpactIndex:
    """Index of some integer vectors: postings by dimension and quantised component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        n, width = self.vectors.shape
        self.low, high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        step = np.maximum((high - self.low + LEVELS) // LEVELS, 1)
        level = (self.vectors - self.low) // step
        # Postings in the order of dimension, level and vector; a segment is one level.
        segment = (level + LEVELS * np.arange(width)).T.ravel()
        flat = np.argsort(segment, kind="stable")
        self.posting = flat % n
        self.value = self.vectors.T.ravel()[flat]
        self.start = np.searchsorted(segment[flat], np.arange(LEVELS * width + 1))
        filled = self.start[:-1] < self.start[1:]
        self.segments = np.flatnonzero(filled)
        self.dimension = self.segments // LEVELS
        self.least = self.value[self.start[:-1][filled]].copy()
        self.most = self.least.copy()
        np.minimum.reduceat(self.value, self.start[:-1][filled], out=self.least)
        np.maximum.reduceat(self.value, self.start[:-1][filled], out=self.most)
        self.high = high

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``; ties go to the smaller id."""
        # Impacts are what a component adds to the least that its dimension can give.
        base = np.minimum(query * self.low, query * self.high)
        weight = query[self.dimension]
        impact = np.maximum(weight * self.least, weight * self.most) - base[self.dimension]
        order = np.argsort(-impact, kind="stable")
        total = np.zeros(len(self.ids))
        total[self.ids == own] = -np.inf
        limit, done = impact.max(initial=0) / 4, 0
        while True:
            upto = int(np.searchsorted(-impact[order], -limit, "right")) if limit >= 1 else len(order)
            chosen = self.segments[order[done:upto]]
            sizes = self.start[chosen + 1] - self.start[chosen]
            at = np.repeat(self.start[chosen] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
            if len(at):
                dimension = np.repeat(chosen // LEVELS, sizes)
                gain = query[dimension] * self.value[at] - base[dimension]
                total += np.bincount(self.posting[at], gain, len(total))
            done = upto
            # What is left can add at most the best unread impact of each dimension.
            unread = np.zeros(len(query))
            rest = order[done:]
            np.maximum.at(unread, self.dimension[rest], impact[rest])
            bound = unread.sum()
            if len(total) > k:
                proven = total >= np.partition(total, -k)[-k] - bound
            else:
                proven = np.ones(len(total), bool)
            possible = np.flatnonzero(proven & (total > -np.inf))
            if done == len(order) or len(possible) <= 4 * k:
                break
            limit /= 2
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block: int = 8192, query_block: int = 2048
) -> DataFrame:
    """The ``k`` candidates of greatest inner product for each query.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id. A query is not its
    own candidate, and only vectors of its length are. Blocks of queries meet blocks of
    candidates, so memory in a task is bounded, whatever the sizes.
    """
    blocks = int(candidates.count() // block) + 1
    query_blocks = int(queries.count() // query_block) + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ("vec_id", "vector", F.size("vector").alias("width"))
    held = candidates.select(*columns, F.lit(False).alias("asks"), deal(blocks).alias("b")).withColumn("q", every(query_blocks))
    asking = queries.select(*columns, F.lit(True).alias("asks"), deal(query_blocks).alias("q")).withColumn("b", every(blocks))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        asks = frame["asks"].to_numpy()
        rows = frame[~asks]
        if len(rows) and asks.any():
            index = ImpactIndex(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64))
            for own, vector in zip(frame["vec_id"][asks], frame["vector"][asks]):
                ids, scores = index.top(np.asarray(vector, np.int64), own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    partial = (
        held.unionByName(asking)
        .where("width > 0")
        .groupBy("b", "q", "width")
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantised(vectors: DataFrame, scale: int = 1024, *others: Column) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component of ``embedding``, and ``others``.

    Vectors that are null, empty or hold null or non-finite components are left out, and so are
    rows without vec_id.
    """
    return vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *others,
    )
