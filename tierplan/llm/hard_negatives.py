"""Hard negatives: rows of another label that are near an anchor, but not too near.

Anchors that point the same way share one list of candidates. No member of such a cluster can score
higher with a candidate than the angle between the candidate and the cluster's centre, less the widest
angle of the cluster, allows. The list is sorted by that bound once, and every member walks down it
until the bound proves that nothing further can enter its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tierplan.llm.common import stage

#: Candidates in one task, and anchors that meet them there.
BLOCK, ANCHORS = 8192, 2048
#: Anchors of a cluster on average, and rows of the list that its members take in one step.
MEMBERS, PACE = 64, 512


def clusters_of(anchors: np.ndarray) -> np.ndarray:
    """A cluster number per anchor: the nearest by angle of some anchors, and of their clusters' means."""
    unit = _unit(anchors)
    centres = unit[:: max(len(unit) // max(len(unit) // MEMBERS, 1), 1)]
    for _ in range(2):
        nearest = (unit @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(unit[nearest == c].sum(axis=0)[None])[0] for c in np.unique(nearest)])
    return (unit @ centres.T).argmax(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


class SharedList:
    """Candidates in the order of what they can score at most with any member of a cluster."""

    def __init__(self, members: np.ndarray, rows: np.ndarray):
        centre = _unit(members.sum(axis=0)[None])[0]
        angle = lambda x: np.arccos(np.clip(_unit(x) @ centre, -1, 1))
        self.lengths = np.linalg.norm(members, axis=1)
        turn = angle(members)[self.lengths > 0].max(initial=0)
        lengths = np.linalg.norm(rows, axis=1)
        bound = lengths * np.cos(np.maximum(angle(rows) - turn, 0))
        self.order = np.argsort(-bound, kind="stable")
        # Room for the rounding of angles and lengths, so that the bound holds.
        self.bound = bound[self.order] + 1e-6 * lengths.max(initial=0)
        self.members, self.rows = members, rows

    def walk(self, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces of the list: the members still walking, the rows, and their scores.

        A member walks on while a row may score at least ``needed``, which the caller raises on the way.
        """
        for start in range(0, len(self.order), PACE):
            walking = np.flatnonzero(self.lengths * self.bound[start] >= needed)
            if not len(walking):
                return
            piece = self.order[start : start + PACE]
            # Products of whole numbers are exact as doubles up to 2^53.
            yield walking, piece, self.members[walking] @ self.rows[piece].T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _per_cluster(anchors: pd.DataFrame, rows: pd.DataFrame, work: Callable) -> list:
    """Let ``work`` take each cluster of the anchors with the list that its members share."""
    found = []
    if len(anchors) and len(rows):
        vectors, candidates = _matrix(anchors["vector"]), _matrix(rows["vector"])
        cluster = clusters_of(vectors)
        for c in np.unique(cluster):
            chosen = cluster == c
            found += work(anchors[chosen], SharedList(vectors[chosen], candidates), rows)
    return found


def _meet(anchors: DataFrame, rows: DataFrame, block: int, together: int) -> PandasCogroupedOps:
    """Blocks of anchors and of candidates in all pairs, one pair to a task."""
    blocks, parts = int(rows.count() // block) + 1, int(anchors.count() // together) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys, tasks = ["width", "block", "part"], min(blocks * parts, 20_000)
    group = lambda frame: frame.withColumn("width", F.size("vector")).repartition(tasks, *keys).groupBy(*keys)
    asking = group(anchors.withColumn("part", dealt(parts)).withColumn("block", every(blocks)))
    return asking.cogroup(group(rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts))))


def nearest_of_label(anchors: DataFrame, rows: DataFrame, k: int = 5, block: int = BLOCK, together: int = ANCHORS) -> DataFrame:
    """The ``k`` rows of the same label with the highest inner product for each anchor, but itself.

    Returns anchor_id, positive_id and positive_score; ties go to the smaller vec_id.
    """

    def work(members: pd.DataFrame, shared: SharedList, rows: pd.DataFrame) -> list:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, wanted = members["vec_id"].to_numpy(), members["label"].to_numpy()
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(members)
        needed = np.full(len(members), -np.inf)
        for walking, piece, scores in shared.walk(needed):
            fits = (labels[piece] == wanted[walking, None]) & (ids[piece] != own[walking, None]) & (scores >= needed[walking, None])
            for at in np.flatnonzero(fits.any(axis=1)):
                m, hit = walking[at], fits[at]
                found, score = np.r_[best[m][0], ids[piece[hit]]], np.r_[best[m][1], scores[at, hit]]
                order = _best(found, score, k)
                best[m] = found[order], score[order]
                if len(order) == k:
                    needed[m] = score[order[-1]]
        return [(a, i, int(s)) for a, (found, score) in zip(own, best) for i, s in zip(found, score)]

    columns = ["anchor_id", "positive_id", "positive_score"]
    local = _meet(anchors, rows, block, together).applyInPandas(
        lambda a, r: pd.DataFrame(_per_cluster(a, r, work), columns=columns, dtype="int64"),
        ", ".join(f"{c} long" for c in columns),
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    block: int = BLOCK,
    together: int = ANCHORS,
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels in a band.

    Both tables have ``vec_id``, ``label`` (int) and ``vector`` (array of whole numbers); all scores are
    inner products. A negative scores between ``least`` and ``most`` percent of the positive, both
    included, so that it is hard, but unlikely to be a positive with a wrong label. Returns anchor_id,
    positive_id, ``rank`` from 1, negative_id, positive_score and negative_score; ties go to the
    smaller vec_id. Rows of a repeated anchor are one anchor, and anchors without positives, or with
    none above 0, have no negatives but those of score 0. Only vectors of equal length meet.

    Results are exact. Tasks hold one block of candidates and one of anchors, whatever the number of
    rows in a cluster or under a label.
    """
    kept = lambda frame: frame.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
    rows = stage(kept(rows).select("vec_id", "label", F.col("vector").cast("array<int>").alias("vector")), "negatives_rows")
    anchors = kept(anchors).select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
    anchors = stage(anchors, "negatives_anchors")
    near = nearest_of_label(anchors, rows, positives, block, together)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    asking = stage(anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "negatives_positives")

    def work(members: pd.DataFrame, shared: SharedList, rows: pd.DataFrame) -> list:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, wanted = members["vec_id"].to_numpy(), members["label"].to_numpy()
        scores_of = [sorted({p["positive_score"] for p in found}) for found in members["found"]]
        best = [{p: (np.zeros(0, np.int64), np.zeros(0)) for p in scores} for scores in scores_of]
        # No row below the lowest band counts; later, none below what every band has already.
        floors = [{p: least * p / 100 for p in scores} for scores in scores_of]
        needed = np.array([min(f.values()) for f in floors])
        for walking, piece, scores in shared.walk(needed):
            other = labels[piece] != wanted[walking, None]
            for at, m in enumerate(walking):
                for p in scores_of[m]:
                    score = scores[at]
                    hit = other[at] & (100 * score >= least * p) & (100 * score <= most * p) & (score >= floors[m][p])
                    if hit.any():
                        found, value = np.r_[best[m][p][0], ids[piece[hit]]], np.r_[best[m][p][1], score[hit]]
                        order = _best(found, value, negatives)
                        best[m][p] = found[order], value[order]
                        if len(order) == negatives:
                            floors[m][p] = value[order[-1]]
                needed[m] = min(floors[m].values())
        return [
            (a, pair["positive_id"], i, pair["positive_score"], int(s))
            for a, pairs, lists in zip(own, members["found"], best)
            for pair in pairs
            for i, s in zip(*lists[pair["positive_score"]])
        ]

    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    local = _meet(asking, rows, block, together).applyInPandas(
        lambda a, r: pd.DataFrame(_per_cluster(a, r, work), columns=columns, dtype="int64"),
        ", ".join(f"{c} long" for c in columns),
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
