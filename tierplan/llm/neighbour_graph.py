"""Approximate nearest neighbours by inner product, from a graph that links near vectors.

The graph is built by NN-descent: neighbours of a vector are likely neighbours of one another. In
each round a join brings every vector together with the vectors it links to and those that link to
it; all of these are compared with one another, and each keeps the best links that it has seen.
Queries then walk greedily from link to link.

Vectors are dealt into shards of a few thousand, each with a graph of its own, so that no task holds
more than one shard. Rows with the same vector are one node, so that copies do not crowd out others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tierplan.llm.common import stage

SHARD_ROWS = 4096
#: Tasks of a stage at most; with more shards than that, a task has several.
MOST_TASKS = 20_000
#: Links of each vector, and as many at most of those that lead to it.
LINKS = 20
#: Orders by random hash in which neighbouring vectors meet at first, and how many meet.
ORDERS, MEETING = 8, 48
#: Rounds in which neighbours of neighbours meet.
ROUNDS = 2
#: Vectors that a query keeps in view, and how many of them it leaves in one step.
BEAM, PACE = 64, 8
#: Queries that walk together, which bounds the memory of a task.
TOGETHER = 256

SHARD = ["width", "shard"]


def hash_codes(rows: np.ndarray, seed: int, bits: int = 12) -> np.ndarray:
    """One number per row that near rows are likely to share: its sides of random planes."""
    planes = np.random.default_rng(seed).standard_normal((rows.shape[1], bits)).astype(np.float32)
    return (rows @ planes > 0) @ (1 << np.arange(bits))


def lifted(frame: pd.DataFrame) -> np.ndarray:
    """The vectors of a shard by slot, with one more component that makes all equally long.

    Among equally long vectors, those with the largest inner product are also the closest, so that
    links between near ones lead to it. A query has 0 in that place, which changes no product but for
    the common scale.
    """
    rows = np.stack(frame.sort_values("slot")["vector"].to_list()).astype(np.float64)
    rows /= np.abs(rows).max()  # so that squares stay finite
    lengths = np.square(rows).sum(axis=1)
    rest = np.sqrt(lengths.max() - lengths)
    return (np.column_stack([rows, rest]) / np.sqrt(lengths.max())).astype(np.float32)


def in_shards(frame: DataFrame, keys: list[str], tasks: int) -> GroupedData:
    """Group by ``keys`` in a stated number of tasks, since few bytes can mean much work."""
    return frame.repartition(min(tasks, MOST_TASKS), *keys).groupBy(*keys)


def nodes_of(vectors: DataFrame, copies: int, shards_of: int) -> tuple[DataFrame, int]:
    """Different vectors with shard and ``slot`` in it, each with its ``copies`` smallest vec_ids.

    Also returns the number of shards, for about ``shards_of`` vectors each.
    """
    rank = Window.partitionBy("vector").orderBy("vec_id")
    ranked = vectors.select("vec_id", "vector").withColumn("rank", F.row_number().over(rank))
    nodes = ranked.where(F.col("rank") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stage(nodes.withColumn("width", F.size("vector")), "neighbour_nodes")
    shards = nodes.count() // shards_of + 1
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    slot = F.row_number().over(Window.partitionBy(*SHARD).orderBy(F.col("ids")[0])) - 1
    return stage(dealt.withColumn("slot", slot), "neighbour_shards"), shards


def _first_meetings(frame: pd.DataFrame) -> pd.DataFrame:
    rows = lifted(frame)
    meetings = []
    for seed in range(ORDERS):
        order = np.argsort(hash_codes(rows, seed), kind="stable")
        meetings += [order[i : i + MEETING] for i in range(0, len(order), MEETING)]
    return pd.DataFrame({"width": frame["width"].iloc[0], "shard": frame["shard"].iloc[0], "members": meetings})


def _link_those_who_met(meetings: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """The best links of each vector among all that it met."""
    if nodes.empty or meetings.empty:
        return pd.DataFrame({"width": [], "shard": [], "slot": [], "links": []}, dtype=object)
    rows = lifted(nodes)
    n = len(rows)
    padded = np.vstack([rows, np.zeros_like(rows[:1])])
    members = np.full((len(meetings), meetings["members"].map(len).max()), n)
    for i, found in enumerate(meetings["members"]):
        members[i, : len(found)] = found
    # Of a pair that meets twice, the place in this table of the shard is written twice.
    nearness = np.full((n + 1, n + 1), -np.inf, np.float32)
    for start in range(0, len(members), 512):
        met = members[start : start + 512]
        there = padded[met]
        nearness[met[:, :, None], met[:, None, :]] = there @ there.transpose(0, 2, 1)
    nearness = nearness[:n, :n]
    np.fill_diagonal(nearness, -np.inf)
    links = []
    for row in nearness:
        best = np.argpartition(row, -min(LINKS, n))[-LINKS:]
        links.append(best[row[best] > -np.inf])
    return pd.DataFrame({"width": nodes["width"].iloc[0], "shard": nodes["shard"].iloc[0], "slot": np.arange(n), "links": links})


def _with_incoming(graph: DataFrame) -> DataFrame:
    """Add ``incoming``: a draw of the vectors that link to each one, of at most :data:`LINKS`."""
    incoming = (
        graph.select(*SHARD, F.col("slot").alias("source"), F.explode("links").alias("slot"))
        .groupBy(*SHARD, "slot")
        .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("source", "slot").alias("turn"), "source"))).alias("all"))
        .select(*SHARD, "slot", F.slice("all.source", 1, LINKS).alias("incoming"))
    )
    none = F.array().cast("array<int>")
    return graph.join(incoming, [*SHARD, "slot"], "left").withColumn("incoming", F.coalesce("incoming", none))


def neighbour_graph(vectors: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """The graph of ``vectors`` (``vec_id``, ``vector``) for searches of up to ``k`` neighbours.

    Returns a written table with a row per different vector: shard (``width``, ``shard``), ``slot``,
    ``vector``, the slots that it has ``links`` to and, of all rows with this vector, the k + 1
    smallest vec_ids (``ids``), which is as many as a query can be given.
    """
    nodes, shards = nodes_of(vectors, k + 1, shard_rows)
    vectors_of = nodes.select(*SHARD, "slot", "vector")
    shard = "width int, shard int"
    meetings = in_shards(vectors_of, SHARD, shards).applyInPandas(_first_meetings, f"{shard}, members array<int>")
    for turn in range(rounds + 1):
        met = in_shards(meetings, SHARD, shards).cogroup(in_shards(vectors_of, SHARD, shards))
        linked = met.applyInPandas(_link_those_who_met, f"{shard}, slot int, links array<int>")
        graph = _with_incoming(stage(linked, f"neighbour_links_{turn}"))
        meetings = graph.select(*SHARD, F.concat(F.array("slot"), "links", "incoming").alias("members"))
    both = graph.select(*SHARD, "slot", F.array_union("links", "incoming").alias("links"))
    return stage(nodes.join(both, [*SHARD, "slot"]), "neighbour_graph")


class ShardGraph:
    """One shard in memory, for greedy walks of many queries at once."""

    def __init__(self, frame: pd.DataFrame):
        self.rows = lifted(frame)
        n = len(self.rows)
        self.padded = np.vstack([self.rows, np.zeros_like(self.rows[:1])])
        links = frame.sort_values("slot")["links"]
        self.links = np.full((n + 1, max(links.map(len).max(), 1)), n)
        for slot, found in enumerate(links):
            self.links[slot, : len(found)] = found
        codes = [hash_codes(self.rows, seed) for seed in range(ORDERS)]
        self.orders = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.orders)]

    def _starts(self, queries: np.ndarray, each: int = 4) -> np.ndarray:
        """Vectors beside the place of a query's hash in each order."""
        found = []
        for seed, (order, codes) in enumerate(zip(self.orders, self.codes)):
            at = np.searchsorted(codes, hash_codes(queries, seed))
            found.append(order[np.minimum(at[:, None] + np.arange(each), len(order) - 1)])
        return np.hstack(found)

    def walk(self, vectors: np.ndarray, beam: int) -> np.ndarray:
        """Slots of about the ``beam`` nearest vectors of each query, nearest first.

        Each query keeps the best vectors seen so far in view. In every step it follows all links of
        the nearest ones that it has not left yet, until it has left all in view. The slot after the
        last one stands for nothing.
        """
        queries = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        queries /= np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        nothing, m = len(self.rows), np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), nothing + 1), bool)
        seen[:, nothing] = True
        view = np.full((len(queries), beam), nothing)
        score = np.full(view.shape, -np.inf, np.float32)
        left = np.zeros(view.shape, bool)
        reached = self._starts(queries)
        while True:
            # Each vector once: those seen before and repeated ones become nothing and go last.
            reached[seen[m, reached]] = nothing
            reached.sort(axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = nothing
            reached.sort(axis=1)
            reached = reached[:, : max(int((reached < nothing).sum(axis=1).max()), 1)]
            seen[m, reached] = True
            near = np.matmul(self.padded[reached], queries[:, :, None])[:, :, 0]
            near[reached == nothing] = -np.inf
            view, score = np.hstack([view, reached]), np.hstack([score, near])
            left = np.hstack([left, np.zeros(reached.shape, bool)])
            order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            view, score, left = view[m, order], score[m, order], left[m, order]
            open_score = np.where(left, -np.inf, score)
            next_up = np.argsort(-open_score, axis=1, kind="stable")[:, :PACE]
            going = open_score[m, next_up] > -np.inf
            if not going.any():
                return view
            left[m, next_up] = True
            reached = np.where(going[:, :, None], self.links[view[m, next_up]], nothing).reshape(len(queries), -1)


def search_graph(graph: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM, query_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest vectors found for each query (``vec_id``, ``vector``), by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed in double precision on
    the vectors as given; ties go to the smaller vec_id. A query is not its own neighbour, and only
    vectors of its length are. Rows of a repeated query are one query.

    Every query walks through every shard. Blocks of queries meet shards, so memory is bounded.
    """
    queries = queries.select("vec_id", "vector").dropDuplicates(["vec_id"])
    parts = int(queries.count() // query_rows) + 1
    shards = (graph.agg(F.max("shard")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.withColumn("width", F.size("vector")).withColumn("shard", every(shards))
    asking = asking.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    held = graph.withColumn("part", every(parts))
    view = max(beam, 2 * k)

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "ids": [], "score": []}
        if len(nodes) and len(asked):
            nodes = nodes.sort_values("slot")
            walks = ShardGraph(nodes)
            exact = np.stack(nodes["vector"].to_list()).astype(np.float64)
            exact, ids = np.vstack([exact, np.zeros_like(exact[:1])]), nodes["ids"].to_numpy()
            for start in range(0, len(asked), TOGETHER):
                some = asked.iloc[start : start + TOGETHER]
                vectors = np.stack(some["vector"].to_list()).astype(np.float64)
                slots = walks.walk(vectors, view)
                scores = np.matmul(exact[slots], vectors[:, :, None])[:, :, 0]
                scores[slots == len(ids)] = -np.inf
                order = np.lexsort((slots, -scores), axis=1)[:, : k + 1]
                slots, scores = np.take_along_axis(slots, order, 1), np.take_along_axis(scores, order, 1)
                there = slots < len(ids)
                found["query_id"] += np.repeat(some["vec_id"].to_numpy(), there.sum(axis=1)).tolist()
                found["ids"] += ids[slots[there]].tolist()
                found["score"] += scores[there].tolist()
        return pd.DataFrame(found, dtype=None if found["ids"] else object)

    keys = [*SHARD, "part"]
    met = in_shards(held, keys, parts * shards).cogroup(in_shards(asking, keys, parts * shards))
    walked = met.applyInPandas(search, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        walked.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
