"""Steps that several of the text operators share: staged tables, words, groups of links."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierplan.sources.storage import new_run_folder

#: White space as the word rules see it: blank and the control characters from tab to
#: carriage return. Other Unicode spaces are ordinary characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later steps start from the files, so they do not repeat the work before them, and a lost
    executor costs only the tasks that it was running.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case (A-Z only) words of a text as UTF-8 bytes; null has none.

    ``bytes`` splits on exactly the white space of :data:`WORD_PATTERN` and folds only A-Z.
    """
    return text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []


def words_together(
    texts: pd.Series, lower: bool = True, together: int = 2048
) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The words of many texts, some at a time, with each different word given once.

    Yields the different words, the places in them of all words in turn, and how many words each
    text has. They are the words of :func:`words_of`; without ``lower`` they keep their case.
    """
    for start in range(0, len(texts), together):
        part = pa.array(texts.iloc[start : start + together], pa.large_string(), from_pandas=True).fill_null("")
        part = pc.ascii_trim_whitespace(pc.ascii_lower(part) if lower else part)
        split = pc.ascii_split_whitespace(part)
        encoded = split.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = encoded.indices.to_numpy()
        if "" in words:  # a text without words is split into one empty word
            none = words.index("")
            del words[none]
            places = places[places != none]
            places = places - (places > none)
        counts = np.where(pc.binary_length(part).to_numpy() > 0, pc.list_value_length(split).to_numpy(), 0)
        yield words, places, counts


class Memo(dict):
    """Remembers what ``compute`` gave for a key, for at most ``limit`` keys at a time.

    When it is full it starts anew, so memory stays bounded however many keys there are.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_remembered: dict = {}


def remembered(name: Hashable, make: Callable):
    """What ``make`` gave for ``name``, kept for later tasks of the same Python worker.

    The next name takes its place: workers outlive an operator, and would otherwise hold what each
    of those before has remembered.
    """
    if name not in _remembered:
        _remembered.clear()
        gc.collect()  # a memo and what computes for it can refer to each other, and would stay
        _remembered[name] = make()
    return _remembered[name]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it can reach.

    Contraction: in each round every node moves to the best placed among its neighbours and
    itself, the one with the most links, ties broken by a hash that changes each round. Then
    the links are redrawn between the places reached. A star of any size ends in one round and
    a chain shrinks by a constant factor, so a few rounds do. All of them are joins and
    aggregations over tables no larger than the links.
    """
    live = stage(
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .where("a <> b")
        .distinct(),
        "links",
    )
    places = live.select(F.col("a").alias("node"), F.col("a").alias("place")).limit(0)
    turn = 0
    while not live.isEmpty():
        turn += 1
        both = live.select(F.col("a").alias("at"), F.col("b").alias("next")).union(live.select("b", "a"))
        degree = both.groupBy(F.col("at").alias("next")).agg((-F.count("*")).alias("few"))
        rank = F.struct("few", F.xxhash64("next", F.lit(turn)).alias("h"), "next")
        moves = both.join(degree, "next").groupBy("at").agg(F.min(rank).alias("best"), (-F.count("*")).alias("few"))
        own = F.struct("few", F.xxhash64("at", F.lit(turn)).alias("h"), F.col("at").alias("next"))
        moves = stage(moves.select("at", F.least("best", own)["next"].alias("to")), "moves")
        if turn == 1:
            places = moves.select(F.col("at").alias("node"), F.col("to").alias("place"))
        else:
            places = places.join(moves, places.place == moves.at, "left").select(
                "node", F.coalesce("to", "place").alias("place")
            )
        left = moves.select(F.col("at").alias("a"), F.col("to").alias("ra"))
        right = moves.select(F.col("at").alias("b"), F.col("to").alias("rb"))
        live = stage(
            live.join(left, "a")
            .join(right, "b")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    places = stage(places, "places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")


def star_links(members: DataFrame, key: list[str], node: str) -> DataFrame:
    """Link every member of a bucket to the bucket's smallest member (src, dst).

    A bucket of n members gives n links, not n * n; members of one bucket end up in one
    group, which is all that the search for candidates needs.
    """
    heads = members.groupBy(*key).agg(F.min(node).alias("dst"), F.max(node).alias("_last")).where("dst <> _last")
    return members.join(heads.drop("_last"), key).select(F.col(node).alias("src"), "dst").where("src <> dst").distinct()


def meeting_blocks(members: DataFrame, sizes: DataFrame, block: int, keep_own: bool = False) -> DataFrame:
    """Deal the members of each group (``grp``) so that every two meet in a piece (grp, p, q).

    ``sizes`` has the number ``n`` of members of each group; groups that it leaves out are
    dropped. A group beyond ``block`` members is cut into blocks by a hash of ``node``, and every
    two blocks are a piece. ``keep_own`` keeps the number of a member's own block.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    return (
        members.join(sizes.select("grp", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "grp")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(others)))
        .select("*", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
        .drop("blocks", "other", *([] if keep_own else ["own"]))
    )


def link_within_groups(
    members: DataFrame,
    link: Callable[..., Iterator[tuple[int, int]]],
    block: int = 256,
    bin_bytes: int = 8 << 20,
    bin_pairs: int = 200_000,
    once: bool = False,
) -> DataFrame:
    """Compare the members of each group with one another and return the links found.

    ``members`` has ``grp`` (long), ``node`` (long) and ``payload`` (binary). ``link`` gets the
    nodes and payloads of some members of one group and yields linked pairs of nodes, enough
    of them to connect all that belong together.

    A group beyond ``block`` members is cut into blocks by a hash, and every two blocks meet in
    a piece of work of their own. So each pair meets at least once, no task ever holds a whole
    large group, and no pair becomes a row unless it is a link. Small groups share a task, up to
    about ``bin_bytes`` of payload and ``bin_pairs`` comparisons.

    The members of a block meet again in each of its pieces. With ``once``, ``link`` gets a third
    argument, a number for each member, and need not compare those with equal numbers.
    """
    members = stage(members, "members")
    sizes = members.groupBy("grp").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = meeting_blocks(members, sizes, block, keep_own=once)
    weight = sizes.withColumn("blocks", blocks).select("grp", F.greatest(F.lit(1), F.col("blocks") - 1).alias("copies"))
    total = (
        members.select("grp", F.length("payload").alias("bytes"))
        .join(weight, "grp")
        .agg(F.sum((F.col("bytes") + 64) * F.col("copies")))
        .first()[0]
        or 0
    )
    pairs = sizes.agg(F.sum(F.col("n").cast("double") * F.col("n") / 2)).first()[0] or 0
    bins = int(max(total / bin_bytes, pairs / bin_pairs)) + 1

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for (_, p, q), part in frame.groupby(["grp", "p", "q"], sort=False):
            if len(part) > 1:
                known = ()
                if once:  # the pairs of a block are new in the first of its pieces
                    own = part["own"].to_numpy()
                    new = (p == q) | (p == 0) & ((own == q) | (q == 1))
                    known = (np.where(new, -1 - np.arange(len(own)), own),)
                found.extend(link(part["node"].to_numpy(), part["payload"].tolist(), *known))
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return (
        dealt.withColumn("bin", F.pmod(F.xxhash64("grp", "p", "q"), F.lit(bins)))
        .repartition(bins, "bin")  # a stated number, since few bytes can mean many comparisons
        .groupBy("bin")
        .applyInPandas(work, "src long, dst long")
    )


def _bitmap(values: DataFrame, bits: int) -> DataFrame:
    """A bit for each of the 64-bit ``values``, 64 to a row: the place of the row, and its bits."""
    place = F.pmod(F.col(values.columns[0]), F.lit(bits))
    return (
        values.select(F.floor(place / 64).alias("_word"), F.pmod(place, F.lit(64)).cast("int").alias("bit"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_set"))
    )


def maybe_among(values: DataFrame, bits: int = 1 << 23) -> Callable[[Column], Column]:
    """A test whether a 64-bit value may be in the one column of ``values``.

    It never says no to a value that is there. Use it to spare rows of a wide table the way to
    a join that would drop them. It is a bitmap of ``bits`` bits whatever the size of ``values``
    (1 MB), so with very many values it lets more through, and the join still decides.

    It runs in Python. Where the rows go on to another Python function in the same task, take
    :func:`rows_maybe_among`, or each task keeps two workers.
    """
    # As rows of Python objects, the words would take a hundred times the bitmap.
    words = _bitmap(values, bits).toArrow().to_pandas()
    table = np.zeros(bits // 64, np.int64)
    table[words["_word"].to_numpy(np.int64)] = words["_set"].to_numpy(np.int64)

    def test(value: pd.Series) -> pd.Series:
        at = value.fillna(0).to_numpy(np.int64) % bits
        return pd.Series((table[at // 64] >> at % 64 & 1).astype(bool))

    test.__annotations__ = {"value": pd.Series, "return": pd.Series}
    return F.pandas_udf(test, "boolean")


def rows_maybe_among(
    rows: DataFrame, name: str, values: DataFrame, among: bool = True, bits: int = 1 << 23
) -> DataFrame:
    """The ``rows`` whose 64-bit column ``name`` may be in the one column of ``values``.

    Without ``among``, all the others. Like :func:`maybe_among`, but the bitmap is broadcast and
    looked up by Spark itself, so no Python worker is needed.
    """
    place = F.pmod(rows[name], F.lit(bits))
    words = _bitmap(values, bits)
    bit = F.call_function("shiftright", words["_set"], F.pmod(place, F.lit(64)).cast("int")).bitwiseAND(F.lit(1))
    met = (F.floor(place / 64) == words["_word"]) & (bit == 1)
    return rows.join(F.broadcast(words), met, "left_semi" if among else "left_anti")
