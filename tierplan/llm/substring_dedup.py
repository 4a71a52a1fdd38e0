"""Remove long passages that repeat anywhere in the corpus, byte by byte.

Two strings of ``LENGTH`` bytes are equal if a suffix array has them in the same bucket at that
depth. One array over the whole corpus would move every position through every shuffle, so the
texts first find out which of their parts can have an equal at all. Each text sends a few anchors:
of every stretch of neighbouring positions, the one whose next ``ANCHOR`` bytes hash lowest. Equal
strings choose equal anchors. Where an anchor occurs once, no string around it repeats. Where all
its occurrences agree on everything around it, all of that repeats.

The other parts are brought together by anchor, with their bytes, and sorted by bucket-pointer
refinement (:func:`repeated_starts`): buckets of eight bytes are refined by sorting on the buckets
that later offsets are in, and the new buckets serve the next, deeper refinement. An anchor with
very many occurrences is not brought to one task; there the strings are counted by a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import maybe_among, rows_maybe_among, stage

#: Depth of the buckets that anchors are chosen by; LENGTH is four times as much.
ANCHOR = 50
LENGTH = 200
#: Anchors that occur more often have their strings counted by hash, over many tasks.
SORTED_TOGETHER = 4096
#: Occurrences of an anchor that one task looks up at most, on average.
SPREAD = 10_000
#: Bytes of text that are sorted at a time.
BIN_BYTES = 1 << 20

_SEGMENT = 1 << 20
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _refined(front: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Buckets of the strings that begin as ``front`` and go on as ``later``."""
    value = front * _FACTORS[0] + later
    value ^= value >> np.uint64(31)
    value *= _FACTORS[1]
    value ^= value >> np.uint64(29)
    return value


def anchor_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of the ANCHOR bytes from each position on."""
    bucket = _refined(text.astype(np.uint64), np.uint64(1))
    depth = 1
    for wanted in (2, 4, 8, 16, 25, ANCHOR):  # overlapping halves refine just as well
        step = wanted - depth
        bucket = _refined(bucket[: len(bucket) - step], bucket[step:])
        depth = wanted
    return bucket


def full_buckets(buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Buckets of the LENGTH bytes from ``starts`` on, refined twice from anchor buckets."""
    first = _refined(buckets[starts], buckets[starts + ANCHOR])
    second = _refined(buckets[starts + 2 * ANCHOR], buckets[starts + 3 * ANCHOR])
    return _refined(first, second)


def anchors(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of a text of LENGTH bytes or more.

    Returns the bucket of each, a value of all bytes in the strings that chose it, and the first
    and last start of those strings. Equal strings choose anchors at the same place in them.
    """
    buckets = anchor_buckets(text)
    starts, reach = len(text) - LENGTH + 1, LENGTH - ANCHOR + 1
    # Positions in the low bits make the leftmost of equal buckets the smallest.
    low = np.uint64(_SEGMENT * 2 - 1)
    ranked = (buckets & ~low) | np.arange(len(buckets), dtype=np.uint64)
    # The smallest of every ``reach`` neighbours, from running minima within blocks.
    padded = np.full(-(-len(ranked) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:starts], ahead[reach - 1 : reach - 1 + starts]) & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], starts] - 1
    at = chosen[first]
    around = _refined(full_buckets(buckets, first), full_buckets(buckets, last))
    around = _refined(around, ((at - first) * LENGTH + last - first).astype(np.uint64))
    return buckets[at].view(np.int64), around.view(np.int64), first, last


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _segments(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of a long text that hold each string of LENGTH bytes once."""
    for start in range(0, max(len(data) - LENGTH + 1, 0), _SEGMENT):
        yield start, data[start : start + _SEGMENT + LENGTH - 1]


def _anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = []
        for row, text in zip(frame["row"], frame["text"]):
            for start, segment in _segments(_bytes(text)):
                bucket, around, first, last = anchors(segment)
                parts.append((bucket, around, np.full(len(first), row), first + start, last + start))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
        yield pd.DataFrame(dict(zip(("bucket", "around", "row", "first", "last"), columns)))


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the anchors that a text is asked for: all strings that chose them."""
    for frame in frames:
        rows = []
        for row, text, wanted in zip(frame["row"], frame["text"], frame["wanted"]):
            data = _bytes(text)
            for w in wanted:
                part = data[w["first"] : w["last"] + LENGTH].tobytes()
                rows.append((w["bucket"], w["often"], row, w["first"], w["times"], part))
                if len(rows) >= 50_000:
                    yield pd.DataFrame(rows, columns=_PART_COLUMNS)
                    rows = []
        yield pd.DataFrame(rows, columns=_PART_COLUMNS)


_PART_COLUMNS = ["bucket", "often", "row", "first", "times", "part"]


def repeated_starts(parts: list[bytes], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of LENGTH bytes occur more than once in ``parts``.

    A part counts ``times`` over. Returns a mark for each position of the joined parts, and where
    each part begins. Buckets are numbered by the place of their first member in sorted order.
    """
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(parts) + bytes(LENGTH), np.uint8)
    word = text.astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] << np.uint64(8 * width) | word[width:]
    n = len(word)
    pointer = np.zeros(n, np.int64)
    at = np.argsort(word)  # all positions, then only those in buckets with company
    keys = word[at]
    parent = np.zeros(n, np.int64)
    depth = 8
    for deeper in (16, 32, 64, 128, LENGTH, None):
        fresh = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (parent[1:] != parent[:-1])][: len(at)])
        members = np.diff(np.r_[fresh, len(at)])
        outer = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]][: len(at)])
        outer_of = np.repeat(outer, np.diff(np.r_[outer, len(at)]))
        pointer[at] = parent + np.repeat(fresh, members) - outer_of
        at = at[np.repeat(members > 1, members)]
        if deeper is None or not len(at):
            break
        parent, keys = pointer[at], pointer[np.minimum(at + deeper - depth, n - 1)]
        order = np.argsort(parent * n + keys)
        at, parent, keys = at[order], parent[order], keys[order]
        depth = deeper
    # Strings that run over the end of their part are no strings of the texts.
    weight = np.zeros(n + 1, np.int64)
    np.add.at(weight, begins, times)
    np.add.at(weight, begins + sizes - LENGTH + 1, -times)
    weight = np.cumsum(weight)[:n]
    total = np.bincount(pointer[at], weights=weight[at], minlength=n)
    marks = weight > 1
    marks[at] |= (weight[at] > 0) & (total[pointer[at]] > 1)
    return marks, begins


def _repeated_runs(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts of repeated strings, from parts that share anchors."""
    marks, begins = repeated_starts(frame["part"].tolist(), frame["times"].to_numpy())
    edges = np.diff(np.r_[0, marks.astype(np.int8), 0])
    first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0) - 1
    part = np.searchsorted(begins, first, side="right") - 1
    shift = frame["first"].to_numpy()[part] - begins[part]
    return pd.DataFrame({"row": frame["row"].to_numpy()[part], "first": first + shift, "last": last + shift})


def _string_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of every string in the given parts."""
    for frame in frames:
        for begin in range(0, len(frame), 1000):
            some = frame[begin : begin + 1000]
            values = []
            for part in some["part"]:
                buckets = anchor_buckets(np.frombuffer(part, np.uint8))
                values.append(full_buckets(buckets, np.arange(len(part) - LENGTH + 1)).view(np.int64))
            sizes = [len(v) for v in values]
            out = some[["bucket", "row", "first", "times"]].loc[some.index.repeat(sizes)]
            yield out.assign(value=np.concatenate(values), place=np.concatenate([np.arange(k) for k in sizes]))


def _joined_starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of neighbouring starts, from the sorted places of each part."""
    for frame in frames:
        rows = []
        for row, first, places in zip(frame["row"], frame["first"], frame["places"]):
            breaks = np.flatnonzero(np.diff(places) > 1)
            for a, b in zip(places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]]):
                rows.append((row, first + a, first + b))
        yield pd.DataFrame(rows, columns=["row", "first", "last"])


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the ranges out of the texts."""
    for frame in frames:
        out = []
        for text, ranges in zip(frame["text"], frame["ranges"]):
            data = _bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            if ranges is not None and len(ranges):
                np.add.at(edges, [r["first"] for r in ranges], 1)
                np.add.at(edges, [r["last"] + LENGTH for r in ranges], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
        columns = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        yield pd.concat([frame[["doc_id"]], pd.DataFrame(out, columns=columns, index=frame.index)], axis=1)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of LENGTH bytes found more than once.

    All occurrences go, overlapping ones too, and strings are judged on the texts as given. Texts
    are their UTF-8 bytes; null is empty. Strings never cross documents. Repeated rows are copies
    of each other. Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept`` (the remaining bytes; a cut may fall within a character) and
    ``kept_sha256``.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = stage(
        texts.select("row", "text").mapInPandas(_anchor_rows, "bucket long, around long, row long, first long, last long"),
        "anchors",
    )
    buckets = (
        found.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
        .where("n > 1")
        .select(
            "bucket",
            (F.col("a") == F.col("b")).alias("alike"),
            (F.col("n") > SORTED_TOGETHER).alias("often"),
            F.floor(F.col("n") / SPREAD + 1).alias("spread"),
        )
    )
    buckets = stage(buckets, "shared_buckets")
    among = maybe_among(buckets.select("bucket"), 1 << 26)
    shared = stage(found.where(among("bucket")).join(buckets, "bucket"), "shared_anchors")
    # Where members differ, one of each kind stands for all that are like it.
    kinds = stage(
        shared.where("NOT alike")
        .groupBy("bucket", "around")
        .agg(F.count("*").alias("times"), F.min(F.struct("row", "first", "last", "often", "spread")).alias("one")),
        "kinds",
    )
    wanted = stage(
        kinds.select("bucket", "one.*", "times")
        .groupBy("row")
        .agg(F.collect_list(F.struct("bucket", "often", "first", "last", "times")).alias("wanted")),
        "wanted",
    )
    # A text that comes twice as a whole has the same row twice; its parts count twice already.
    parts = stage(
        rows_maybe_among(texts, "row", wanted.select("row"))
        .dropDuplicates(["row"])
        .join(wanted, "row")
        .select("row", "text", "wanted")
        .mapInPandas(_parts, "bucket long, often boolean, row long, first long, times long, part binary"),
        "parts",
    )
    size = parts.where("NOT often").agg(F.sum(F.length("part"))).first()[0] or 0
    bins = F.pmod(F.xxhash64("bucket"), F.lit(size // BIN_BYTES + 1))
    ranges = "row long, first long, last long"
    sorted_runs = (
        parts.where("NOT often")
        .withColumn("bin", bins)
        .repartition(size // (64 * BIN_BYTES) + 32, "bin")
        .groupBy("bin")
        .applyInPandas(_repeated_runs, ranges)
    )
    strings = stage(
        parts.where("often").mapInPandas(
            _string_rows, "bucket long, row long, first long, times long, value long, place long"
        ),
        "strings",
    )
    repeated = strings.groupBy("bucket", "value").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    counted_runs = (
        strings.where("times = 1")
        .join(repeated, ["bucket", "value"])
        .groupBy("row", "first")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .mapInPandas(_joined_starts, ranges)
    )
    # A very common passage is dealt over several tasks by row.
    salt = F.explode(F.sequence(F.lit(0).cast("long"), F.col("one.spread") - 1)).alias("salt")
    several = kinds.where("times > 1").select("bucket", "around", salt)
    salted = shared.where("NOT alike").withColumn("salt", F.pmod("row", "spread"))
    whole = shared.where("alike").select("row", "first", "last").union(
        salted.join(several, ["bucket", "around", "salt"]).select("row", "first", "last")
    )
    removed = stage(
        whole.union(sorted_runs).union(counted_runs).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "removed"
    )
    touched = removed.select("row")
    schema = "doc_id {}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string".format(
        dict(documents.dtypes)["doc_id"]
    )
    with_ranges = rows_maybe_among(texts, "row", touched).join(removed, "row", "left").select("doc_id", "text", "ranges")
    without = rows_maybe_among(texts, "row", touched, among=False).select(
        "doc_id", "text", F.lit(None).cast(removed.schema["ranges"].dataType).alias("ranges")
    )
    return with_ranges.union(without).mapInPandas(_cut, schema)
