"""Near-duplicate documents by word shingles, found with tensored MinHash banding.

Ordinary banding needs a fresh set of MinHash values for every table. Here two small
collections of band values are made instead, and the key of table (i, j) pairs value i of the
first with value j of the second: 2 * m bands give m * m tables. A document takes part in the
tables only with band values that it shares with another document, since no other pair of
values can meet one. Documents that meet in a table form candidate groups, and within those
every pair is compared on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import (
    Memo,
    connected_components,
    link_within_groups,
    remembered,
    rows_maybe_among,
    stage,
    star_links,
    words_of,
)

#: MinHash values in a band, and bands in each of the two collections. Two documents whose
#: sets agree by 0.8 share a table with a probability of 0.9993, by 0.85 of over 0.9999.
BAND_ROWS = 5
BANDS = 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTOR, _SHIFT = np.random.default_rng(20240229).integers(1, 1 << 32, (2, 2 * BANDS * BAND_ROWS, 1), np.uint32) | np.uint32(1)


def _word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit values of a text's distinct ``width``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = remembered("word hashes", _word_hashes)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(values) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = _mixed(rolled + values[k : k + len(rolled)])
    return np.unique(rolled)


def band_values(shingles: np.ndarray) -> np.ndarray:
    """The 2 * BANDS band values of a non-empty set; the first BANDS are one collection."""
    low = np.full(len(_FACTOR), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):  # small slices stay in the processor's cache
        np.minimum(low, (short[at : at + 256] * _FACTOR + _SHIFT).min(axis=1), out=low)
    bands = np.zeros(2 * BANDS, np.uint64)
    for column in low.reshape(2 * BANDS, BAND_ROWS).T:
        bands = _mixed(bands + column)
    return bands.view(np.int64)


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            shingles = shingle_set(text)
            if len(shingles):
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_values(shingles)))
            else:
                rows.append((0, None, None))
        columns = pd.DataFrame(rows, columns=["n_shingles", "content", "bands"], index=frame.index)
        yield pd.concat([frame[["doc_id"]], columns], axis=1)


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(payload=[shingle_set(t).tobytes() for t in frame["text"]]).drop(columns="text")


def overlap_links(percent: int):
    """A comparison of shingle sets: links where 100 * shared >= percent * union."""

    def link(nodes: np.ndarray, payloads: list) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        sizes = np.array([len(s) for s in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.flatnonzero(np.bincount(column) > 1)
        renumbered = np.full(len(values), -1)
        renumbered[common] = np.arange(len(common))
        column = renumbered[column]
        row, column = row[column >= 0], column[column >= 0]
        for start in range(0, len(common), 8192):  # a slice of the shingles at a time bounds memory
            lo, hi = np.searchsorted(column, [start, start + 8192])
            present = np.zeros((len(sets), min(8192, len(common) - start)), np.float32)
            present[row[lo:hi], column[lo:hi] - start] = 1
            shared += present @ present.T
        shared = np.rint(shared).astype(np.int64)
        near = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(near, True)
        label = np.arange(len(sets))
        while True:  # the smallest position that each one reaches
            lower = np.where(near, label, len(sets)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        for i in np.flatnonzero(label != np.arange(len(sets))):
            yield int(nodes[i]), int(nodes[label[i]])

    return link


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets agree by ``percent`` or more, directly or by steps.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of the group)
    and ``kept`` (true for that document alone).

    A null text counts as empty, and texts without words are linked with nothing. Rows that
    share a doc_id are kept or not by their own texts. A row without doc_id gets the group of its
    exact copies; it is kept if that group has no doc_id at all.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signatures = stage(
        documents.mapInPandas(_signatures, "doc_id long, n_shingles long, content binary, bands array<long>"), "signatures"
    )
    # Exact copies go on as one document, their smallest doc_id.
    contents = stage(
        signatures.where("content IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("node")),
        "contents",
    )
    bands = (
        signatures.select("content", F.col("doc_id").alias("node"), "bands")
        .join(contents, ["content", "node"], "left_semi")
        .select("node", F.posexplode("bands").alias("band", "value"))
    )
    bands = stage(bands, "bands")
    met = bands.groupBy("band", "value").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    shared = stage(bands.join(met.select("band", "value"), ["band", "value"]), "shared_bands")
    first = shared.where(F.col("band") < BANDS).select("node", F.col("band").alias("i"), F.col("value").alias("x"))
    second = shared.where(F.col("band") >= BANDS).select("node", F.col("band").alias("j"), F.col("value").alias("y"))
    tables = first.join(second, "node").select("node", F.xxhash64("i", "x", "j", "y").alias("table_key"))
    groups = stage(connected_components(star_links(stage(tables, "tables"), ["table_key"], "node")), "groups")
    members = (
        rows_maybe_among(documents, "doc_id", groups.select("node"))
        .join(groups, documents.doc_id == groups.node)
        .select(F.col("component").alias("grp"), "node", "text")
        .mapInPandas(_sets, "grp long, node long, payload binary")
    )
    components = connected_components(link_within_groups(members, overlap_links(percent)))
    result = (
        signatures.drop("bands").join(contents, "content", "left")
        .join(components, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
    )
    return result.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents that stay when each group of near duplicates keeps one.

    Rows without doc_id stay unless a copy with one does; rows that share a doc_id and stay are
    all returned. Columns are those of ``documents``.
    """
    kept = near_duplicate_groups(documents, percent).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents.doc_id.eqNullSafe(kept["_kept"]), "left_semi")
