"""Pack tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides how to pack, and it has at most ``capacity``
entries whatever the size of the corpus. A linear program over it chooses configurations (lists
of lengths that fit one sequence) and how often to use each. Multiplicative weights solve it:
lengths that lag behind gain weight, and a knapsack dynamic program finds the configuration of
the greatest weight. Rounding down leaves a few pieces, which best fit places. The plan is then
applied to all pieces in parallel, by their rank among the pieces of their length.
"""

from __future__ import annotations

import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierplan.llm.common import Memo, remembered, stage, words_together

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: ASCII marks but the apostrophe, which can begin a unit such as 's.
_MARKS = "".join(c for c in string.punctuation if c != "'")


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    For a tokenizer that drops white space, a text's ids are those of its words one after
    another. Each different word is looked up once for many texts, and what it is made of is
    encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        # Lower-case letters are one unit already, so its model alone can encode them, which is faster.
        model = Tokenizer(tokenizer.model)
        model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        def encoded(text: str) -> bytes:
            unit = text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text)
            ids = (model if unit else tokenizer).encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        self.parts = Memo(encoded)

    def _word(self, word: str) -> bytes:
        # Letters and closing marks are separate units to the tokenizer, and it ignores case.
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and "Σ" not in letters and "İ" not in letters:
            return self.parts[letters.lower()] + self.parts[word[len(letters) :]]
        return self.parts[word]

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        """The ids of each text in turn; a null has none."""
        for words, places, counts in words_together(texts, lower=False):
            ids = [*map(self._word, words)]
            stops = np.cumsum(counts)
            for start, stop in zip((stops - counts).tolist(), stops.tolist()):
                yield b"".join(map(ids.__getitem__, places[start:stop].tolist()))


def tokenised_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut only what exceeds ``capacity``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids_crc32`` of its ids. A null or empty text is one piece that
    holds the end alone.
    """
    end = struct.pack("<I", end_id)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The words that a tokenizer remembers serve all tasks of the worker.
        encode = remembered(("tokenizer", tokenizer), lambda: WordTokenizer(tokenizer)).encode
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"].astype("Int64"), encode(frame["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECE_SCHEMA)


@dataclass(frozen=True)
class PackingPlan:
    """Runs of places: pieces of ``length`` ranked from ``first`` on go to the sequences from
    ``sequence`` on, one each, all at ``offset``. Sorted by length and first rank."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of pieces by length and rank."""
        start = np.searchsorted(self.length, length)
        stop = np.searchsorted(self.length, length, side="right")
        run = start.copy()
        for _ in range(int(np.ceil(np.log2(max(int((stop - start).max(initial=1)), 1)))) + 1):  # binary search
            middle = (run + stop) // 2
            right = self.first[np.minimum(middle, len(self.first) - 1)] <= rank
            run, stop = np.where(right & (middle < stop), middle, run), np.where(right, stop, middle)
        return self.sequence[run] + rank - self.first[run], self.offset[run]


def _best_configuration(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Positions of the lengths of greatest total value that fit ``capacity`` (knapsack)."""
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(lengths), capacity + 1), bool)
    for i, (length, value) in enumerate(zip(lengths.tolist(), values.tolist())):
        candidate = best[: capacity + 1 - length] + value
        better = candidate > best[length:]
        taken[i, length:] = better
        best[length:] = np.where(better, candidate, best[length:])
    room, chosen = capacity, []
    for i in range(len(lengths) - 1, -1, -1):
        if taken[i, room]:
            chosen.append(i)
            room -= int(lengths[i])
    return np.array(chosen, int)


def _solve(counts: np.ndarray, capacity: int, rounds: int, choice: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations that fill a sequence and how often to use each, rounded down.

    The program may use others too; their pieces are left to best fit, which finds less waste.
    """
    rng = np.random.default_rng(7)
    need = counts.astype(float)
    need[: capacity // 16] = 0  # the smallest pieces are worth most as best fit's fillers
    weight = np.ones(len(counts))
    uses: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        open_lengths = np.flatnonzero(need >= 1)
        if len(open_lengths) == 0:
            break
        # Price a different draw of the open lengths each round, those that lag the most first.
        lag = np.log(weight[open_lengths]) + rng.gumbel(size=len(open_lengths))
        drawn = open_lengths[np.argsort(-lag)[:choice]]
        # A length is for sale once, twice, four times and so on, so that any number can be taken.
        copies = 2 ** np.arange(capacity.bit_length())[:, None]
        bundle, which = np.nonzero((need[drawn] >= 2 * copies - 1) & (copies * drawn <= capacity))
        lengths, copies = drawn[which], copies[bundle, 0]
        bought = _best_configuration(copies * lengths, copies * lengths * weight[lengths], capacity)
        chosen = np.repeat(lengths[bought], copies[bought])
        used, times = np.unique(chosen, return_counts=True)
        step = (need[used] / times).min()
        configuration = tuple(sorted(chosen.tolist(), reverse=True))
        uses[configuration] = uses.get(configuration, 0.0) + step
        need[used] -= times * step
        weight[used] *= np.exp(-times * step / counts[used])
        weight /= weight.max()
    return [(c, int(step + 1e-9)) for c, step in uses.items() if step >= 1 - 1e-9 and sum(c) == capacity]


def plan_packing(counts: np.ndarray, capacity: int, rounds: int = 1500, choice: int = 96) -> PackingPlan:
    """Plan places for ``counts[l]`` pieces of each length l from 1 to ``capacity``."""
    left = counts.astype(np.int64).copy()
    groups = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    open_until = np.flatnonzero(left)
    groups += _solve(left, capacity, rounds, choice) if len(open_until) else []
    for configuration, times in groups[1 if counts[capacity] else 0 :]:
        np.subtract.at(left, list(configuration), times)
    # Best fit over whole runs: sequences that hold the same lengths are one entry. The
    # sequences planned above take part with the room that they have left.
    rooms: dict[int, list[list]] = {}
    for configuration, times in groups:
        rooms.setdefault(capacity - sum(configuration), []).append([configuration, times])
    for length in range(capacity, 0, -1):
        while left[length]:
            room = min((r for r, entries in rooms.items() if r >= length and entries), default=None)
            if room is None:
                alike = int(left[length])
                each = min(capacity // length, alike)
                rooms.setdefault(capacity - each * length, []).append([(length,) * each, alike // each])
                left[length] -= alike // each * each
                continue
            entry = rooms[room][-1]
            times = min(entry[1], int(left[length]))
            entry[1] -= times
            if not entry[1]:
                rooms[room].pop()
            rooms.setdefault(room - length, []).append([entry[0] + (length,), times])
            left[length] -= times
    runs, sequence, rank = [], 0, np.zeros(capacity + 1, np.int64)
    for entries in rooms.values():
        for configuration, times in entries:
            offset = 0
            for length in configuration:
                runs.append((length, rank[length], sequence, offset))
                rank[length] += times
                offset += length
            sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    plan = PackingPlan(*table, sequences=sequence)
    if not rounds:
        return plan
    # Where long pieces need all the short ones, the program can spend these too early; then best
    # fit from the start does better.
    return min(plan, plan_packing(counts, capacity, 0), key=lambda p: p.sequences)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, using as few sequences as the plan finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and should be a
    written table, since it is read twice. An empty table gives an empty table.
    """
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)

    # Rank within each length, in shares of a bounded size: a length may hold a third of all
    # pieces. Ranks continue from one share to the next.
    shares = int(counts.sum() // 200_000) + 8
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").count()
    before = F.coalesce(
        F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    place = Window.partitionBy("length", "share").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (
        dealt.withColumn("rank", F.row_number().over(place) - 1)
        .join(sizes.select("length", "share", before.alias("before")), ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .select(*pieces.columns, "rank")
    )

    def put(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = plan.place(frame["length"].to_numpy(), frame["rank"].to_numpy())
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInPandas(put, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack all documents; a row per piece with its place.

    Columns: those of :func:`tokenised_pieces`, then ``sequence_id`` and ``offset``. Repeated
    rows are packed as often as they come; extra columns of ``documents`` are ignored.
    """
    return pack_pieces(stage(tokenised_pieces(documents, tokenizer, capacity), "pieces"), capacity)
