"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are normalised, and each different one gets keys that its near copies share: what is left
without one of its words, and MinHash values over runs of three words. Lines that share a key are
compared by a short sketch of their words, then those that are close by edit similarity. Short
lines share pieces at about the same place instead, which finds every near copy. Of each connected
group of lines, the first occurrence in the corpus stays.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import (
    Memo,
    connected_components,
    link_within_groups,
    maybe_among,
    meeting_blocks,
    remembered,
    stage,
)

#: MinHash values over runs of RUN words. Where a fifth of the words is changed, half of the runs
#: are left, and such lines share one of RUNS values with a probability of 0.99.
RUNS, RUN = 12, 3
#: Lines of up to FEW_WORDS words also have a key for each of their words, made of all others.
FEW_WORDS = 12
#: Lines of fewer words are compared as text at once, since one word is too large a part of them.
SKETCHED_WORDS = 8
#: Sketches keep the order of length and two bits of each of 60 MinHash values over words, in two
#: numbers. Lines are compared as text if their lengths allow it and at most MOST_DIFFERENT of the
#: pairs of bits differ; 15 are expected at two thirds in common, 45 at nothing.
MOST_DIFFERENT = 30
#: Every near copy of a line of up to SHORT letters is found, whatever the edits are.
SHORT = 24
#: Lines of a bucket that are compared in one piece of work are at most about twice as many.
BUCKET_BLOCK = 1024
#: Of a key that more lines of one batch share, the other lines travel apart from the first.
OFTEN = 64

#: Bytes of a key that are kept. Lines that share one by chance are told apart by their sketches.
KEY_BYTES = 5
#: Letters of the texts that are taken apart together.
TOGETHER = 1 << 19

_VALUES, _FIRST = 60, 28
_BASE = 0x5851F42D4C957F2D
_FIRST_PAIRS, _PAIRS = np.int64(0x55_5555_5555_5555), np.int64(0x5555_5555_5555_5555)
_RNG = np.random.default_rng(20240311)
_FACTOR, _SHIFT = _RNG.integers(1, 1 << 32, (2, _VALUES), np.uint32) | np.uint32(1)
_RUN_FACTOR, _RUN_SHIFT = _RNG.integers(1, 1 << 63, (2, RUNS), np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def most_edits(length: int, similarity: float) -> int:
    """Edits that a line of ``length`` letters and a shorter one may be apart."""
    return int((1 - similarity) * length + 1e-9)  # 1 - 0.8 is a little less than 0.2


def _without_words(words: list[bytes], most: int) -> list[int]:
    """A key for all that is left of a line without up to ``most`` words, if that is half or more."""
    half = sum(map(len, words)) / 2
    left = {
        b" ".join(kept)
        for n in range(min(most, len(words) - 1) + 1)
        for kept in combinations(words, len(words) - n)
        if sum(map(len, kept)) >= half
    }
    return [*map(xxhash.xxh3_64_intdigest, left)]


def _orders(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """The orders of length in the high bits of a sketch; those of similar lines differ by 4 at most."""
    step = math.log(1 / similarity) / 4 * (1 + 1e-9)
    return (np.minimum(np.log(lengths) / step, 255).astype(np.int64) - 128) << 56


def _letters() -> np.ndarray:
    """A random number for each letter, mark and digit of Unicode, and 0 for everything else."""
    kinds = np.fromiter((unicodedata.category(chr(i))[0] in "LMN" for i in range(sys.maxunicode + 1)), bool)
    return np.random.default_rng(20240313).integers(1, 1 << 64, len(kinds), np.uint64) * kinds


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps = np.repeat(bases, size, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of which a difference is a hash of the values between, and factors to compare them by."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)]), down


class Lines:
    """The lines of some lower-case texts, one text after another, as arrays.

    ``line`` has the places of the lines with a letter or digit, ``node`` a hash of the words of each,
    ``length`` the letters with a blank between words, and ``words`` the number of words.
    """

    def __init__(self, texts: list[str]):
        self.text = "\n".join(texts).lower()
        letters = np.frombuffer(self.text.encode("utf-32-le", "replace"), np.uint32)
        values = remembered("letters", _letters)[letters]
        inside = np.concatenate([[False], values != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.stop = edges[::2], edges[1::2]
        sums, down = _sums(values)
        self.hashes = _mixed((sums[self.stop] - sums[self.start]) * down[self.start])
        self.sizes = self.stop - self.start
        self.line, self.first = np.unique(np.searchsorted(np.flatnonzero(letters == 10), self.start), return_index=True)
        self.last = np.r_[self.first[1:], len(self.start)][: len(self.first)]
        self.words = self.last - self.first
        self.sums, self.down = _sums(self.hashes)
        self.node = _mixed((self.sums[self.last] - self.sums[self.first]) * self.down[self.first]).view(np.int64)
        total = np.r_[0, np.cumsum(self.sizes)]
        self.length = total[self.last] - total[self.first] + self.words - 1

    def plain(self, i: int) -> str:
        """The words of a line with blanks between."""
        words = range(self.first[i], self.last[i])
        return " ".join([self.text[self.start[w] : self.stop[w]] for w in words])

    def without_a_word(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the lines ``i``, and a hash of what is left of it, for each word taken away."""
        which = np.repeat(i, self.words[i])
        word = np.arange(len(which)) - np.repeat(np.cumsum(self.words[i]) - self.words[i], self.words[i]) + self.first[which]
        before = self.sums[word] - self.sums[self.first[which]]
        after = (self.sums[self.last[which]] - self.sums[word + 1]) * self.down[1]
        return which, _mixed((before + after) * self.down[self.first[which]])


def fingerprints(lines: Lines, similarity: float) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """For each line its keys, KEY_BYTES each, and both parts of its sketch; lines under SKETCHED_WORDS have no keys."""
    sketches, more = _orders(lines.length, similarity), np.zeros(len(lines.line), np.int64)
    long = np.flatnonzero(lines.words >= SKETCHED_WORDS)
    owner, keys = lines.without_a_word(long[lines.words[long] <= FEW_WORDS])
    owners, found = [owner], [keys]
    stops = np.cumsum(lines.words[long])
    start = 0
    while start < len(long):  # about 10,000 words at a time stay in the processor's cache
        before = stops[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(stops, before + 10_000, "right")))
        part = long[start:stop]
        first = np.r_[before, stops[start : stop - 1]] - before
        last = stops[start:stop] - before
        own = np.arange(last[-1]) + np.repeat(lines.first[part] - first, lines.words[part])
        hashes = (lines.hashes[own] >> np.uint64(32)).astype(np.uint32)
        length = lines.sizes[own].astype(np.float32)
        weight = 1 / np.where(length > 3, length, length / 2 + 0.5)  # most short words are in every line
        low = np.minimum.reduceat((hashes * _FACTOR[:, None] + _SHIFT[:, None]).astype(np.float32) * weight, first, axis=1)
        bits = low.view(np.uint32).astype(np.int64) & 3
        sketches[part] += (bits[:_FIRST] << 2 * np.arange(_FIRST)[:, None]).sum(axis=0)
        more[part] = (bits[_FIRST:] << 2 * np.arange(_VALUES - _FIRST)[:, None]).sum(axis=0)
        run = hashes.astype(np.uint64)
        for _ in range(RUN - 1):
            run = run * _MIX + np.r_[run[1:], run[:1]]
        run ^= run >> np.uint64(32)
        values = run * _RUN_FACTOR[:, None] + _RUN_SHIFT[:, None]
        for back in range(1, RUN):  # runs do not go on in the next line
            values[:, last - back] = ~np.uint64(0)
        smallest = np.minimum.reduceat(values, first, axis=1) * _MIX + np.arange(RUNS, dtype=np.uint64)[:, None]
        owners.append(np.repeat(part, RUNS))
        found.append(_mixed(smallest.T.ravel()))
        start = stop
    owner, keys = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    packed = _packed(keys[order])
    ends = KEY_BYTES * np.cumsum(np.bincount(owner, minlength=len(lines.line)))
    return [packed[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())], sketches, more


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpacked(keys: bytes) -> np.ndarray:
    whole = np.zeros((len(keys) // KEY_BYTES, 8), np.uint8)
    whole[:, :KEY_BYTES] = np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)
    return whole.view("<i8").ravel()


def _close(a: np.ndarray, b: np.ndarray, more_changed: np.ndarray | int = 0) -> np.ndarray:
    """Whether sketches are so close that the lines may be similar."""
    changed = a ^ b
    different = np.bitwise_count((changed | changed >> 1) & _FIRST_PAIRS) + np.bitwise_count((more_changed | more_changed >> 1) & _PAIRS)
    return (different <= MOST_DIFFERENT) & (np.abs((a >> 56) - (b >> 56)) <= 4)


@lru_cache(maxsize=256)
def _pieces(length: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Places (length of the shorter line, number of the piece, start, stop) of shared pieces.

    A line that is at most k edits away from a longer one and is cut into k + 1 pieces has a piece
    without an edit. Left of the first such piece i there are at most i edits and right of it at
    most k - i, which bounds how far it can have moved.
    """
    found = []
    for shorter in range(max(1, length - most_edits(length, similarity)), min(length, SHORT) + 1):
        longest = shorter
        while longest + 1 - most_edits(longest + 1, similarity) <= shorter:
            longest += 1
        k = most_edits(longest, similarity)
        cuts = [i * shorter // (k + 1) for i in range(k + 2)]
        for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            low = max(0, start - i, start + length - shorter - (k - i))
            high = min(length - (stop - start), start + i, start + length - shorter + (k - i))
            found += [(shorter, i, at, at + stop - start) for at in range(low, high + 1)]
    return found


def piece_keys(line: str, similarity: float) -> list[int]:
    """Keys of which a line shares one with each near copy, if the shorter has up to SHORT letters."""
    keys = {f"{shorter} {i} {line[start:stop]}" for shorter, i, start, stop in _pieces(len(line), similarity)}
    return [xxhash.xxh3_64_intdigest(key.encode("utf-8", "replace")) >> 1 for key in keys]


def edit_distance(a: str, b: str, most: float = float("inf")) -> float:
    """Levenshtein distance by bit vectors, on what is left without the common ends.

    Infinite as soon as it is certain to exceed ``most``.
    """
    shortest = min(len(a), len(b))
    start = next((i for i in range(shortest) if a[i] != b[i]), shortest)
    a, b = a[start:], b[start:]
    shortest = min(len(a), len(b))
    end = next((i for i in range(shortest) if a[-i - 1] != b[-i - 1]), shortest)
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rise, fall, distance = full, 0, len(a)  # of the column's steps, a bit for each letter of a
    most += len(b)  # each letter still to come lowers the distance by one at most
    for letter in b:
        most -= 1
        same = places.get(letter, 0)
        level = same | fall
        across = (((same & rise) + rise) ^ rise) | same
        up, down = fall | ~(across | rise) & full, rise & across
        distance += bool(up & last) - bool(down & last)
        if distance > most:
            return float("inf")
        up, down = (up << 1 | 1) & full, down << 1 & full
        rise, fall = down | ~(level | up) & full, up & level
    return distance


def few_words_changed(a: str, b: str, most: float) -> bool:
    """Whether a and b have as many words, and writing the changed ones anew takes ``most`` edits or less.

    That is one way from a to b, and often short enough to prove that they are near.
    """
    one, other = a.split(" "), b.split(" ")
    return len(one) == len(other) and sum(max(len(x), len(y)) for x, y in zip(one, other) if x != y) <= most


def within_distance(a: str, b: str, most: float) -> bool:
    """Whether the edit distance is ``most`` or less."""
    return few_words_changed(a, b, most) or edit_distance(a, b, most) <= most


def _triples(text: str) -> np.ndarray:
    """How often each (hashed) run of three letters comes in a text."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    runs = (letters[:-2] * np.uint32(961) + letters[1:-1] * np.uint32(31) + letters[2:]) % np.uint32(1021)
    return np.bincount(runs, minlength=1021).astype(np.int32)


def edit_links(similarity: float):
    """A comparison of lines: links where 1 - distance / longer length is ``similarity`` or more.

    A payload is the sketch of a line, 8 bytes, and its text. Most pairs of a group have never shared
    a key, so only those with close sketches are looked at as text. One edit changes at most three
    runs of three letters into three others, so lines whose runs differ by more than six for each edit
    allowed need no closer look either.
    """

    def link(nodes: np.ndarray, payloads: list, known: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
        known = -1 - np.arange(len(nodes)) if known is None else known
        sketches = np.frombuffer(b"".join(p[:8] for p in payloads), ">i8").astype(np.int64)
        text = Memo(lambda i: payloads[i][8:].decode("utf-8", "replace"), limit=4096)
        runs = Memo(lambda i: _triples(text[i]), limit=4096)
        group = np.arange(len(nodes))  # lines known to belong together have the same number
        for start in range(0, len(nodes), 128):
            close = _close(sketches[start : start + 128, None], sketches)
            close &= known[start : start + 128, None] != known
            for i, j in zip(*np.nonzero(np.tril(close, start - 1))):
                i += start
                if group[i] == group[j]:
                    continue
                one, other = text[i], text[j]
                most = most_edits(max(len(one), len(other)), similarity)
                if abs(len(one) - len(other)) > most or np.abs(runs[i] - runs[j]).sum() > 6 * most:
                    continue
                if within_distance(one, other, most):
                    yield int(nodes[i]), int(nodes[j])
                    group[group == group[i]] = group[j]

    return link


def _close_pairs(frame: pd.DataFrame, chain: bool) -> pd.DataFrame:
    """Pairs of lines with close sketches that share a bucket but no label; many buckets at once.

    Sorted by bucket, lines are compared with the next one, the one after it, and so on. With
    ``chain``, lines found close get one label, and buckets with a single one drop out, so a large
    group of near copies ends early.
    """
    frame = frame.sort_values(["bucket", "node"])
    bucket, node = frame["bucket"].to_numpy(), frame["node"].to_numpy()
    sketch, more = frame["sketch"].to_numpy(), frame["more"].to_numpy()
    label = np.arange(len(node)) if chain else np.unique(frame["label"].to_numpy(), return_inverse=True)[1]
    found = []
    at, step = np.arange(len(node)), 0
    while len(at):
        step += 1
        at = at[at + step < len(node)]
        at = at[bucket[at] == bucket[at + step]]
        new = at[label[at] != label[at + step]]
        new = new[_close(sketch[new], sketch[new + step], more[new] ^ more[new + step])]
        if len(new):
            found.append(np.stack([node[new], node[new + step]]))
        if len(new) and chain:
            x, y = label[new], label[new + step]
            moved = np.arange(len(node))
            while (moved[x] != moved[y]).any():  # the smallest label that each one reaches
                low = np.minimum(moved[x], moved[y])
                np.minimum.at(moved, x, low)
                np.minimum.at(moved, y, low)
                moved = moved[moved]
            label = moved[label]
        if len(at) and step in (1, 2, 4, 8, 16, 32, 64) or step % 128 == 0:
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            same = np.minimum.reduceat(label, starts) == np.maximum.reduceat(label, starts)
            at = at[~np.repeat(same, np.diff(np.r_[starts, len(bucket)]))[at]]
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"src": pairs[0], "dst": pairs[1]})


def close_fingerprints(frame: pd.DataFrame) -> pd.DataFrame:
    """Pairs of lines with close sketches, enough to connect those of each bucket."""
    return _close_pairs(frame, chain=True)


def unconnected_fingerprints(frame: pd.DataFrame) -> pd.DataFrame:
    """All pairs of lines with close sketches and different labels."""
    return _close_pairs(frame, chain=False)


def edit_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Levenshtein distances of many pairs at once.

    The columns of all tables are computed side by side, 64 rows of each as the bits of a number.
    """
    if not pairs:
        return np.zeros(0, np.int64)
    order = sorted(range(len(pairs)), key=lambda i: -len(pairs[i][1]))
    texts = [np.frombuffer("".join(pairs[i][side] for i in order).encode("utf-32-le", "replace"), np.uint32) for side in (0, 1)]
    sizes = np.array([[len(pairs[i][side]) for i in order] for side in (0, 1)])
    alphabet, codes = np.unique(np.concatenate(texts), return_inverse=True)
    blocks = max(1, -(-int(sizes[0].max()) // 64))
    if len(pairs) > 1 and len(pairs) * len(alphabet) * blocks > 1 << 20:  # 8 MB of masks
        half = len(pairs) // 2
        result = np.zeros(len(pairs), np.int64)
        result[order[:half]] = edit_distances([pairs[i] for i in order[:half]])
        result[order[half:]] = edit_distances([pairs[i] for i in order[half:]])
        return result
    one = np.uint64(1)
    pair = np.repeat(np.arange(len(pairs)), sizes[0])
    row = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[0]) - sizes[0], sizes[0])
    masks = np.zeros((blocks, len(alphabet), len(pairs)), np.uint64)
    np.bitwise_or.at(masks, (row // 64, codes[: len(pair)], pair), one << (row % 64).astype(np.uint64))
    others = codes[len(pair) :]
    begin = np.cumsum(sizes[1]) - sizes[1]
    end = np.maximum(sizes[0] - 1, 0)
    final = np.where(end // 64 == np.arange(blocks)[:, None], one << (end % 64).astype(np.uint64), np.uint64(0))
    rise, fall = np.full((blocks, len(pairs)), ~np.uint64(0)), np.zeros((blocks, len(pairs)), np.uint64)
    distance = sizes[0].copy()
    for column in range(int(sizes[1].max())):
        n = int(np.searchsorted(-sizes[1], -column))  # pairs whose second text goes on
        letter = others[begin[:n] + column]
        up_in, down_in = np.ones(n, np.uint64), np.zeros(n, np.uint64)
        for block in range(blocks):
            same, up, down = masks[block, letter, np.arange(n)], rise[block, :n], fall[block, :n]
            level = same | down
            same |= down_in
            across = (((same & up) + up) ^ up) | same
            higher, lower = down | ~(across | up), up & across
            distance[:n] += ((higher & final[block, :n]) != 0).astype(np.int64) - ((lower & final[block, :n]) != 0)
            up_out, down_out = higher >> np.uint64(63), lower >> np.uint64(63)
            higher, lower = higher << one | up_in, lower << one | down_in
            rise[block, :n], fall[block, :n] = lower | ~(level | higher), higher & level
            up_in, down_in = up_out, down_out
    result = np.zeros(len(pairs), np.int64)
    result[order] = np.where(sizes[0] == 0, sizes[1], distance)
    return result


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (src, dst) whose ``texts`` (node, line) have the edit ``similarity``."""

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            one, other = frame["one"], frame["other"]
            longer = np.maximum(one.str.len(), other.str.len()).to_numpy(np.int64)
            most = np.array([most_edits(n, similarity) for n in longer.tolist()], np.int64)
            near = np.array([few_words_changed(*x) for x in zip(one, other, most.tolist())], bool)
            yield frame.loc[near, ["src", "dst"]]
            left = np.flatnonzero(~near & (np.abs(one.str.len() - other.str.len()).to_numpy(np.int64) <= most))
            order = left[np.argsort(longer[left], kind="stable")]
            for alike in np.split(order, np.flatnonzero(np.diff(np.frexp(longer[order])[1])) + 1):
                for start in range(0, len(alike), 1024):
                    part = alike[start : start + 1024]
                    texts = [*zip(one.iloc[part], other.iloc[part])]
                    if len(part) > longer[part[-1]] // 4:
                        near = edit_distances(texts) <= most[part]
                    else:  # few pairs of long lines are faster one by one
                        near = np.array([within_distance(a, b, k) for (a, b), k in zip(texts, most[part].tolist())], bool)
                    yield frame.iloc[part[near]][["src", "dst"]]

    tasks = pairs.count() // 8000 + 1  # a stated number, since few bytes can mean many comparisons
    one = texts.select(F.col("node").alias("src"), F.col("line").alias("one"))
    other = texts.select(F.col("node").alias("dst"), F.col("line").alias("other"))
    both = pairs.join(one, "src").repartition(tasks, "dst").join(other, "dst")
    return both.select("src", "dst", "one", "other").mapInPandas(confirm, "src long, dst long")


def _bytes(name: str) -> Column:
    """A long as 8 bytes."""
    return F.unhex(F.lpad(F.hex(name), 16, "0"))


def _lines_together(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """All lines of the texts, about TOGETHER letters at a time: number of the text, place in it, line."""
    for start in range(0, len(texts), 256):
        parts = [text.split("\n") for text in texts.iloc[start : start + 256]]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        text = np.repeat(np.arange(start, start + len(parts)), counts)
        at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        raw = [line for lines in parts for line in lines]
        share = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw))) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(raw)]
        for i, j in zip(cuts, cuts[1:]):
            yield text[i:j], at[i:j], raw[i:j]


def _with_fingerprints(similarity: float):
    """Take texts apart into lines with their fingerprints; the few short lines keep their words."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row, doc_id = frame["row"].to_numpy(), frame["doc_id"].astype("Int64").array
            for text, at, raw in _lines_together(frame["text"]):
                lines = Lines(raw)
                keys, sketches, more = fingerprints(lines, similarity)
                least = lines.length - ((1 - similarity) * lines.length + 1e-9).astype(int)
                short = np.full(len(lines.line), None, object)
                for i in np.flatnonzero((lines.words <= SKETCHED_WORDS + 1) | (least <= SHORT)):
                    short[i] = lines.plain(i)
                text = text[lines.line]
                yield pd.DataFrame({
                    "row": row[text], "doc_id": doc_id[text], "at": at[lines.line],
                    "node": lines.node, "short": pd.Series(short, dtype="object"), "sketch": sketches, "more": more, "keys": keys,
                })

    return add


def _dealt_keys(parts: int):
    """Pack the keys and nodes of many lines by ``part``, so that equal keys meet in one.

    Of a key that very many lines of a batch share, most go to other parts as ``shared``: it is
    known already that they are not alone, and no part gets too large.
    """

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.drop_duplicates("node")
            key = _unpacked(b"".join(frame["keys"]))
            node = np.repeat(frame["node"].to_numpy(np.int64), frame["keys"].str.len().to_numpy(np.int64) // KEY_BYTES)
            order = np.argsort(key, kind="stable")
            key, node = key[order], node[order]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            place = np.arange(len(key)) - np.repeat(starts, np.diff(np.r_[starts, len(key)]))
            shared = place >= OFTEN
            part = np.where(shared, (node >> 7) % parts, key % parts) * 2 + shared
            order = np.argsort(part, kind="stable")
            key, node, part = key[order], node[order], part[order]
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
            stops = np.r_[cuts[1:], len(part)]
            yield pd.DataFrame({
                "part": part[cuts] // 2,
                "shared": part[cuts] % 2 == 1,
                "keys": [_packed(key[i:j]) for i, j in zip(cuts, stops)],
                "nodes": [node[i:j].tobytes() for i, j in zip(cuts, stops)],
            })

    return deal


def _shared_keys(frame: pd.DataFrame) -> pd.DataFrame:
    """Lines (``node``) of the keys (``grp``) that more than one different line has."""
    found = []
    for shared, rows in frame.groupby("shared"):
        key, node = _unpacked(b"".join(rows["keys"])), np.frombuffer(b"".join(rows["nodes"]), np.int64)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
        key, node = key[new], node[new]
        same = key[1:] == key[:-1]
        more = np.r_[False, same] | np.r_[same, False] | shared
        found.append(pd.DataFrame({"grp": key[more], "node": node[more]}))
    return pd.concat(found)


def lines_by_key(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines (``node`` and sketch) of each key (``grp``) that different lines share.

    ``lines`` has ``node`` and ``keys``; copies do no harm. ``distinct`` has the ``sketch`` of each node.
    """
    parts = int((lines.agg(F.sum(F.length("keys"))).first()[0] or 0) // (5 << 20)) + 8
    members = (
        lines.select("node", "keys")
        .mapInPandas(_dealt_keys(parts), "part long, shared boolean, keys binary, nodes binary")
        .groupBy("part")
        .applyInPandas(_shared_keys, "grp long, node long")
    )
    return stage(members.distinct().join(distinct.select("node", "sketch", "more"), "node"), "sketched_members")


def pairs_by_key(members: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Different pairs (src, dst) that ``compare`` finds among the lines of each key.

    Buckets that are large are compared in pieces, so no task holds a whole one.
    """
    sizes = members.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
    work = sizes.agg(F.sum(F.col("n") * (F.col("n") / 40_000_000 + F.ceil(F.col("n") / BUCKET_BLOCK) / 200_000))).first()[0]
    bins = int(work or 0) + 1
    found = (
        meeting_blocks(members, sizes, BUCKET_BLOCK)
        .withColumn("bucket", F.xxhash64("grp", "p", "q"))
        .drop("grp", "p", "q")
        .withColumn("bin", F.pmod("bucket", F.lit(bins)))
        .repartition(bins, "bin")
        .groupBy("bin")
        .applyInPandas(compare, "src long, dst long")
    )
    return stage(found.distinct(), "close_pairs")


def short_links(lines: DataFrame, similarity: float) -> DataFrame:
    """Links (src, dst) between similar lines of few words or letters (``short``).

    Where the shorter line has up to SHORT letters, none is left out. Others are found if up to two
    words of each make the difference.
    """

    def keys(texts: pd.Series) -> pd.Series:
        words = (_without_words(text.encode("utf-8", "replace").split(), 2) for text in texts)
        return pd.Series([[*piece_keys(text, similarity), *(k >> 1 for k in w)] for text, w in zip(texts, words)], dtype="object")

    keys.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    short = lines.where("short IS NOT NULL").groupBy("node").agg(F.min("short").alias("line"), F.min("sketch").alias("sketch"))
    # Sketches are not compared here, except for the length.
    order = F.concat(F.substring(_bytes("sketch"), 1, 1), F.unhex(F.lit("0" * 14)))
    members = short.select(
        "node", F.concat(order, F.encode("line", "utf-8")).alias("payload"), F.explode(F.pandas_udf(keys, "array<long>")("line")).alias("grp")
    )
    shared = members.groupBy("grp").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    return link_within_groups(members.join(shared.select("grp"), "grp"), edit_links(similarity))


def _texts(whole: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words (``line``) of the ``wanted`` lines (node, row, at) of documents."""
    maybe_wanted = maybe_among(wanted.select(F.col("row").bitwiseXOR(F.col("at").cast("long")).alias("spot"))).func

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row = frame["row"].to_numpy()
            for text, at, raw in _lines_together(frame["text"]):
                found = np.flatnonzero(maybe_wanted(pd.Series(row[text] ^ at)))
                lines = Lines([raw[i] for i in found])
                found = found[lines.line]
                plain = [lines.plain(i) for i in range(len(found))]
                yield pd.DataFrame({"row": row[text[found]], "at": at[found], "line": pd.Series(plain, dtype="object")})

    found = whole.select("row", "text").mapInPandas(cut, "row long, at int, line string")
    return found.join(wanted, ["row", "at"]).select("node", "line").dropDuplicates(["node"])


def dedupe_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one line of each group of equal or similar lines of the whole corpus.

    Lines are compared in lower case by their letters and digits; lines without any are left
    alone. Near copies are those of edit ``similarity`` or more, whatever their length. The first occurrence by doc_id and line stays, as it was written.

    Returns ``documents`` with the new ``text`` and ``lines_removed``, which replaces a column of
    that name. A null text stays null. Rows equal in doc_id and text keep the same lines.
    """
    row = F.xxhash64("doc_id", "text")
    whole = documents.where("text IS NOT NULL").select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stage(
        whole.mapInPandas(_with_fingerprints(similarity), "row long, doc_id long, at int, node long, short string, sketch long, more long, keys binary"),
        "lines",
    )
    place = F.struct("doc_id", "row", "at")
    distinct = stage(
        lines.select("node", "sketch", "more", place.alias("place"))
        .groupBy("node")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"), F.min("sketch").alias("sketch"), F.min("more").alias("more")),
        "distinct_lines",
    )
    members = lines_by_key(lines, distinct)
    pairs = pairs_by_key(members, close_fingerprints)
    close = pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).distinct()
    wanted = stage(distinct.join(close, "node").select("node", "first.row", "first.at"), "wanted_lines")
    # The texts are taken from the documents again, which spares writing those of all lines.
    texts = stage(_texts(whole, wanted), "texts")
    similar = stage(similar_pairs(pairs, texts, similarity), "similar_pairs")
    # Some of those pairs are not similar, so lines that are still apart are compared with all that they met.
    labels = connected_components(similar).withColumnRenamed("component", "label")
    apart = members.join(wanted.select("node"), "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    others = pairs_by_key(apart, unconnected_fingerprints).join(pairs, ["src", "dst"], "left_anti")
    links = similar.union(similar_pairs(others, texts, similarity)).union(short_links(lines, similarity))
    groups = connected_components(links)
    grouped = distinct.join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node"))
    heads = grouped.groupBy("grp").agg(F.min("first").alias("head"), F.sum("n").alias("total")).where("total > 1")
    repeated = grouped.select("node", "grp").join(heads, "grp").select("node", "head")
    dropped = (
        lines.select("node", "row", "at", place.alias("place"))
        .join(repeated, "node")
        .where(~F.col("place").eqNullSafe(F.col("head")))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.collect_set("at").alias("_dropped"))
    )
    everything = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(everything) - 1), F.col("_dropped"))
    # The inner function binds the split text once, instead of splitting it anew for each line.
    rebuilt = F.transform(F.array(everything), lambda all_: F.array_join(F.transform(kept, lambda i: all_[i]), "\n"))[0]
    columns = [c for c in documents.columns if c != "lines_removed"]
    dropped = stage(dropped, "dropped_lines")
    keyed = documents.select(*columns, row.alias("_row"))
    touched = maybe_among(dropped.select("_row"))("_row")
    changed = (
        keyed.where(touched)
        .join(dropped, "_row", "left")
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rebuilt))
        .select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias("lines_removed"))
    )
    return changed.union(keyed.where(~touched).select(*columns, F.lit(0).alias("lines_removed")))
