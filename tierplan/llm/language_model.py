"""Language-model scores with a hashed maximum-entropy model.

The probability of a word is that of its class, given the words before, times that of the word
within its class. Words fall into hashed symbols by their ending, and symbols into classes by
the company they keep. The class is predicted by a maximum-entropy model over hashed features of
the history: the word before, words further back (skips), and the pair of the last two. Tasks
train on their share of the texts and their updates are averaged. Counts of all words of the
corpus give the rest, so what is learnt grows with the corpus; only tables of a fixed size are
sent to the tasks, and rare words meet their counts in a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import stage, words_together

SYMBOLS = 4096
CLASSES = 16
CONTEXTS = 256
#: Places in the history that have a weight table; the last table is for the pair of the first two.
SKIPS = (1, 2, 3)
#: At most so many of the most frequent tokens have their counts sent to every task (5 MB).
COMMON = 300_000

_END, _START = 0, 1
_ROWS = SYMBOLS * (len(SKIPS) + 1)


def _token_values(texts: list[str]) -> np.ndarray:
    """Each word's token: its symbol in the low bits, a hash of the word in the others."""
    words = [text.encode() for text in texts]
    endings = (word.rstrip(b".,;:!?")[-4:] or word[-4:] for word in words)
    symbols = 2 + np.fromiter(map(zlib.crc32, endings), np.int64, len(words)) % (SYMBOLS - 2)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return hashes & ~(SYMBOLS - 1) | symbols


def tokens_of(texts: pd.Series) -> Iterator[np.ndarray]:
    """Tokens of each text: its words, then one end."""
    for words, places, counts in words_together(texts):
        tokens = np.full(len(places) + len(counts), _END, np.int64)
        tokens[np.arange(len(places)) + np.repeat(np.arange(len(counts)), counts)] = _token_values(words)[places]
        yield from np.split(tokens, np.cumsum(counts + 1)[:-1])


def _histories(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all tokens and, per token, the rows of its features in the weight table."""
    deepest = max(SKIPS)
    padded = np.concatenate([part for t in texts for part in (np.full(deepest, _START), t)])
    symbols = padded & (SYMBOLS - 1)
    real = np.concatenate([np.r_[np.zeros(deepest, bool), np.ones(len(t), bool)] for t in texts])
    at = np.flatnonzero(real)
    rows = [symbols[at - skip] + i * SYMBOLS for i, skip in enumerate(SKIPS)]
    pair = (symbols[at - 1] * 40503 + symbols[at - 2] * 30011) % SYMBOLS + len(SKIPS) * SYMBOLS
    return symbols[at], np.stack([*rows, pair])


def _class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log chance of every class for each history."""
    sums = weights[rows[0]]
    for more in rows[1:]:
        sums += weights[more]
    sums -= sums.max(axis=1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(axis=1, keepdims=True))


def _batches(frames: Iterator[pd.DataFrame], size: int = 30_000) -> Iterator[list[np.ndarray]]:
    """Texts as tokens, some thousands of tokens at a time; a long text is cut into several."""
    batch, n = [], 0
    for frame in frames:
        for tokens in tokens_of(frame["text"]):
            for start in range(0, len(tokens), size):
                batch.append(tokens[start : start + size])
                n += len(batch[-1])
                if n >= size:
                    yield batch
                    batch, n = [], 0
    if batch:
        yield batch


def _summed(parts: DataFrame) -> np.ndarray:
    """Add up the equally long tables that tasks return as ``part`` and ``sums`` (float32 bytes).

    Sums are formed in two steps, so no task holds those of all others.
    """

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(s, np.float32) for s in frame["sums"]], axis=0, dtype=np.float32)
        return pd.DataFrame({"part": frame["part"][:1], "sums": [total.tobytes()]})

    schema = "part int, sums binary"
    some = parts.groupBy("part", F.pmod("task", F.lit(32)).alias("some")).applyInPandas(add, schema)
    rows = some.groupBy("part").applyInPandas(add, schema).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r.sums, np.float32) for r in rows]) if rows else np.zeros(0, np.float32)


def _split(table: np.ndarray, parts: int = 16) -> pd.DataFrame:
    pieces = np.split(table.astype(np.float32).ravel(), parts)
    task = int(xxhash.xxh3_64_intdigest(table.tobytes()) >> 2)
    return pd.DataFrame({"part": np.arange(parts, dtype=np.int32), "task": task, "sums": [p.tobytes() for p in pieces]})


_PARTS = "part int, task long, sums binary"


def _word_counts(frames: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Counts of the different tokens in every some millions of tokens."""
    waiting, n = [], 0
    for frame in frames:
        for tokens in tokens_of(frame["text"]):
            waiting.append(tokens)
            n += len(tokens)
            if n >= size:
                yield pd.DataFrame(dict(zip(("token", "n"), np.unique(np.concatenate(waiting), return_counts=True))))
                waiting, n = [], 0
    if waiting:
        yield pd.DataFrame(dict(zip(("token", "n"), np.unique(np.concatenate(waiting), return_counts=True))))


def _common_tokens(counts: DataFrame) -> pd.DataFrame:
    """The most frequent tokens, at most COMMON: all whose count reaches a level.

    The level comes from how many tokens there are of each order of count, so only the tokens
    wanted leave their tasks.
    """
    level = F.floor(F.log2("n") * 8)
    room, lowest = COMMON, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    wanted = counts.where(level >= lowest) if lowest is not None else counts.limit(0)
    return wanted.toArrow().to_pandas().sort_values("token")


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each symbol follows the (folded) symbols before it."""
    table = np.zeros(SYMBOLS * CONTEXTS)
    for batch in _batches(frames):
        symbols, rows = _histories(batch)
        for before in (rows[0], rows[1] - SYMBOLS):
            table += np.bincount(symbols * CONTEXTS + before % CONTEXTS, minlength=len(table))
    yield _split(table)


def cluster_symbols(table: np.ndarray, turns: int = 25) -> np.ndarray:
    """Group symbols into CLASSES by their neighbours: k-means on square roots of shares."""
    totals = table.sum(axis=1)
    points = np.sqrt(table / np.maximum(totals, 1)[:, None])
    centres = points[[int(totals.argmax())]]
    while len(centres) < CLASSES:  # start from frequent symbols that are far apart
        distance = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[int((distance * np.sqrt(totals)).argmax())]])
    group = np.zeros(len(points), int)
    for _ in range(turns):
        group = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for c in range(CLASSES):
            own = group == c
            if totals[own].sum():
                centres[c] = np.average(points[own], axis=0, weights=totals[own])
    return group


def _trainer(weights: np.ndarray, classes: np.ndarray, rate: float = 0.3):
    """Gradient updates over a task's texts; returns its weights times its number of tokens."""

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, seen, squares = weights.copy(), 0, np.full((_ROWS, CLASSES), 1e-2, np.float32)
        for batch in _batches(frames):
            symbols, rows = _histories(batch)
            slope = -np.exp(_class_chances(own, rows))
            slope[np.arange(len(symbols)), classes[symbols]] += 1
            for feature in rows:
                order = np.argsort(feature, kind="stable")
                used, first = np.unique(feature[order], return_index=True)
                step = np.add.reduceat(slope[order], first, axis=0)
                squares[used] += step**2
                own[used] += rate * step / np.sqrt(squares[used])
            seen += len(symbols)
        yield _split(np.append(own * np.float32(seen), np.full(16, seen, np.float32)))  # the count goes last

    return train


@dataclass
class LanguageModel:
    """Tables of a fixed size, and the counts of all tokens as a written table."""

    weights: np.ndarray
    classes: np.ndarray
    class_size: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    counts: DataFrame
    tokens: int
    distinct: int


def fit_language_model(texts: DataFrame, rounds: int = 2) -> LanguageModel:
    """Learn from every text of the column ``text``; each training round takes its own part."""
    counts = stage(
        texts.select("text").mapInPandas(_word_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")),
        "token_counts",
    )
    by_symbol = counts.groupBy(F.col("token").bitwiseAND(F.lit(SYMBOLS - 1)).alias("s")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")
    ).toPandas()
    table = _summed(texts.select("text").mapInPandas(_neighbours, _PARTS))
    classes = cluster_symbols(table.reshape(SYMBOLS, CONTEXTS).astype(float)) if len(table) else np.zeros(SYMBOLS, int)
    size = np.zeros(CLASSES)
    np.add.at(size, classes[by_symbol["s"].to_numpy(int)], (by_symbol["n"] + 0.5 * by_symbol["v"]).to_numpy(float))
    weights = np.zeros((_ROWS, CLASSES), np.float32)
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for turn in range(rounds):
        total = _summed(texts.select("text").where(F.coalesce(part, F.lit(0)) == turn).mapInPandas(_trainer(weights, classes), _PARTS))
        if len(total) and total[-1] > 0:
            weights = (total[:-16] / total[-1]).reshape(_ROWS, CLASSES)
    common = _common_tokens(counts)
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    return LanguageModel(
        weights, classes, size + 0.5, common["token"].to_numpy(np.int64), common["n"].to_numpy(np.int64),
        counts, int(totals[0] or 0), int(totals[1]),
    )


def score_texts(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Log10 probabilities of each whole text; null counts as empty.

    Returns the columns ``keep`` of ``documents`` and ``n_tokens``, ``n_known`` (tokens that were
    seen in training), ``train_tokens``, ``base_score`` (each token by its count alone) and
    ``score`` (the model).
    """
    weights, classes, sizes = model.weights, model.classes, np.log10(model.class_size)
    common, log_counts = model.common, np.log10(model.common_counts + 0.5)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for tokens in tokens_of(frame["text"]):
                chance = 0.0
                for start in range(0, len(tokens), 30_000):
                    symbols, rows = _histories([tokens[start : start + 30_000]])
                    own = classes[symbols]
                    chances = _class_chances(weights, rows)[np.arange(len(own)), own]
                    chance += float(chances.sum(dtype=np.float64)) / math.log(10) - float(sizes[own].sum())
                at = np.minimum(np.searchsorted(common, tokens), max(len(common) - 1, 0))
                known = common[at] == tokens if len(common) else np.zeros(len(tokens), bool)
                out.append((len(tokens), int(known.sum()), float(log_counts[at[known]].sum()), chance, tokens[~known]))
            names = ["n_tokens", "known", "logs", "chance", "rare"]
            yield pd.concat([frame[keep], pd.DataFrame(out, columns=names, index=frame.index)], axis=1)

    fields = ", ".join(f"`{name}` {kind}" for name, kind in documents.select(*keep).dtypes)
    scored = stage(
        documents.select(*keep, "text")
        .mapInPandas(score, f"{fields}, n_tokens long, known long, logs double, chance double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    unseen = math.log10(0.5)
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.coalesce(F.log10(F.col("n") + 0.5), F.lit(unseen))).alias("rest"))
    )
    whole = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    logs = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("chance")).alias("score"),
    )
