"""Toxicity scores by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. Each word of a
document is a window: it is compressed with either dictionary, and the bytes that the toxic
one saves tell how much the word looks like toxic text. Because a dictionary matches parts of
words too, unseen forms of a known stem still count. Thresholds on the saved bytes are
calibrated by logistic regression on the labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.llm.common import Memo, remembered, words_of

#: Savings in bytes from which a window counts; each threshold gives two measurements.
THRESHOLDS = (1, 2, 3, 4, 5)
LEVEL = 13
GRAM = 5
WORD_BYTES = 64


def _frame(word: bytes) -> bytes:
    """A word as a window: repeated, since the format stores very short inputs as they are."""
    return b" " + (word + b" ") * 3


def _grams(word: bytes) -> set[bytes]:
    padded = b" " + word[:WORD_BYTES] + b" "
    return {padded[i : i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}


def _pieces(text: str | None) -> Iterator[bytes]:
    """The words of a text; a very long one, such as encoded data, is cut into several."""
    for word in words_of(text):
        if len(word) <= WORD_BYTES:
            yield word
        else:
            yield from (word[i : i + WORD_BYTES] for i in range(0, len(word), WORD_BYTES))


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the calibrated weights; a few tens of kilobytes."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def scorer(self) -> "ToxicityScorer":
        return ToxicityScorer(self)


class ToxicityScorer:
    """Scores texts with one model; remembers the savings of words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.weights = np.array(model.weights)
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, min_match=3
        )

        def compressor(content: bytes):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress

        plain = zstandard.ZstdCompressor(compression_params=params).compress
        ordinary, toxic = compressor(model.ordinary), compressor(model.toxic)

        def saved(word: bytes) -> int:
            # A far match can cost more than the letters, so no dictionary may do worse than none.
            window = _frame(word)
            alone = len(plain(window))
            return min(alone, len(ordinary(window))) - min(alone, len(toxic(window)))

        self.saved = Memo(saved)

    def measure(self, text: str | None) -> np.ndarray:
        """1, the log length, and for each threshold the share of windows beyond it and how many
        different ones there are."""
        windows = Counter(_pieces(text))
        saved = np.array([self.saved[word] for word in windows])
        times = np.array(list(windows.values()))
        n = max(int(times.sum()), 1)
        shares = [10 * float(times[saved >= t].sum()) / n for t in THRESHOLDS]
        kinds = [math.log1p(int((saved >= t).sum())) for t in THRESHOLDS]
        return np.array([1.0, math.log(n), *shares, *kinds])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.measure(text) @ self.weights, -30, 30))))


def _distinctive(toxic: list[str], ordinary: list[str]) -> tuple[list[bytes], list[bytes]]:
    """Training windows of both dictionaries.

    Toxic documents are mostly ordinary text too, so the toxic windows are the words that hold
    letter groups found far more often in toxic documents than in the others.
    """
    words, grams = [Counter(), Counter()], [Counter(), Counter()]
    split = Memo(_grams)
    for kind, texts in enumerate((ordinary, toxic)):
        for text in texts:
            own = set(_pieces(text))
            words[kind].update(own)
            grams[kind].update(set().union(*map(split.__getitem__, own)))
    n0, n1 = max(len(ordinary), 1), max(len(toxic), 1)

    def weight(gram: bytes) -> float:
        a, b = grams[1][gram], grams[0][gram]
        p = (a + b) / (n0 + n1)
        return (a / n1 - b / n0) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1) + 1e-12)

    marked = {gram for gram, n in grams[1].items() if n >= 3 and weight(gram) >= 8}
    picked = [
        word
        for word, n in sorted(words[1].items())
        if len(marked & split[word]) >= 2 and n / n1 > 3 * (words[0][word] + 0.5) / n0
        for _ in range(min(n, 50))
    ]
    plain = [word for word, n in sorted(words[0].items()) for _ in range(min(n, 20))]
    return picked, plain


def _dictionary(words: list[bytes], size: int, seed: int) -> bytes:
    """Train a dictionary on words in random order, eight to a sample."""
    order = np.random.default_rng(seed).permutation(len(words))[:300_000]
    samples = [b"".join(b" " + words[i] + b" " for i in order[k : k + 8]) for k in range(0, len(order), 8)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: the text itself is the dictionary
        return b"".join(samples)[-size:] or b" " * 8


def fit_toxicity(examples: Iterable[tuple[str | None, int]], rounds: int = 30) -> ToxicityModel:
    """Train both dictionaries and the thresholds on (text, label) pairs; label 1 is toxic."""
    examples = sorted((text or "", int(label)) for text, label in examples)
    toxic = [t for t, label in examples if label == 1]
    ordinary = [t for t, label in examples if label != 1]
    picked, plain = _distinctive(toxic, ordinary)
    width = 2 + 2 * len(THRESHOLDS)
    model = ToxicityModel(_dictionary(plain, 14_336, 1), _dictionary(picked, 2_048, 2), (0.0,) * width)
    # Ordinary words that look toxic at first join the ordinary dictionary, the commonest last.
    saved = model.scorer().saved
    alarms = sorted((n, word) for word, n in Counter(plain).items() if n >= 5 and saved[word] > 0)
    taught = b"".join(b" " + word + b" " for _, word in alarms)[-2_048:]
    model = ToxicityModel(model.ordinary + taught, model.toxic, model.weights)
    labels = np.array([label for _, label in examples], float)
    if not 0 < labels.sum() < len(labels):  # one kind only, or nothing: a constant score
        weights = np.zeros(width)
        weights[0] = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)) if len(labels) else -1.0
        return ToxicityModel(model.ordinary, model.toxic, tuple(weights))
    scorer = model.scorer()
    x = np.array([scorer.measure(text) for text, _ in examples])
    weights = np.zeros(width)
    for _ in range(rounds):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(width)
        weights = weights + np.linalg.solve(curve, slope)
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights.tolist()))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = 3000, max_chars: int = 20_000) -> list:
    """(text, label) of at most ``per_label`` toxic and as many ordinary labelled documents.

    The draw goes by a hash of the id, so it is the same on every run. Texts beyond
    ``max_chars`` characters are left out of the sample, which bounds its size.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    fitting = documents.where(F.length("text") <= max_chars).select("doc_id")
    usable = labels.join(fitting, "doc_id", "left_semi")
    drawn = None
    for value in (0, 1):
        part = usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        drawn = part if drawn is None else drawn.union(part)
    ids = drawn.collect()
    wanted = documents.sparkSession.createDataFrame(ids or [(None, None)], "doc_id long, toxic int")
    rows = documents.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    return [(r.text, r.toxic) for r in rows.select("text", "toxic").collect()]


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the toxicity (0 to 1) of each whole text as ``column``, replacing one of that name.

    Null and empty texts get the score of a text without words. Nothing but the text counts.
    """
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = remembered(model, model.scorer).score
        for texts in batches:
            yield pd.Series([score(text) for text in texts], dtype="float64")

    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return documents.withColumn(column, F.pandas_udf(scores, "double")("text"))
