"""Toxic texts by compression distance: which of two dictionaries explains the words better?

Two zstandard dictionaries are trained, one on words typical of toxic texts, one on all
other words. A window of text is compressed with either; the bytes that the toxic dictionary
saves are the window's evidence. A window holds one word with its word boundaries, written as
character trigrams of four hashed bytes each: three letters that a dictionary doesn't know
then cost four bytes, while a known run costs a single reference, so even one short word
shows, and so does a new word with a known stem. Windows of several words would drown it.

Training counts a word once per word before it. Copies of a text repeat their word pairs, so
a word doesn't seem typical only because its text was copied. How much evidence each number of
saved bytes is gets calibrated on other labelled texts. A text is judged by the sum over all its
words or over its worst stretch, whichever is more, so an abusive paragraph counts however long
the text around it is. As one of many stretches may look bad by chance, the logarithm of their
number is taken off. The final score is calibrated too: 0.7 and more means toxic.

A null text counts as empty; texts without words get the score of no evidence. Rows are scored
one by one, whole; repeated rows stay. Only the id and text columns are read, so other columns
may have any name.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each kind that training reads at most.
TRAINING_TOXIC, TRAINING_ORDINARY = 3_000, 6_000
#: A typical word has this many times the share of word pairs that it has in ordinary texts, and at least so many pairs.
TYPICAL_RATIO, TYPICAL_PAIRS = 10, 5
TOXIC_BYTES, ORDINARY_BYTES = 16 << 10, 110 << 10
#: Saved bytes are counted from -LIMIT to LIMIT.
LIMIT = 20
#: A text's evidence counts from -CLEAR to CLEAR: beyond that, more of it says nothing new.
CLEAR = 12.0
THRESHOLD = 0.7
#: Words in a stretch; one begins at every word.
STRETCH = 300
#: Words that a worker remembers with their saved bytes.
REMEMBERED = 700_000

WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray  # of a word, by saved bytes + LIMIT
    slope: float
    offset: float


def window(word: str) -> bytes:
    padded = f" {word} ".encode("utf-16-le")
    return b"".join([zlib.crc32(padded[i : i + 6]).to_bytes(4, "little") for i in range(0, len(padded) - 4, 2)])


def compressor(dictionary: bytes):
    bare = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(compression_params=bare)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=bare).compress


class SavedBytes(dict):
    """For a word, by how many bytes the toxic dictionary's output is shorter, plus LIMIT."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)

    def __missing__(self, word: str) -> int:
        data = window(word)
        saved = len(self.ordinary(data)) - len(self.toxic(data))
        at = min(LIMIT, max(-LIMIT, saved)) + LIMIT
        if len(self) < REMEMBERED:
            self[word] = at
        return at

    def of(self, text: str | None) -> np.ndarray:
        """The value of each of the text's words."""
        return np.array(list(map(self.__getitem__, WORD.findall(text.lower()))) if text else [], np.int64)


def weigh(saved: np.ndarray, evidence: np.ndarray) -> float:
    """The evidence of all words or of the worst stretch of them, whichever is more."""
    sums = np.cumsum(np.append(0.0, evidence[saved]))
    most = sums[-1]
    if len(saved) > STRETCH:
        most = max(most, (sums[STRETCH:] - sums[:-STRETCH]).max() - np.log(len(saved) / STRETCH))
    return min(CLEAR, max(-CLEAR, float(most)))


def word_pairs(texts: list[str]) -> Counter:
    """For each word, the number of different words before it."""
    pairs = set()
    for text in texts:
        words = WORD.findall(text.lower())
        pairs.update(zip(["", *words], words))
    return Counter(word for _, word in pairs)


def trained(words: Counter, size: int) -> bytes:
    """A dictionary of at most ``size`` bytes from the words' windows, frequent ones more often."""
    samples = [window(w) for w, n in sorted(words.items()) for _ in range(min(n, 20))]
    order = np.random.default_rng(0).permutation(len(samples))[:300_000]
    try:
        return zstandard.train_dictionary(size, [samples[i] for i in order], k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: all of them are the dictionary
        return b"".join(samples)[-size:] or b" " * 8


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with targets drawn in from 0 and 1 so that it stays finite."""
    n = max(1, y.sum()), max(1, (1 - y).sum())
    target = np.where(y > 0, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    weight = np.where(y > 0, 0.5 / n[0], 0.5 / n[1])
    scale = x.std() + 1e-9
    a = np.array([1.0, 0.0])
    rows = np.stack([x / scale, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ rows, -30, 30)))
        curve = (rows * (weight * p * (1 - p))) @ rows.T + 1e-4 * np.eye(2)
        a = a + np.linalg.solve(curve, rows @ (weight * (target - p)) - 1e-4 * a)
    return float(a[0] / scale), float(a[1])


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, calibration from the rest."""
    parts = [[[t for i, t in enumerate(texts) if (i % 3 == 0) == held] for held in (False, True)] for texts in (toxic, ordinary)]
    bad, good = (word_pairs(p[0]) for p in parts)
    rate = max(1, bad.total()) / max(1, good.total())
    typical = Counter({w: n for w, n in bad.items() if n >= TYPICAL_PAIRS and n >= TYPICAL_RATIO * rate * (good[w] + 0.5)})
    rest = Counter({w: n for w, n in good.items() if n > 2 and w not in typical})
    dictionaries = trained(typical, TOXIC_BYTES), trained(rest, ORDINARY_BYTES)
    saved = SavedBytes(*dictionaries)
    found = [[saved.of(t) for t in p[1]] for p in parts]
    counts = [sum((np.bincount(f, minlength=2 * LIMIT + 1) for f in texts), np.zeros(2 * LIMIT + 1)) for texts in found]
    shares = [(c + 1) / (c.sum() + 2 * LIMIT + 1) for c in counts]
    evidence = np.log(shares[0] / shares[1])
    sums = np.array([weigh(f, evidence) for texts in found for f in texts])
    return ToxicityModel(*dictionaries, evidence, *fit_curve(sums, np.repeat([1.0, 0.0], [len(texts) for texts in found])))


def sample_texts(docs: DataFrame, labels: DataFrame, toxic: int, most: int, id_col: str, text_col: str) -> list[str]:
    """Texts of at most ``most`` rows with this label, chosen by a hash of the id."""
    chosen = labels.where(F.col("toxic") == toxic).select(id_col).distinct().orderBy(F.xxhash64(id_col)).limit(most)
    found = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # at most ``most`` ids
    return [r[1] for r in sorted(found.collect(), key=lambda r: r[0]) if r[1]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on the texts whose ids ``labels`` marks with ``toxic`` 1 or 0."""
    return train(sample_texts(docs, labels, 1, TRAINING_TOXIC, id_col, text_col),
                 sample_texts(docs, labels, 0, TRAINING_ORDINARY, id_col, text_col))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """A column with the score, 0 to 1, of each whole text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        toxic, ordinary, evidence, slope, offset = shared.value
        saved = SavedBytes(toxic, ordinary)
        for texts in batches:
            sums = np.array([weigh(saved.of(t), evidence) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * sums + offset, -30, 30))))

    return score(F.col(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row."""
    scored = docs.select(F.col(id_col), toxicity_score(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
