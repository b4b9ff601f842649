"""Language of a text: known words first, then ever shorter character n-grams.

Training counts the words of labelled texts per language. A word that training saw scores
by its log frequency in each language. An unseen word scores by the longest of its
character n-grams that training saw: five characters, then four, and so on down to single
ones. A text's languages are ranked by the sum over its words.

A text that is null or has no letters is ``und`` with score 0. Rows are judged one by one,
whole; repeated rows stay. Only the id and text columns are read, so other columns may have
any name. Languages with equal sums rank by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that training reads at most, spread over the table by a hash of their id.
TRAINING_TEXTS = 4_000
#: Words and n-grams that a model keeps at most, the most frequent first.
KNOWN = 200_000
LONGEST_GRAM = 5
#: Unseen words that a worker remembers with their scores.
REMEMBERED = 500_000
#: Words scored at a time.
BLOCK = 50_000

WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def grams(word: str, n: int) -> list[str]:
    """Its n-grams, with a space before and after the word."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def log_frequencies(counts: dict[str, Counter], most: int) -> dict[str, np.ndarray]:
    """For each entry its smoothed log frequency in every language."""
    total = Counter()
    for c in counts.values():
        total.update(c)
    kept = [x for x, n in total.most_common(most) if n > 1]
    table = np.array([[counts[lang][x] for lang in counts] for x in kept], float).reshape(len(kept), len(counts)) + 0.5
    return dict(zip(kept, np.log(table / table.sum(axis=0)).astype(np.float32)))


def train(texts: Iterator[tuple[str, str]]) -> LanguageModel:
    """Learn from (text, language) pairs."""
    words: dict[str, Counter] = {}
    for text, lang in texts:
        words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
    words = dict(sorted(words.items()))
    parts = {lang: Counter() for lang in words}
    for lang, counts in words.items():
        for word, times in counts.items():
            for n in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, n):
                    parts[lang][gram] += times
    return LanguageModel(list(words), log_frequencies(words, KNOWN), log_frequencies(parts, KNOWN))


class WordScores(dict):
    """Positions of words in ``table``, whose rows have a word's score in every language."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.gram_at = {gram: i for i, gram in enumerate(model.grams)}
        self.gram_table = np.array(list(model.grams.values()), np.float32)
        self.table = np.zeros((len(model.words) + REMEMBERED + BLOCK, len(model.languages)), np.float32)
        self.forget()

    def forget(self) -> None:
        self.clear()
        for i, (word, scores) in enumerate(self.model.words.items()):
            self[word] = i
            self.table[i] = scores

    def __missing__(self, word: str) -> int:
        found = self[word] = len(self)
        self.table[found] = 0
        for n in range(LONGEST_GRAM, 0, -1):
            known = [at for at in map(self.gram_at.get, grams(word, n)) if at is not None]
            if known:
                self.table[found] = self.gram_table[known].mean(axis=0)
                break
        return found

    def judge(self, text: str | None) -> tuple[str, float]:
        """(language, probability among the languages)."""
        words = WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), BLOCK):
            if len(self) + BLOCK > len(self.table):
                self.forget()
            total += self.table[[self[w] for w in words[i : i + BLOCK]]].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def sample_labelled(docs: DataFrame, id_col: str, lang_col: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows, chosen by a hash of the id."""
    labelled = docs.where(F.col(lang_col).isNotNull())
    share = most / max(1, labelled.count())
    picked = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    return picked.limit(most)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``, learnt from a sample of ``labelled``."""
    sample = sample_labelled(labelled.where(F.col(text_col).isNotNull()), id_col, lang_col, training_texts)
    model = train((r[0], r[1]) for r in sample.select(text_col, lang_col).collect())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(LanguageModel(*shared.value))
        for texts in batches:
            yield pd.DataFrame([scores.judge(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col), judge(F.col(text_col)).alias("found")).select(id_col, "found.lang_pred", "found.score")
