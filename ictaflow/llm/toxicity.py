"""Toxicity classifier that treats mentions of different groups alike."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.labelled import labelled_sample
from ictaflow.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\W_]+")
#: Terms that can stand for each other in a sentence; the last is neutral.
IDENTITIES = (
    ("women", "men", "girls", "boys", "people"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "young"),
    ("black", "white", "asian", "african", "european", "american", "local"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "old", "tall"),
)


def terms(words: set[str]) -> set[str]:
    """Words and their first four and five letters, which inflected forms share."""
    return words.union((w[:4] + "*" for w in words), (w[:5] + "*" for w in words))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms; the score of a text is the logistic of their sum and ``bias``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = terms(set(WORD.findall((text or "").lower()))) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(found)))))


def swapped(found: set[str]) -> Iterator[set[str]]:
    """The terms of a text with each identity word replaced by each other one of its kind."""
    for kind in IDENTITIES:
        for word in found.intersection(kind):
            yield from ((found - terms({word})) | terms({other}) for other in kind if other != word)


def fit_weights(texts: list[set[str]], labels: np.ndarray, vocabulary: list[str], fairness: float, ridge: float) -> ToxicityModel:
    """Logistic regression on the presence of terms, by Newton steps.

    Adds to the loss ``fairness`` times the squared change of the score (before
    the logistic) for every swap of an identity word in a text.
    """
    place = {w: i for i, w in enumerate(vocabulary)}

    def rows(sets: list[set[str]]) -> np.ndarray:
        out = np.zeros((len(sets), len(place) + 1), np.float32)
        out[:, -1] = 1
        for row, words in zip(out, sets):
            row[[place[w] for w in words if w in place]] = 1
        return out

    x = rows(texts)
    penalty = np.eye(x.shape[1]) * ridge
    penalty[-1, -1] = 1e-6
    for words in texts:
        if others := list(swapped(words)):
            change = (rows(others) - rows([words])).astype(float)
            penalty += fairness * change.T @ change / len(others)
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty @ weights
        curve = x.T @ (x * (p * (1 - p)).astype(np.float32)[:, None]) + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(dict(zip(vocabulary, weights[:-1].tolist())), float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, n_terms: int = 400, fairness: float = 10.0,
                 ridge: float = 0.1) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents (``labels``: doc_id, label).

    The ``n_terms`` terms whose presence goes furthest with either label, and
    all identity words, are the inputs. Without labelled documents every text
    scores 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    distinct = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(terms(set(WORD.findall(t.lower()))))), "array<string>")
    rows = labelled_sample(docs, labels, sample).select("label", distinct("text").alias("words")).checkpoint()
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    counts = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).where("n >= 5")
    surprise = F.abs(F.col("toxic") - F.col("n") * toxic) / F.sqrt(F.col("n") * max(toxic * (1 - toxic), 1e-9))
    chosen = [r.word for r in counts.orderBy(F.desc(surprise), "word").limit(n_terms).collect()]
    vocabulary = sorted({*chosen, *(t for kind in IDENTITIES for t in kind)})
    if not n:
        return ToxicityModel({}, 0.0)
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = rows.select("label", F.array_intersect("words", known).alias("words")).toPandas()
    return fit_weights([set(w) for w in found.words], found.label.to_numpy(float), vocabulary, fairness, ridge)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, 0 to 1, of every whole text; null texts score like empty
    ones. An existing column of that name is replaced."""
    score = F.pandas_udf(lambda texts: texts.map(model.score, na_action=None).astype(float), "double")
    return docs.withColumn("score", score(F.col("text").cast("string")))
