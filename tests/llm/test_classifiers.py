"""Classifiers on made-up sentences, checked on documents they have not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ictaflow.llm.quality_model import encode_passages, fit_bags, fit_quality, score_quality
from ictaflow.llm.toxicity import fit_toxicity, fit_weights, score_toxicity, terms


def sentence(draw, n=12):
    return " ".join(draw.choice(["we", "went", "home", "after", "rain", "and", "found", "tea", "ready"]) for _ in range(n))


def test_toxicity_of_unseen_documents(docs_of, odd_docs):
    """Made-up insults mark the toxic documents."""
    draw = random.Random(1)
    rows = [(i, sentence(draw, 200) + (f" you {draw.choice(['grubface', 'grubhead', 'dolt'])} " if i % 4 == 0 else " ") + sentence(draw), "s")
            for i in range(400)]
    docs = docs_of(rows)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = fit_toxicity(docs, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in score_toxicity(docs, model).where("doc_id >= 300").collect())
    odd = score_toxicity(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert {r.score for r in score_toxicity(odd_docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_swaps_lower_the_score_of_neutral_mentions():
    """In these made-up rows most mentions of one group are in toxic texts."""
    sets = [terms({"muslims", "dolt"})] * 30 + [terms({"dolt"})] * 30 + [terms({"muslims", "tea"})] * 2 + [terms({"tea"})] * 60
    labels, words = np.array([1.0] * 60 + [0.0] * 62), ["muslims", "christians", "people", "dolt", "tea"]
    plain, fair = (fit_weights(sets, labels, words, f, 0.1) for f in (0.0, 10.0))
    gap = lambda m: abs(m.weights["muslims"] - m.weights["people"])
    assert gap(fair) < 0.2 * gap(plain) and fair.score("muslims drink tea") < plain.score("muslims drink tea") < 0.5
    assert fair.score("you dolt") > 0.5


def test_attention_gradient_matches_differences():
    draw = np.random.default_rng(2)
    bags = [draw.normal(size=(n, 12)) for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = fit_bags(bags, labels, hidden=3, steps=1)
    x, starts = np.concatenate(bags), np.array([0, 1, 4])

    def loss():
        p = model.forward(x, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    slopes = model.slopes(model.forward(x, starts), labels)
    for name in ("E", "V", "U", "w", "c"):
        weights = model.weights[name]
        at = (0,) * weights.ndim
        weights[at] += 1e-6
        high = loss()
        weights[at] -= 2e-6
        assert abs((high - loss()) / 2e-6 - slopes[name][at]) < 1e-6
        weights[at] += 1e-6


def test_quality_of_unseen_documents(docs_of, odd_docs):
    """One junk passage, made up of symbols, marks a bad document."""
    draw = random.Random(3)
    rows = [(i, sentence(draw, 150) + (" x### %%%" * 40 if i % 3 == 0 else "") + sentence(draw, 150), "s") for i in range(300)]
    docs = docs_of(rows)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = fit_quality(docs, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in score_quality(docs, model).where("doc_id >= 200").collect())
    assert score_quality(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_quality(odd_docs, fit_quality(docs, labels.limit(0))).where("score = 0.5").count() == odd_docs.count()
    assert len(encode_passages(None)) == len(encode_passages("")) == 1
