"""Quality classifier that weighs the passages of a document by attention."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.labelled import labelled_sample

PASSAGE = 60  # words
SYMBOLS = "#*$%&|<>{}[]\\^~=_@"


def encode_passages(text: str | None) -> np.ndarray:
    """One row of surface features per passage of ``PASSAGE`` words; a text without words has one row."""
    words, rows = (text or "").split(), []
    for start in range(0, max(len(words), 1), PASSAGE):
        part = words[start:start + PASSAGE]
        joined = " ".join(part)
        chars, n = max(len(joined), 1), max(len(part), 1)
        letters = sum(map(str.isalpha, joined))
        lower = joined.lower()
        rows.append((
            letters / chars, sum(a != b for a, b in zip(joined, lower)) / chars, sum(map(joined.count, SYMBOLS)) / n,
            joined.count("|") / n, joined.count("!") / n, (joined.count(".") + joined.count(",")) / n,
            sum(map(joined.count, "0123456789")) / chars, len(set(lower.split())) / n, len(joined) / n / 10,
            sum(a == b for a, b in zip(part, part[1:])) / n, n / PASSAGE, np.log1p(len(words)) / 10))
    return np.array(rows, np.float64)


@dataclass
class QualityModel:
    """Gated attention over passages: a passage h has the weight
    exp(w . (tanh(V h) * sigmoid(U h))), normalised over its document; the
    score is the logistic of c . z + b for the weighted mean z. ``weights``
    holds E, V, U, w, c and b; h is tanh(E x) of the scaled features x."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for the documents whose passages begin at ``starts``."""
        p, doc = self.weights, np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        x = np.c_[(x - self.mean) / self.scale, np.ones(len(x))]
        h = np.tanh(x @ p["E"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        s = (t * g) @ p["w"]
        a = np.exp(s - np.maximum.reduceat(s, starts)[doc])
        a /= np.add.reduceat(a, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "doc": doc, "h": h, "t": t, "g": g, "a": a, "z": z,
                "p": 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))}

    def slopes(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p, doc = self.weights, f["doc"]
        d = (f["p"] - labels) / len(labels)
        dz = d[:, None] * p["c"]
        da = (dz[doc] * f["h"]).sum(axis=1)
        mean = np.bincount(doc, f["a"] * da, len(labels))
        ds = f["a"] * (da - mean[doc])
        dt = ds[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz[doc] + dt @ p["V"].T + dg @ p["U"].T
        return {"E": f["x"].T @ (dh * (1 - f["h"] ** 2)), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
                "w": (f["t"] * f["g"]).T @ ds, "c": f["z"].T @ d, "b": d.sum()}

    def score(self, texts: pd.Series) -> pd.Series:
        """Score of every text of a batch."""
        bags = [encode_passages(t) for t in texts]
        if not bags:
            return pd.Series([], dtype=float)
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return pd.Series(self.forward(np.concatenate(bags), starts)["p"])


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 12, steps: int = 400, rate: float = 0.02,
             decay: float = 1e-4, seed: int = 5) -> QualityModel:
    """Fit attention and classifier together by Adam on all bags at once."""
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
    draw, n = np.random.default_rng(seed), hidden
    weights = {"E": draw.normal(0, 0.3, (x.shape[1] + 1, n)), "V": draw.normal(0, 0.3, (n, n)), "U": draw.normal(0, 0.3, (n, n)),
               "w": draw.normal(0, 0.3, n), "c": draw.normal(0, 0.3, n), "b": np.array(0.0)}
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-6, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, slope in model.slopes(model.forward(x, starts), labels).items():
            slope = slope + decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> QualityModel | None:
    """Learn from at most ``sample`` labelled documents (``labels``: doc_id,
    label), of which only the passages' features reach the driver. Without
    any there is no model."""
    encoded = F.pandas_udf(lambda texts: texts.map(lambda t: encode_passages(t).ravel()), "array<double>")
    rows = labelled_sample(docs, labels, sample).select("label", encoded("text").alias("bag")).toPandas()
    width = encode_passages("").shape[1]
    return fit_bags([np.asarray(b).reshape(-1, width) for b in rows.bag], rows.label.to_numpy(float)) if len(rows) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, 0 to 1, of every whole text; null texts score like empty
    ones, and all texts 0.5 without a model. An existing ``score`` is replaced."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    return docs.withColumn("score", F.pandas_udf(model.score, "double")(F.col("text").cast("string")))
