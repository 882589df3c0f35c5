"""Removal of passages that repeat across documents."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.columns import free_name

SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
RUN = 2  # fewest sentences in a run
MIN_WORDS = 15  # fewest words in a run; shorter ones are set phrases, not passages
LONG = 25  # words at which a sentence is a run by itself


def sentences(text: str) -> list[str]:
    """The sentences of ``text`` with what separates them; joined they give the text."""
    return SENTENCE.findall(text)


def run_spans(sizes: list[int]) -> list[tuple[int, int]]:
    """Runs of consecutive sentences, given the words of each: the shortest long
    enough run that begins at each sentence, and the shortest that ends at each.
    Together they cover any span that is itself long enough, whole. A long sentence
    is also a run alone: of a passage put into running text it may be all that is whole."""
    before, n = [0, *accumulate(sizes)], len(sizes)
    spans = {(i, max(i + RUN, bisect_left(before, before[i] + MIN_WORDS))) for i in range(n)}
    spans |= {(min(j - RUN, bisect_right(before, before[j] - MIN_WORDS) - 1), j) for j in range(1, n + 1)}
    spans |= {(i, i + 1) for i, size in enumerate(sizes) if size >= LONG}
    return sorted((i, j) for i, j in spans if 0 <= i and j <= n)


def run_hashes(text: str | None) -> dict[bytes, list[tuple[int, int]]]:
    """Places of every run of sentences in ``text``, by the run's 128-bit hash.
    Case and white space do not count."""
    parts = [" ".join(s.lower().split()) for s in sentences(text or "")]
    found: dict[bytes, list[tuple[int, int]]] = {}
    for i, j in run_spans([s.count(" ") + bool(s) for s in parts]):
        run = "\n".join(parts[i:j]).encode("utf-8", "surrogatepass")
        found.setdefault(xxhash.xxh3_128_digest(run), []).append((i, j))
    return found


def runs_of(texts: pd.Series) -> pd.Series:
    """Distinct run hashes of each text."""
    return pd.Series([[{"high": int.from_bytes(h[:8], "big", signed=True), "low": int.from_bytes(h[8:], "big", signed=True)}
                       for h in run_hashes(t)] for t in texts])


def without_runs(texts: pd.Series, seen: pd.Series) -> pd.DataFrame:
    """Drop the sentences under runs in ``seen`` and under later copies of a run in its own text."""
    out = []
    for text, known in zip(texts, seen):
        parts, drop = sentences(text or ""), set()
        known = set() if known is None else {(k["high"], k["low"]) for k in known}
        for h, places in run_hashes(text).items():
            key = (int.from_bytes(h[:8], "big", signed=True), int.from_bytes(h[8:], "big", signed=True))
            kept = 0 if key in known else places[0][1]
            for i, j in places:
                drop.update(range(max(i, kept), j))
        left = "".join(s for i, s in enumerate(parts) if i not in drop) if drop else text
        out.append((left, len(parts), len(drop)))
    return pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Keep each run of at least two sentences and 15 words, and each sentence of at
    least 25 words, only where it comes first.

    The first place of a run is the document with the smallest ``doc_id``, and
    the earliest place in it. Sentences covered by any other copy of the run are
    removed; the rest of the text stays as it is, down to its white space.
    Returns the columns of ``docs`` with the new ``text`` and the columns
    ``n_sentences`` and ``n_removed`` (replaced if they exist). Null texts stay
    null; rows without a ``doc_id`` lose only repeats within themselves, rows
    that repeat a ``doc_id`` count as one document.

    Only hashes and ids are compared: a count per hash finds the shared runs,
    and a second join tells each document which of its runs are copies, so a
    passage in very many documents is never gathered in one task.
    """
    hashed = F.pandas_udf(runs_of, "array<struct<high long, low long>>")
    cut = F.pandas_udf(without_runs, "text string, n_sentences int, n_removed int")
    runs = docs.where("doc_id IS NOT NULL").select("doc_id", F.inline(hashed(F.col("text").cast("string"))))
    first = (runs.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("high", "low", "first"))
    copies = (runs.join(first, ["high", "low"]).where("doc_id > first")
              .groupBy("doc_id").agg(F.collect_set(F.struct("high", "low")).alias("_seen")))
    rest = [c for c in docs.columns if c not in ("text", "n_sentences", "n_removed")]
    seen, changed = free_name(docs, "_seen"), free_name(docs, "_new")
    joined = docs.select(*rest, "text").join(copies.withColumnRenamed("_seen", seen), "doc_id", "left")
    cleaned = joined.select(*rest, cut(F.col("text").cast("string"), F.col(seen)).alias(changed))
    new = {c: F.col(f"{changed}.{c}") for c in ("text", "n_sentences", "n_removed")}
    order = [*docs.columns, *[c for c in ("n_sentences", "n_removed") if c not in docs.columns]]
    return cleaned.select(*[new.get(c, F.col(c)).alias(c) for c in order])
