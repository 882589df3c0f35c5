"""Quality rules on repetition inside a document, from a suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words of a window for n_repeat_words
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
BATCH_WORDS = 300_000  # texts are joined up to this size; a longer one goes alone
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered double, longest_repeat long")


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Length of the longest run of words that starts at each position and also
    starts elsewhere in the same document; the two may overlap.

    Suffixes are sorted by prefix doubling: ``rank`` counts the smaller
    suffixes, and each round reorders only suffixes that are still tied, by
    the rank of what follows. The ranks of all rounds then give the common
    prefix of neighbours in the suffix array.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    key = doc.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    first = np.r_[True, np.diff(key[order]) != 0]
    starts = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank = np.empty(n, np.int32)
    rank[order] = starts
    ends = np.searchsorted(doc, doc, side="right")
    rounds, step = [rank.copy()], 1
    tied = order[~(first & np.r_[first[1:], True])]
    while len(tied):
        after = tied + step
        follow = np.where(after < ends[tied], rank[np.minimum(after, n - 1)], -1)
        by = np.lexsort((follow, rank[tied]))
        tied, follow = tied[by], follow[by]
        old = rank[tied]
        place = np.arange(len(tied))
        new_old = np.r_[True, np.diff(old) != 0]
        new = new_old | np.r_[True, np.diff(follow) != 0]
        group = np.maximum.accumulate(np.where(new_old, place, 0))
        part = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[tied] = old + (part - group)
        rounds.append(rank)
        tied = tied[~(new & np.r_[new[1:], True])]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    rows = np.flatnonzero(rounds[0][a] == rounds[0][b])
    a, b = a[rows], b[rows]
    common = np.zeros(len(rows), np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (rounds[level][np.minimum(x, n - 1)] == rounds[level][np.minimum(y, n - 1)])
        common += same * (1 << level)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Positions that lie in at least one of the spans."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: list[str], min_repeat: int) -> pd.DataFrame:
    """MEASURES of every text, taken together in one suffix array."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for doc in split for w in doc), np.int64, int(counts.sum()))
    doc = np.repeat(np.arange(len(texts)), counts)
    longest = longest_repeats(words, doc)
    windows, spans = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= min_repeat)
    per_doc = lambda mask: np.bincount(doc[mask], minlength=len(texts))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, doc[spans], longest[spans])
    lines = [[x for x in t.split("\n") if x.strip(BLANKS)] for t in texts]
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": [len(t) - sum(map(t.count, BLANKS)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": per_doc(covered_words(windows, np.full(len(windows), WINDOW), len(words))),
        "covered": per_doc(covered_words(spans, longest[spans], len(words))) / np.maximum(counts, 1),
        "longest_repeat": most,
    })


def repetition_measures(text: F.Column, min_repeat: int) -> F.Column:
    """Struct of MEASURES of a text column; a null text has no words."""
    @F.pandas_udf(MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, parts, start = batch.fillna("").tolist(), [], 0
            size = np.cumsum([len(t) // 5 + 1 for t in texts]) // BATCH_WORDS
            for end in [*(np.flatnonzero(np.diff(size)) + 1), len(texts)]:
                parts.append(measure(texts[start:end], min_repeat))
                start = end
            yield pd.concat(parts, ignore_index=True)
    return of(text.cast("string"))


def quality_rules(docs: DataFrame, min_repeat: int = 8, max_covered: float = 0.3, max_repeat: int = 200) -> DataFrame:
    """Add the repetition measures and verdicts of every document.

    ``base_failed``: under 20 words, or over 30 % of the words lie in windows of
    eight words that occur at least twice. ``kept``: not that, at most
    ``max_covered`` of the words lie in maximal repeated runs of at least
    ``min_repeat`` words, and no such run has over ``max_repeat`` words.
    Columns of ``docs`` with the names of new ones are replaced. Rows are judged
    one by one: repeated rows get equal verdicts, null texts fail.
    """
    measures = repetition_measures(F.col("text"), min_repeat)
    rows = docs.select(F.struct("*").alias("_row"), measures.alias("_m"))
    names = [f.split()[0] for f in MEASURES.split(", ")]
    failed = (F.col("_m.n_words") < 20) | (100 * F.col("_m.n_repeat_words") > 30 * F.col("_m.n_words"))
    kept = ~failed & (F.col("_m.covered") <= max_covered) & (F.col("_m.longest_repeat") <= max_repeat)
    new = {*names, "base_failed", "kept"}
    return rows.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in new],
                       *[F.col("_m")[c].alias(c) for c in names], failed.alias("base_failed"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with their own columns."""
    measured = docs.select(F.struct("*").alias("_row"))
    judged = quality_rules(measured.withColumn("text", F.col("_row.text")))
    return judged.where("kept").select(*[F.col("_row")[c].alias(c) for c in docs.columns])
