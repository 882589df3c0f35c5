"""Collocations against a direct count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ictaflow.llm import phrases


def direct(rows, least, top):
    """Every rule stated word by word, in memory."""
    found, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            found.update((lang, *run[i:i + k]) for k in range(1, 5) for i in range(len(run) - k + 1))
    found = {p: n for p, n in found.items() if n >= least}
    longer, scored = defaultdict(int), defaultdict(list)
    for (lang, *run), n in found.items():
        for k in range(2, len(run)):
            for i in range(len(run) - k + 1):
                longer[(lang, *run[i:i + k])] = max(n, longer[(lang, *run[i:i + k])])
    for (lang, *run), n in found.items():
        if len(run) > 1 and 100 * longer[(lang, *run)] < 80 * n:
            parts = [(found[(lang, *run[:k])], found[(lang, *run[k:])]) for k in range(1, len(run))]
            score, k = min((2000000 * n // sum(p), k) for k, p in enumerate(parts))
            scored[lang].append((-score, -n, " ".join(run).encode(), *parts[k]))
    return {(lang, rank, p.decode(), -n, left, right, words[lang], -score)
            for lang, rows in scored.items() for rank, (score, n, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_texts():
    """Random words with set phrases among them, invented for the test."""
    draw, rows = random.Random(5), []
    for i in range(300):
        words = []
        for _ in range(draw.randrange(60)):
            words += draw.choice([["red", "Tape"], ["one", "fine", "day"], ["by", "and", "by", "and", "large"], ["é", "ß"],
                                  [draw.choice("abcdefghij")], [draw.choice("abcdefghij")]])
        text = "".join(w + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for w in words)
        rows.append((draw.choice(["en", "de", None, "und"]), draw.choice([text, text, text, None, ""]), i))
    return rows


def test_collocations_equal_a_direct_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    for least, top in ((5, 2000), (30, 4)):
        got = phrases.collocations(docs, least=least, top=top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == direct([r[:2] for r in rows], least, top)


def test_failures_of_the_sample_are_counted(spark):
    """A sample that proposes nothing must not change any count."""
    texts = spark.createDataFrame([("en", "a b c d, a b c x")] * 3 + [("en", "b c")], "lang string, text string")
    nothing = phrases.KnownPhrases(np.zeros((1 << phrases.TABLE_BITS) // 64, np.uint64))
    first = phrases.count_phrases(texts, nothing, None, 4, 3)
    assert {r.phrase for r in first.collect()} == {"", "a", "b", "c", "d", "x"}
    failed = phrases.unknown_phrases(first, nothing, 4)
    rest = {r.phrase: r.n for r in phrases.count_phrases(texts, nothing, failed, 4, 3).collect()}
    assert rest == {"a b": 6, "b c": 7, "c d": 3, "c x": 3, "a b c": 6, "b c d": 3, "b c x": 3, "a b c d": 3, "a b c x": 3}


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_are_counted_in_small_shares():
    """Each share holds a small part of the different phrases, and none is in two."""
    text = " ".join(f"w{i % 5000} v{i % 4999}" for i in range(20_000))
    known = phrases.KnownPhrases(np.full((1 << phrases.TABLE_BITS) // 64, 2 ** 64 - 1, np.uint64))
    shares = [found.to_pylist() for found, _ in phrases.count_text("en", [text], known, None, 4)][2:]
    every = [p for share in shares for p in share]
    assert len(every) == len(set(every)) > 50_000
    assert max(map(len, shares)) < len(every) / 15


def test_phrases_move_in_few_rows():
    """A row for each group of phrases, not one for each phrase, with nothing lost."""
    names = [f"é {i}" for i in range(10_000)]
    rows = phrases.pack("en", pa.array(names), np.arange(10_000), np.arange(10_000, dtype=np.uint64) % np.uint64(16)).to_pylist()
    assert [r["part"] for r in rows] == list(range(16))
    found = {}
    for r in rows:
        found |= zip(r["phrases"].decode().split("\n"), np.frombuffer(r["counts"], np.int64).tolist(), strict=True)
    assert found == dict(zip(names, range(10_000)))
