"""MinHash groups against comparisons of all pairs of shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ictaflow.llm import minhash
from ictaflow.llm.skew import spread_join
from ictaflow.llm.stars import star_components


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def groups(nodes, linked):
    """Smallest node reachable, by repeated merging."""
    low = {n: n for n in nodes}
    while any(low[a] != low[b] for a, b in linked):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_hubs(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    pairs += [(draw.randrange(400, 500), draw.randrange(400, 500)) for _ in range(60)]
    draw.shuffle(pairs)
    low = groups({n for p in pairs for n in p}, pairs)
    got = star_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(n, g) for n, g in low.items() if n != g}


def test_spread_join_deals_out_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("ictaflow.llm.skew.LEAST", 3)
    many = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 50), ("none", 51)], "key string, _salt int")
    few = spark.createDataFrame([("hot", 50, "x"), ("cold", 1, "y")], "key string, n int, fact string")
    got = sorted(tuple(r) for r in spread_join(many, few, "key").select("_salt", "fact").collect())
    assert got == [(i, "x") for i in range(50)] + [(50, "y")]


def test_groups_equal_all_pairs(spark):
    """Made-up texts: copies with a few changed words, so similarities lie around the limit."""
    draw, rows = random.Random(6), [(None, "no id", 0), (900, None, 0), (901, " \n", 0), (902, "two words", 0), (903, "Two  WORDS", 0)]
    for base in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([5, 60, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 2, 4, 6])):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            rows.append((len(rows), " ".join(copy), 0))
    draw.shuffle(rows)
    got = minhash.minhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string, band int"), size=4).collect()
    sets = {i: shingles(t, 4) for i, t, _ in rows if i is not None}
    near = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    low = groups(sets, near)
    assert len(got) == len(rows)
    assert {tuple(r) for r in got if r.doc_id is not None} == {(i, len(s), low[i], low[i] == i) for i, s in sets.items()}
    assert [tuple(r)[1:] for r in got if r.doc_id is None] == [(1, None, True)]


def test_links_of_rows_that_repeat_an_id(spark):
    """Made-up texts: two unlike ones under one id, each with a near copy."""
    first, second = ([f"{c}{i}" for i in range(200)] for c in "ab")
    rows = [(1, first), (1, second), (2, first[:-3] + ["x"]), (3, ["y"] + second[2:]), (4, first[:100] + second[:100])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in minhash.minhash_duplicates(docs, size=4).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_groups_of_many_edited_copies(spark):
    """Made-up copies of one text with up to a fifth of it edited, some edits being shared,
    so that many lie just beyond the limit."""
    draw, base = random.Random(9), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(draw.randrange(9)):
            place = draw.randrange(150)
            copy[place] = f"x{place}" if draw.random() < 0.3 else f"y{i}.{place}"
        rows.append((i, " ".join(copy)))
    got = minhash.minhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    sets = {i: shingles(t, 4) for i, t in rows}
    low = groups(sets, [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    assert {r.doc_id: r.component_id for r in got} == low and len(set(low.values())) > 5


def test_a_pair_is_made_once_however_many_buckets_it_shares(spark):
    rows = [(band, node, node, 1, bands) for node, bands in ((1, [4, 6, 8]), (2, [2, 4, 6, 8]), (3, [2, 6, 8])) for band in bands]
    rows = spark.createDataFrame(rows, "band long, node long, place long, main long, bands array<long>")
    apart = rows.where("place <> main").selectExpr("band", "node AS node_b", "place AS place_b", "bands AS bands_b", "3L AS n")
    pairs = minhash.bucket_pairs(rows, apart, F.lit(True)).select("node", "node_b").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (1, 3), (2, 3)]
