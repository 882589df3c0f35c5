"""Fingerprints, near-duplicates and repeated passages against direct rules."""

from __future__ import annotations

import hashlib
import random

import xxhash

from ictaflow.llm.fingerprints import edited_fingerprints, fingerprint_texts
from ictaflow.llm.hamming import block_masks, close_pairs, components
from ictaflow.llm.near_duplicates import drop_near_duplicates, near_duplicates, simhash
from ictaflow.llm.repeated_passages import remove_repeated_passages, sentences


def bits_of(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node reachable, by repeated merging."""
    low = {n: n for n in nodes}
    while any(low[a] != low[b] for a, b in linked):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_masks_cover_every_small_difference():
    masks, draw = block_masks(2, 6), random.Random(1)
    for _ in range(500):
        change = sum(1 << b for b in draw.sample(range(64), 2))
        assert any(change & (m % (1 << 64)) == 0 for m in masks)


def test_close_pairs_and_components_match_brute_force(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for _ in range(150):
        prints.add(draw.choice(sorted(prints)) ^ 1 << draw.randrange(64))
    prints = {i: p for i, p in enumerate(sorted(prints))}
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "node long, fingerprint long")
    expected = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2}
    pairs = close_pairs(df, 2)
    assert {tuple(r) for r in pairs.collect()} == expected
    low = groups({n for p in expected for n in p}, expected)
    assert dict(map(tuple, components(pairs).collect())) == low


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    ids = [i for i in texts if i is not None]
    low = groups(ids, [(a, b) for a in ids for b in ids if (bits_of(texts[a]) ^ bits_of(texts[b])).bit_count() <= 2])
    for r in rows:
        assert r.fingerprint % (1 << 64) == bits_of(texts[r.doc_id])
        if r.doc_id is not None:
            assert r.component_id == low[r.doc_id]
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(
        r.doc_id for r in odd_docs.collect() if r.doc_id is not None and low[r.doc_id] == r.doc_id)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_simhash_of_long_text_is_cut_in_slices():
    text = " ".join(map(str, range(70_000)))
    assert simhash(text, 3) % (1 << 64) == bits_of(text)


def test_edited_fingerprints(docs_of, odd_docs):
    texts = {4: "one two three four five six seven eight", 7: None, 9: "ä" * 10, 12: "a b", 15: "long " * 400}
    rows = {r.doc_id: r for r in edited_fingerprints(docs_of([(i, t, "s") for i, t in texts.items()])).collect()}
    ids = list(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        own, other = texts[i] or "", texts[following] or ""
        edited = own[:len(own) - len(own) // 4] + other[:len(own) // 4]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert rows[7].fingerprint == "0" * 16 and rows[15].near_edited > rows[15].near_next
    assert edited_fingerprints(odd_docs).count() == 9
    assert edited_fingerprints(odd_docs.limit(0)).count() == 0


def test_equal_texts_have_equal_fingerprints(odd_docs):
    found = dict(map(tuple, fingerprint_texts(odd_docs.where("doc_id < 9"), ["doc_id"]).collect()))
    assert found[1] == found[8] != found[2] and found[3] == found[4] == found[5] == 0


def test_repeated_passages(odd_docs):
    rows = {r.doc_id: r for r in remove_repeated_passages(odd_docs).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert rows[1].text == texts[1] and rows[1].n_removed == 0
    assert rows[2].text == "Trains ran late." and rows[2].n_removed == 3
    assert rows[8].text == "" and rows[8].n_removed == 4
    assert all(rows[i].text == texts[i] for i in (3, 4, 5, 6, 9, None))
    assert remove_repeated_passages(odd_docs).columns == [*odd_docs.columns, "n_sentences", "n_removed"]
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_sentences_join_to_the_text():
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice("ab .!?\n\t") for _ in range(draw.randrange(30)))
        assert "".join(sentences(text)) == text or not text.strip(".!?\n\t ")


def test_passage_inside_one_document_stays_once(docs_of):
    run = "First came the long cold winter. Then the roads froze over. Then the trains stopped. "
    out = remove_repeated_passages(docs_of([(1, run + "A new part. " + run, "s")])).first()
    assert out.text == run + "A new part. "


def test_passage_put_into_a_sentence_loses_its_whole_sentences(docs_of):
    long_ = " ".join(f"word{i}" for i in range(47)) + ". "
    texts = ["It begins with six short words. " + long_, "He said that it begins with six short words. " + long_ + "Then he left.",
             "Short ones stay. " + " ".join(f"few{i}" for i in range(24)) + ".", "They do. " + " ".join(f"few{i}" for i in range(24)) + "."]
    out = {r.doc_id: r.text for r in remove_repeated_passages(docs_of([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert out == dict(enumerate(texts)) | {1: "He said that it begins with six short words. Then he left."}


def test_long_shared_spans_go_whole_and_short_ones_stay(docs_of):
    draw = random.Random(8)
    pool = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(1, 12))) + "." for _ in range(40)]
    fresh = lambda: " ".join(f"n{draw.randrange(10**9)}" for _ in range(9)) + "."
    docs, copied = [[fresh(), *pool, fresh()]], {}
    for n in range(1, 80):
        at, size = draw.randrange(35), draw.randrange(1, 6)
        span = pool[at:at + size]
        docs.append([fresh(), *span, fresh()])
        copied[n] = len(span) if len(span) >= 2 and len(" ".join(span).split()) >= 15 else 0
    out = remove_repeated_passages(docs_of([(n, " ".join(d), "s") for n, d in enumerate(docs)])).collect()
    assert {r.doc_id: r.n_removed for r in out} == {0: 0} | copied
