"""Repetition rules, tokens, page texts and mixing against direct rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ictaflow.llm.byte_bpe import PATTERN, Encoder, decode, encode, load_ranks
from ictaflow.llm.main_text import extract_main_text, main_text
from ictaflow.llm.mixing import mix_sources, mixed_documents
from ictaflow.llm.repetition import keep_good_documents, longest_repeats, quality_rules
from ictaflow.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_longest_repeats_match_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(200):
        docs = [draw.integers(0, 3, draw.integers(0, 14)) for _ in range(4)]
        expected = []
        for d in docs:
            common = lambda i, j: next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), len(d))
            expected += [max([common(i, j) for j in range(len(d)) if j != i], default=0) for i in range(len(d))]
        found = longest_repeats(np.concatenate(docs).astype(np.int64), np.repeat(np.arange(4), [len(d) for d in docs]))
        assert found.tolist() == expected


def test_quality_rules_match_direct_counts(docs_of):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "d# ", "e|f ", "\n", "\t"]) for _ in range(draw.randrange(120))) for _ in range(60)]
    rows = {r.doc_id: r for r in quality_rules(docs_of([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words, again = text.split(), set()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        for k, w in enumerate(windows):
            if windows.count(w) > 1:
                again.update(range(k, k + 8))
        lines = [x for x in text.split("\n") if x.split()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == text.count("#") + text.count("|")
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_quality_rules_of_odd_rows(odd_docs):
    assert quality_rules(odd_docs).count() == odd_docs.count() and quality_rules(odd_docs.limit(0)).count() == 0
    kept = keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 8, None}


def test_encoding_equals_the_public_library(vocabulary):
    with open(vocabulary, encoding="ascii") as lines:
        ranks = load_ranks(lines.readlines())
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, draw = Encoder(ranks), random.Random(1)
    texts = ["".join(draw.choice(" \n\t ab'sèß1²\x1c　x!?中🙂.,") for _ in range(draw.randrange(40))) for _ in range(2000)]
    for text in [*texts, "a" * 5000, "xyz" * 3000, "\n" * 999, "<|endoftext|> it's"]:
        assert own.encode(text).tolist() == known.encode_ordinary(text)


def test_round_trip_of_odd_rows(odd_docs, vocabulary):
    rows = decode(encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == odd_docs.count() and all(r.decoded.decode() == (r.text or "") for r in rows)
    assert encode(odd_docs.limit(0), vocabulary).count() == 0


def test_token_counts_stitch_blocks(spark, tmp_path):
    draw, expected = random.Random(2), []
    for k in range(5):
        ids = [draw.choice([7, 7, 1, 2, 3]) if k else 1 for _ in range(draw.randrange(60))]
        np.array(ids, "<u2").tofile(tmp_path / f"{k}.bin")
        parts = "".join("|" if x == 7 else "." for x in ids).split("|")
        expected += [(k, i, len(p), i < len(parts) - 1) for i, p in enumerate(parts) if i < len(parts) - 1 or p]
    for block in (3, 8, 100):
        rows = token_counts(spark, str(tmp_path), 7, 2, block).collect()
        assert sorted((int(r.path[-5]), r.document, r.n_tokens, r.closed) for r in rows) == sorted(expected)


PAGE = """<html><head><title>T</title></head><body><ul class="menu"><li><a>Home</a></ul>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
 words.<br>Next<div class=ad>Buy!</div><p>End</p><section id="comments"><p>Nice!</p></section></article>
<script>if (a < b) "<p>no</p>"</script><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    article = "A & B First bold words. Next End"
    plain = "<div>Home</div>" + "<br>" + "<p>" + "long text " * 20 + "</p><p>End.</p>"
    pages = {1: PAGE, 2: None, 3: "", 4: "<nav>only</nav>", 5: "<p>Hi<p>there", 6: "<article>cut <a href='x"}
    df = spark.createDataFrame([(i, h, 3) for i, h in pages.items()], "page_id int, html string, text int")
    rows = {r.page_id: r for r in extract_main_text(df).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: article, 2: "", 3: "", 4: "", 5: "Hi there", 6: "cut"}
    assert rows[1].n_chars == len(article) and main_text(plain).endswith("long text End.")


def test_icons_do_not_end_a_page():
    assert main_text("<article>One <svg-icon></svg-icon>two <svg width='1'/>three <svg><path/></svg>four</article>") == "One two three four"


def test_omitted_end_tags_end_what_is_dropped():
    assert main_text("<article><p class=ad>Buy<p>One<ul><li class=ad>Buy<li>two</ul><dl><dt class=ad>Buy<dd>three</dl></article>") == "One two three"
    assert main_text("<article><table><tr class=ad><td>Buy<tr><td class=ad>Buy<td>One</table>two</article>") == "One two"
    assert main_text("<html><head><title>T</title><body><article><p class=ad>Buy<div>One</div></article>") == "One"


def test_wrappers_with_the_text_stay():
    text = "long text " * 20 + "End"
    assert main_text(f'<div class="layout no-sidebar"><div>Home</div><article class="post category-social"><p>{text}</article></div>') == text
    assert main_text(f"<form><div class=menu>Home</div><main><p>{text}</main></form>") == text
    assert main_text(f"<form><div class=menu>Home</div><p>{text}</form>") == text
    assert main_text(f"<main><div class='has-sidebar'><p>{text}</div></main>") == text
    assert main_text(f"<div class=sidebar><article>Read more</article></div><p>{text}</p>") == text
    assert main_text(f"<article>{text}<form>Your name</form><div class=comments><article>Nice!</article></div></article>") == text


def test_short_lines_beside_dropped_elements_stay():
    text, ad = "long text " * 20 + "End.", "<div class=ad>Buy</div>"
    page = f"<div><div>Home</div></div><nav>Menu</nav><div><h1>Head</h1>{ad}<p>{text}</p>{ad}<p>It ended <b>well</b>.</p>{ad}<ul><li>One</ul></div>"
    assert main_text(page + "<nav>Menu</nav><div><div>Imprint</div></div>") == f"Head {text} It ended well. One"


def test_captions_belong_to_the_article():
    assert main_text("<article><p>One</p><figure><img src=a><figcaption>A bridge</figcaption></figure></article>") == "One A bridge"


def test_mix_reaches_targets(docs_of, odd_docs):
    draw = random.Random(5)
    docs = docs_of([(i, "w " * draw.randrange(200), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(800)])
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in {r.source for r in rows}}
    weights, total = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values())
    targets, open_ = {}, set(sizes)
    while over := [s for s in open_ if (total - sum(targets.values())) * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]]:
        left, all_ = total - sum(targets.values()), sum(weights[o] for o in open_)
        for s in [s for s in over if left * weights[s] / all_ > 2 * sizes[s]]:
            targets[s] = 2 * sizes[s]
            open_.discard(s)
    left, all_ = total - sum(targets.values()), sum(weights[o] for o in open_)
    targets |= {s: left * weights[s] / all_ for s in open_}
    for s, target in targets.items():
        own = [r for r in rows if r.source == s]
        assert abs(own[0].target - target) < 1e-6 * target and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - target) < 0.03 * target
    assert all(r.taken <= 2 * r["size"] for r in rows) and len(rows) == 800
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, mix_sources(docs).collect()))
    assert mix_sources(odd_docs).count() == 10 and mix_sources(odd_docs.limit(0)).count() == 0
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(odd_docs.where(F.col("text").isNull())).count() == 0


def test_mix_takes_documents_without_an_id(docs_of):
    docs = docs_of([(i if i % 2 else None, f"text {i} " * 20, "a") for i in range(40)])
    mixed = [r.text for r in mixed_documents(docs, total=2.0).collect()]
    assert set(mixed) == {f"text {i} " * 20 for i in range(40)} and len(mixed) > 75
    named = docs.where("doc_id IS NOT NULL")
    copies = {r.doc_id: r.copies for r in mix_sources(named).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixed_documents(named).groupBy("doc_id").count().collect()} == copies


def test_columns_named_like_work_columns_stay(spark):
    from ictaflow.llm.mixing import mixed_documents
    from ictaflow.llm.repeated_passages import remove_repeated_passages
    docs = spark.createDataFrame([(i, "a", f"some words of document {i}", i, i, i, i, i) for i in range(5)],
                                 "doc_id long, source string, text string, _seen int, _new int, _key int, _copies int, _copy int")
    for found in (remove_repeated_passages(docs), mixed_documents(docs)):
        rows = found.collect()
        assert rows and all(r.doc_id == r._seen == r._new == r._key == r._copies == r._copy for r in rows)
