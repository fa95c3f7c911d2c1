"""Operators on texts, against plain Python on small made-up documents with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiclime.llm import byte_bpe, html_text, language, licenses, mixing, quality, text_duplicates, urls

SCHEMA = "doc_id long, text string, lang string, source string, count string, node long"


def documents(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


ENGLISH = "the of and that with from this have which their would about there water people".split()
GERMAN = "der und nicht eine werden schön über zwischen können müssen straße haben ich auch".split()


def reachable(texts):
    """Smallest document reachable by links, by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "ONE", "one two", "É x y z a b c d", "é x y z a b c d"]
    for size in (9, 30, 62, 70, 90, 130, 260, 700):
        for _ in range(3):
            base = [rng.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for share in (0.0, 0.01, 0.02, 0.03, 0.05):
                near = [rng.choice(words) if rng.random() < share else w for w in base]
                texts.append("\n".join(near[rng.randrange(size // 8) :]))
    found = text_duplicates.near_duplicate_texts(documents(spark, texts), "doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(found)] == reachable(texts)


@pytest.mark.parametrize("size", [64, 90, 200, 500, 3000])
def test_signatures_join_similar_sets_but_few_that_share_a_passage(size):
    rng = np.random.default_rng(size)

    def sets(common, n):
        shared = rng.integers(0, 2**64, common, dtype=np.uint64)
        return [np.unique(np.append(shared, rng.integers(0, 2**64, size - common, dtype=np.uint64))) for _ in range(n)]

    def meet(a, b):
        return len(np.intersect1d(text_duplicates.signatures(a)[0], text_duplicates.signatures(b)[0])) > 0

    # Of 2 * size - common shingles in all, 80 of 100 are shared.
    assert all(meet(*sets(-(-8 * size // 9), 2)) for _ in range(200))
    if size in (200, 500):
        assert sum(meet(*sets(size // 4, 2)) for _ in range(200)) < 100


def test_no_documents(spark):
    none = documents(spark, []).limit(0)
    assert text_duplicates.near_duplicate_texts(none, "doc_id").count() == 0
    assert mixing.mix_positions(none, "doc_id", "source", {}).count() == 0
    assert licenses.scan_licenses(none, "doc_id").count() == 0
    assert language.identify(none, language.learn_profiles(none, "doc_id")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(none, quality.train(none, labels, "doc_id", "quality")).count() == 0


def test_byte_bpe_round_trip(spark):
    import tiktoken

    path = byte_bpe.default_rank_file()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    long = "".join(rng.choice(["word", "'s", " ", "  ", "\n", " 12", "é", "…", " ", "\x1c"]) for _ in range(100_000))
    texts = [None, "", " ", "<|endoftext|>", "a  b\n\n c", long, "x" * 70_000]
    ranked = byte_bpe.encode_documents(documents(spark, texts), path)
    rows = sorted(byte_bpe.decode_tokens(ranked, path).collect())
    for row, text in zip(rows, texts):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == whole.encode_ordinary(text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (text or "").encode()
    assert len(list(byte_bpe.pieces(long))) > 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    texts = [sentence(rng, ENGLISH if i % 2 else GERMAN, 5 + i % 40) for i in range(200)] + [None, "", "12 34 !"]
    langs = ["en" if i % 2 else "de" for i in range(200)] + ["en", None, "de"]
    docs = documents(spark, texts, langs)
    profiles = language.learn_profiles(docs.filter("doc_id % 3 > 0"), "doc_id")
    rows = sorted(language.identify(docs.drop("lang"), profiles, keep=["doc_id"]).collect())
    assert [r.lang_pred for r in rows] == langs[:200] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = [sentence(rng, ENGLISH, 40) for _ in range(150)]
    bad = [(sentence(rng, ENGLISH, 20) + " ").replace(" ", "%% ") if i % 2 else " ".join([rng.choice(ENGLISH)] * 30) for i in range(150)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(0, None), (1, 1)], "doc_id long, quality int")
    weights = quality.train(docs, labels.filter("doc_id % 5 > 0"), "doc_id", "quality")
    rows = sorted(quality.score(docs, weights, keep=["doc_id"]).collect())
    assert all((r.score >= 0.3) == (r.doc_id < 150) for r in rows[:300])
    assert 0 <= rows[300].score == rows[301].score <= 1


def test_license_notices(spark):
    mit = {len(t): t for n, t in licenses.TEMPLATES if n == "MIT"}
    texts = [
        None, "", "plain text about a license", "Some words |\nReleased under the MIT License.\nMore.", "x. Licensed under CC BY-NC 4.0. y",
        mit[max(mit)].replace(" to ", "\n * to "), "This work is licensed under GNU General Public License, version 3.",
    ]
    rows = sorted(licenses.scan_licenses(documents(spark, texts), "doc_id").collect())
    assert [r.license for r in rows] == [None, None, None, "MIT", "CC-BY-NC-4.0", "MIT", "GPL-3.0"]
    assert [r.n_notices > 0 for r in rows] == [r.license is not None for r in rows]


def test_license_notices_within_longer_sentences(spark):
    texts = [
        "This project is licensed under the MIT License.", "Copyright (c) 2021 Acme Inc, released under the MIT License.",
        "All code here is licensed under the MIT License, and all of the pictures are licensed under CC BY-SA 4.0 unless they say otherwise.",
        "The licensed version of the program is sold under another name.",
    ]
    rows = sorted(licenses.scan_licenses(documents(spark, texts), "doc_id").collect())
    assert [(r.license, r.similarity, r.n_notices) for r in rows] == [("MIT", 1.0, 1), ("MIT", 1.0, 1), ("CC-BY-SA-4.0", 1.0, 2), (None, None, 0)]


def test_common_notices_name_license_and_version(spark):
    notices = {
        "This software is licensed under the Apache License 2.0.": "Apache-2.0", "Released under the GNU General Public License v3.0.": "GPL-3.0",
        "Licensed under the BSD 3-Clause License.": "BSD-3-Clause", "# SPDX-License-Identifier: MIT": "MIT", "MIT License": "MIT",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Distributed under the GNU Affero General Public License v3.0, see below.": "AGPL-3.0", "All images are licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under version 2.0 of the Apache License.": "Apache-2.0", "Released under the GNU General Public License v2.0": "GPL-2.0",
        "Many people think that the MIT License is short.": None, "The GNU project writes free software.": None,
    }
    rows = sorted(licenses.scan_licenses(documents(spark, [f"Some words.\n{n}\nMore words" for n in notices]), "doc_id").collect())
    assert [r.license for r in rows] == list(notices.values())


def test_notices_equal_a_comparison_with_every_template(spark):
    rng = random.Random(16)
    texts = []
    for _ in range(150):
        words = re.findall(r"[^\W_]+", rng.choice(licenses.TEMPLATES)[1])
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["the", "this", "license", "2", "3", "mit"])
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts), "doc_id").collect()}
    for i, text in enumerate(texts):
        words, best = licenses._bigrams_in_order(text), (0.0, "")
        for name, template in licenses.TEMPLATES:
            own = set(licenses._bigrams(template))
            size = len(licenses._bigrams_in_order(template))
            parts = [words] + ([] if licenses.is_title(template) else [words[j : j + size] for j in range(len(words) - size + 1)])
            dice = max(2 * len(own & set(p)) / (len(own) + len(set(p))) for p in parts)
            best = max(best, (dice, name), key=lambda b: (round(b[0], 9), [-ord(c) for c in b[1]]))
        similar = best[0] >= licenses.SIMILARITY - 1e-9
        assert (found[i].license is not None) == similar, (text, best, found[i])
        assert not similar or abs(found[i].similarity - best[0]) < 1e-9


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 0.5, "b": 0.3, "c": 0.2}, {str(i): 1 + i**2 for i in range(20)}])
def test_sources_stay_within_a_block_of_their_share(weights):
    shares = mixing.whole_shares(weights)
    order = mixing.cycle_order(shares)
    assert sum(shares.values()) == mixing.CYCLE == len(order)
    given = dict.fromkeys(shares, 0)
    for source, turn, slot in order:
        assert turn == given[source]
        given[source] += 1
        assert all(abs(given[s] - (slot + 1) * n / mixing.CYCLE) < 1 for s, n in shares.items())


def test_mixing_keeps_every_row(spark):
    sources = [None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}" for i in range(2000)]
    rows = mixing.mix_positions(documents(spark, ["t"] * 2000, sources=sources), "doc_id", "source", {"hot": 1.0, "s1": 2.0}).collect()
    assert {r.doc_id for r in rows} == set(range(2000)) and len({r.mix_position for r in rows}) == 2000


@pytest.mark.parametrize("weights", [{"a": 0.5} | {f"s{i:02}": 0.025 for i in range(20)}, {"a": 0.5} | {f"s{i:02}": 0.02 + i / 7000 for i in range(20)}])
def test_deviation_from_the_weights_does_not_grow(spark, weights):
    names, total, blocks = list(weights), sum(weights.values()), 20_000
    shares = np.array([weights[s] / total for s in names])
    sizes = (shares * blocks * mixing.BLOCK_ROWS).astype(int)
    docs = spark.range(int(sizes.sum())).selectExpr("id", f"array({', '.join(map(repr, names))})[size(filter(array({', '.join(map(str, np.cumsum(sizes)))}), x -> x <= id))] AS source")
    rows = mixing.mix_positions(docs, "id", "source", weights).select("source", "mix_position").toPandas().sort_values("mix_position")
    assert rows.mix_position.is_unique
    # Near the end, some sources have run out.
    slots = (rows.mix_position // mixing.BLOCK_ROWS).drop_duplicates()
    order = rows.source[slots.index].to_numpy()[: blocks - 500]
    given = np.cumsum(order[:, None] == np.array(names), axis=0)
    off = np.abs(given - np.arange(1, len(order) + 1)[:, None] * shares).max()
    # Weights that fill no whole slots leave some free slots without a block: less than one for two sources.
    assert off < (1 if weights["s00"] == 0.025 else len(names) / 2)


def test_url_rules_and_model(spark):
    known = [("https://A.com/x?q", "a.com", "/x", "com/", "allow"), ("http://b.example.com/en/1#t", "b.example.com", "/en/1", "example.com/en/", "block"),
             ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"), ("http://x.net/es/", "x.net", "/es/", "net/es/", "block"),
             ("http://notcom/x", "notcom", "/x", None, None), ("http://a.com?x", "a.com", "", None, None), ("no url", "", "", None, None), (None, "", "", None, None)]
    more = [f"http://good{i}.com/news/{i}" for i in range(40)] + [f"http://bad{i}.net/es/casino{i}" for i in range(40)]
    more += ["http://good9.org/news/5", "http://bad7.org/es/casino3"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([k[0] for k in known] + more)], "page_id long, url string, run string")
    rows = sorted(urls.judge_urls(pages, "page_id", urls.RULES).collect())
    for row, (_, host, path, rule, verdict) in zip(rows, known):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or row.verdict)
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"]


def test_main_text_of_pages(spark):
    article = "<article class=post><h1>Head</h1><p>A &amp; <b>b</b>old<br>line<p>Two<div class=share-bar>Share</div><section id=comments><p>Nice!</p></section></article>"
    plain = "<div class=c1><div><p>Our site</p><p>Call us</p></div><div><p>Story {0}</p><p>More on {0}</p></div><div><p>All rights reserved</p></div></div>"
    html = [None, "", "<p>a <![x[ b", f"<nav><a>Menu</a></nav><div class=ad>Buy</div>{article}<footer>(c)", "<script>x='<p>no</p>'</script><body>\n t &#233; \n</body>"]
    html += [f"<body>{plain.format(i)}</body>" for i in range(12)]
    pages = spark.createDataFrame([(i, None if i == 0 else "http://h.org/1", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, host string")
    rows = sorted(html_text.extract_text(pages, "page_id", "url", "html").collect())
    assert [r.text for r in rows] == ["", "", "a", "Head A & bold line Two", "t é"] + [f"Story {i} More on {i}" for i in range(12)]


def page_texts(spark, html):
    pages = spark.createDataFrame([(i, "http://h.org/1", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    return [r.text for r in sorted(html_text.extract_text(pages, "page_id", "url", "html").collect())]


def test_template_counts_inside_and_outside_articles(spark):
    rng = random.Random(8)
    stories = [sentence(rng, ENGLISH, 30) for _ in range(8)]
    teaser = [f"<div><h1>{s}</h1><p>{s}</p></div><article><p>Read this next</p></article>" for s in stories]
    notice = [f"<article>{s}<h2>{s}</h2><p>This site is run by volunteers.</p></article>" for s in stories]
    assert page_texts(spark, teaser + notice) == [f"{s} {s}" for s in stories] * 2


@pytest.mark.parametrize("open_, close", [
    ('<div class="content has-sidebar">', "</div>"), ('<div class="content-sidebar-wrap">', "</div>"), ('<div id="page" class="no-sidebar">', "</div>"),
    ("<form id=aspnet>", "</form>"), ('<div class="page menu-open"><div class="wrap with-ads">', "</div></div>"),
])
def test_names_of_wrappers_remove_no_article(open_, close):
    inner = ["<article class='post comments-open'><h1>Head</h1><p>First part.</p><p>Second part.</p></article>", "<main><h1>Head</h1><p>First part.</p><p>Second part.</p></main>",
             "<h1>Head</h1><div class='entry has-sidebar'><p>First part.</p><p>Second part.</p></div>", "<h2>Head</h2><p>First part.</p><p>Second part.</p>"]
    around = "<div class=sidebar><p>Popular posts of this long and winding week</p></div><div class=comments><p>I like it, and so do my many friends!</p></div><footer>(c)</footer>"
    for article in inner:
        assert html_text.main_text(f"<body>{open_}{article}{around}{close}</body>", "h", None) == "Head First part. Second part."


def test_notices_among_paragraphs_and_headings_of_recipes(spark):
    rng = random.Random(11)
    html, expected = [], []
    for i in range(40):
        parts = [sentence(rng, ENGLISH, 12) for _ in range(1 + i % 7)]
        html.append("".join(f"<p>{p}</p>" for p in parts) + "<p>Please support our work with a donation.</p>")
        expected.append(" ".join(parts))
    for i in range(20):
        food, steps = [f"{rng.randrange(900)} g {rng.choice(ENGLISH)}" for _ in range(4)], sentence(rng, ENGLISH, 20)
        items = "".join(f"<li>{f}</li>" for f in (*food, "salt"))
        html.append(f"<div class=recipe><h2>Ingredients</h2><ul>{items}</ul><h2>Method</h2><p>{steps}</p><h2>About us</h2><p>We have been cooking since 1999.</p></div>")
        expected.append(f"Ingredients {' '.join(food)} salt Method {steps}")
    assert page_texts(spark, html) == expected


def test_near_copies_of_a_page_are_no_template(spark):
    rng = random.Random(9)
    parts = [sentence(rng, ENGLISH, 200) for _ in range(3)]
    texts = [[*parts[:2], f"{parts[2]} {i}"] for i in range(6)]
    assert page_texts(spark, ["<article><p>" + "<p>".join(t) + "</article>" for t in texts]) == [" ".join(t) for t in texts]


@pytest.mark.parametrize("most", [0, html_text.BROADCAST_PARTS])
def test_template_of_a_small_section(spark, monkeypatch, most):
    monkeypatch.setattr(html_text, "BROADCAST_PARTS", most)
    rng = random.Random(10)
    stories = [sentence(rng, ENGLISH, 30) for _ in range(600)]
    html = [f"<div><p>{s}</p><div><p>Rooms are closed in winter.</p></div></div>" if i < 8 else f"<p>{s}</p>" for i, s in enumerate(stories)]
    assert page_texts(spark, html) == stories


def test_document_digests(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()
    found = {r.doc_id: r.decoded_sha256 for r in byte_bpe.token_digests_job(spark, tiny).collect()}
    assert found == {d.doc_id: hashlib.sha256((d.text or "").encode()).hexdigest() for d in docs}


@pytest.mark.parametrize("large", [2, 128])
def test_a_common_passage_adds_few_comparisons(spark, monkeypatch, large):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = sentence(rng, vocabulary, 100)
    plain, joined = [], []
    for _ in range(100):
        body, own = [rng.choice(vocabulary) for _ in range(200)], sentence(rng, vocabulary, 100)
        for copy in range(4):
            body[copy * 50] = rng.choice(vocabulary)
            plain.append(" ".join([*body, own]))
            joined.append(" ".join([*body, passage]))
    compared = []

    def watch(rows, *args):
        compared.append(sum(r["count"] ** 2 for r in rows.groupBy("bucket").count().collect()))
        return compare_groups(rows, *args)

    compare_groups = text_duplicates.compare_groups
    monkeypatch.setattr(text_duplicates, "compare_groups", watch)
    monkeypatch.setattr(text_duplicates, "LARGE_FAMILY", large)
    for texts in (plain, joined):
        found = dict(text_duplicates.near_duplicate_texts(documents(spark, texts), "doc_id").select("doc_id", "component_id").collect())
        assert [found[i] for i in range(len(texts))] == [component for _, component in reachable(texts)]
    assert compared[1] < 2 * compared[0]


def test_parted_texts_grow_with_the_table_only(spark, monkeypatch):
    parted = []

    def watch(texts):
        parted.append(texts.count())
        return part(texts)

    part = text_duplicates._part_by_rare_shingles
    monkeypatch.setattr(text_duplicates, "_part_by_rare_shingles", watch)
    body = " ".join(f"w{i}" for i in range(100))
    for copies in (40, 200):
        found = text_duplicates.near_duplicate_texts(documents(spark, [f"{body} end{i}" for i in range(copies)]), "doc_id").collect()
        assert [r.component_id for r in found] == [0] * copies
    assert parted == [40, 200]


def test_letters_take_little_memory_between_tasks():
    language._letter_vectors.cache_clear()
    language._letter_numbers.cache_clear()
    tracemalloc.start()
    try:
        language.text_vectors(["some words"])
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 30 << 20


def test_rare_languages_are_learnt(spark):
    rng = random.Random(3)
    texts = [sentence(rng, ENGLISH, 20) for _ in range(2000)] + [sentence(rng, GERMAN, 20) for _ in range(5)]
    docs = documents(spark, texts, langs=["en"] * 2000 + ["de"] * 5)
    profiles = language.learn_profiles(docs, "doc_id", training_rows=20)
    assert set(profiles) == {"de", "en"}
    found = language.identify(documents(spark, [sentence(rng, GERMAN, 20)]), profiles).first()
    assert found.lang_pred == "de"


def test_many_sources_have_a_small_plan(spark):
    weights = {f"s{i}": 1 + i % 97 for i in range(3000)}
    slots = 10 * len(weights)
    cycles = mixing.nested_cycles(weights, slots, 1e6)
    assert sum(len(places) for own, _ in cycles for _, places in own.values()) + sum(len(free) for _, free in cycles) <= slots * len(cycles)
    docs = spark.range(9000).selectExpr("id", "concat('s', id % 3000) AS source")
    placed = mixing.mix_positions(docs, "id", "source", weights)
    assert placed.select("mix_position").distinct().count() == 9000
