"""Fitted operators: held-out labels, made-up pages, personal data (invented for the test) and exact vector search."""

from __future__ import annotations

import itertools
import os
import re
from html.parser import HTMLParser

import numpy as np

from lakestrata.llm import main_text, personal_data, quality, toxicity
from lakestrata.llm.common import read_table
from lakestrata.llm.nearest_vectors import nearest_vectors


def _accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(f"{label} is not null"), "doc_id").collect()
    return np.mean([r.predicted == r[label] for r in rows]), rows


def test_quality_and_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    assert _accuracy(quality.score_quality(docs, quality.train_quality(docs, labels)), labels, "quality")[0] > 0.95
    model = toxicity.train_toxicity(docs, labels)
    accuracy, rows = _accuracy(toxicity.score_toxicity(docs, model), labels, "toxic")
    assert accuracy > 0.92 and np.mean([r.toxic for r in rows if r.predicted]) > 0.95
    lang = dict(docs.select("doc_id", "lang").collect())
    for group in ("de", "en", "es", "fr"):
        assert np.mean([r.predicted for r in rows if r.toxic and lang[r.doc_id] == group]) > 0.6, group
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "fine")], "doc_id long, text string")
    assert toxicity.score_toxicity(odd, model).where("predicted = 0").count() == 3


def test_main_text_in_a_layout_without_semantic_elements(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    page = ("<html><head><title>T</title></head><body><div class='cookie-notice'>We use cookies</div><nav><a href=x>Home</a></nav>"
            "<div class='content'><h1>Big news</h1><p>Hello &amp; good <b>day</b>.</p><p>More text is here for you.</p></div>"
            "<div class='comments'><div class='comment'><p>Nice one!</p></div></div><footer>(c) me</footer></body></html>")
    made = spark.createDataFrame([(1, "u", page), (2, "u", None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(made, main_text.train_labeller(pages)).collect()}
    assert got == {1: "Big news Hello & good day. More text is here for you.", 2: ""}


class _Article(HTMLParser):
    """Text blocks of the article element, without the elements that stand beside the text."""

    def __init__(self):
        super().__init__()
        self.inside, self.blocks = 0, [""]

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        self.blocks += [""] * (tag not in ("b", "i", "a", "em", "strong", "span"))

    def handle_endtag(self, tag):
        self.inside -= tag == "article"
        self.blocks += [""] * (tag not in ("b", "i", "a", "em", "strong", "span"))

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_main_text_equals_the_article_of_every_page(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.train_labeller(pages)).collect()}
    for r in pages.collect():
        parser = _Article()
        parser.feed(r.html or "")
        parser.close()
        assert got[r.page_id] == " ".join(" ".join(b.split()) for b in parser.blocks if b.strip()), r.page_id


def test_personal_data_patterns_match_the_plain_ones():
    pick = np.random.default_rng(2)
    parts = ["1", "22", "333", ".", ".", "@", "a", "b-", "+", "%", " ", "-", "(", ")", "4111111111111111", "é"]
    for _ in range(5000):
        text = "".join(pick.choice(parts, pick.integers(1, 24)))
        emails = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if max(map(int, m.group().split("."))) <= 255]
        assert [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")] == emails + addresses


def test_field_finds_plainer_spellings_of_known_numbers_and_addresses(spark):
    """All numbers and addresses are made up for the test."""
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    model = personal_data.train_field(docs)
    filler = " and 3 more words" * 2000  # evidence has to cross a long text
    text = (f"Call +1 (017) 555-7713 today.{filler} Or later: 0175557713, or write to ann.lee@mail.example.com;{filler}"
            " again ann.lee(at)mail.example.com. In 2019, item 99887766554 and 1234567890123456 were sold.")
    certain, both = personal_data.find_spans([text], model)[0]
    assert [text[a:b] for _, a, b in certain] == ["ann.lee@mail.example.com", "+1 (017) 555-7713"]
    assert [(k, text[a:b]) for k, a, b in both] == [
        ("email", "ann.lee@mail.example.com"), ("email", "ann.lee(at)mail.example.com"),
        ("phone", "+1 (017) 555-7713"), ("phone", "0175557713")]
    touching = "Now +1 (826) 555-4081 190.137.20.4 then"  # the phone pattern takes both for one number that is too long
    assert [touching[a:b] for _, a, b in personal_data.find_spans([touching], model)[0][1]] == ["190.137.20.4", "+1 (826) 555-4081"]


def test_messages_equal_full_enumeration_on_a_tree():
    pick = np.random.default_rng(3)
    own, ties = pick.normal(size=(5, 3)), pick.uniform(0, 3, (4, 3))
    edges = np.array([(0, 1), (1, 2), (1, 3), (3, 4)])
    want = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(own[i, k] for i, k in enumerate(labels)) + sum(t[labels[a]] for (a, b), t in zip(edges, ties) if labels[a] == labels[b]))
        want[range(5), labels] += weight
    got = personal_data.pass_messages(own, edges, ties, rounds=60)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_masking_keeps_columns_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, "write to ann.1@mail.example.com now", 5), (2, None, 0)], "doc_id long, text string, n_chars long")
    masked = personal_data.mask_personal_data(docs, personal_data.train_field(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in masked] == [(1, "write to <EMAIL> now", 20), (2, None, None)]


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(4)
    rows = [(i, (pick.normal(size=8) * pick.choice([0.2, 1, 3])).tolist()) for i in range(400)]
    rows += [(500, None), (550, [float("nan")] * 8), (600, rows[7][1]), (601, rows[7][1])]
    good = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in rows if v and np.isfinite(v).all()]
    want = [(q, n + 1, i, -s) for q, a in good if q % 50 == 0
            for n, (s, i) in enumerate(sorted((-int(a @ b), i) for i, b in good if i != q)[:5])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted(want)
