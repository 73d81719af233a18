"""Spelling variants against a comparison of all pairs of words; texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from lakestrata.llm.spelling_variants import Acceptor, spelling_variants


def one_edit(u: str, v: str) -> bool:
    u, v = sorted((u, v), key=len)
    if len(v) - len(u) > 1 or u == v:
        return False
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v, strict=True)) == 1
    return any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def test_composition_accepts_the_pairs_one_edit_apart():
    pick = random.Random(5)
    words = sorted({"".join(pick.choices("abc", k=pick.randint(0, 6))) for _ in range(250)})
    acceptor = Acceptor(words)
    found = [tuple(sorted(p)) for p in acceptor.one_edit_apart()]
    want = {(i, j) for j, v in enumerate(words) for i, u in enumerate(words[:j]) if one_edit(u, v)}
    assert len(found) == len(set(found)) and set(found) == want
    assert len(acceptor.arcs) < len(Acceptor([w + str(i) for i, w in enumerate(words)]).arcs)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(8)
    base = ["spelling", "variant", "élégance", "grouping", "aaaaaaaa", "transducer", "Straße" * 2]
    rows = []
    for i in range(120):
        words = []
        for _ in range(60):
            word = list(base[min(int(pick.expovariate(0.7)), len(base) - 1)])
            if pick.random() < 0.1:
                at = pick.randrange(len(word))
                word[at:at + pick.randint(0, 1)] = pick.choice(["", "e", "a"])
            words.append("".join(word))
        rows.append((i, pick.choice([" ", ", ", "-", "1"]).join(words)))
    return [*rows, rows[0], (200, None), (201, ""), (None, "Grouping grouping short"), (202, "x" * 30_000 + " " + "x" * 29_999),
            (203, "x" * 30_000 + " " + "x" * 29_999), (204, "SPELLING Élégance Ärger"),
            (205, "chained " * 2 + "chainedx " * 20 + "chainedxy " * 200)]


def test_variants(spark):
    rows = made_up_texts()
    n = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 31 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            n[word] += len(word) >= 7
    n = {w: k for w, k in n.items() if k > 1}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}
    want = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, word string").repartition(5)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == want
    assert len(form) > 20 and any(want[w][1] != v for w, v in form.items())
    assert spelling_variants(docs.where("doc_id < 0")).count() == 0
