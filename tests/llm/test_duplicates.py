"""Exact copies, similar documents and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from lakestrata.llm.exact_copies import drop_copies, label_copies
from lakestrata.llm.repeated_passages import LENGTH, multikey_order, remove_repeated_passages, stretches
from lakestrata.llm.shingles import set_ids, shingle_sets
from lakestrata.llm.similar_documents import _search, _texts, keep_one_of_similar, similar_documents

ODD = [(900, None), (901, ""), (902, "  \n"), (903, "One"), (904, "one"), (904, "one"), (905, "a b c"), (906, "a b  c"), (None, "x y")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, node string").repartition(4)


def edited_texts(seed, count=300):
    pick = random.Random(seed)
    base = [[pick.choice("abcdefghij") * pick.randint(1, 3) for _ in range(pick.choice([3, 8, 40, 80]))] for _ in range(15)]
    for i in range(count):
        words = list(pick.choice(base[:4] if i % 3 else base))
        for _ in range(pick.randint(0, max(1, len(words) // 25))):
            words[pick.randrange(len(words))] = pick.choice("xyz") * 3
        yield i, " ".join(words)


def test_label_copies(spark):
    rows = [*edited_texts(1), *ODD]
    got = label_copies(frame(spark, rows), most_frequent=3).collect()
    assert len(got) == len(rows)
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(-1 if i is None else i)
    want = sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert drop_copies(frame(spark, rows)).count() == len(groups)


def brute_components(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [500, 7])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr("lakestrata.llm.similar_documents._BLOCK", block)
    rows = [*edited_texts(5), *ODD[:-1]]
    want = brute_components(rows)
    assert sorted(map(tuple, similar_documents(frame(spark, rows)).collect())) == want
    kept = keep_one_of_similar(frame(spark, rows[:300]))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for i, _, c in want if i < 300})


def test_similar_groups_need_one_link(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(40)]
    nodes = set_ids(shingle_sets(texts)).tolist()
    wanted = spark.createDataFrame([(1, 0, 0, i < 10, n, 7 if i < 10 else 8) for i, n in enumerate(nodes)],
                                   "block long, part int, chunk int, asks boolean, node long, group long")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in _search(docs, wanted).collect()] == [(7, 8)]


def test_texts_without_candidates_are_left_out(spark):
    texts = [" ".join(f"{i}-{k}" for k in range(20)) for i in range(500)]
    wanted = spark.createDataFrame([(n,) for n in set_ids(shingle_sets(texts[:50])).tolist()], "node long")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in _texts(docs, wanted).collect()) == sorted(texts[:50])


def test_repeated_passages(spark):
    pick = random.Random(3)
    some = lambda low, high: "".join(pick.choices("ab cdé", k=pick.randint(low, high)))
    passages = [*(some(60, 400) for _ in range(8)), "a" * 300, "ab" * 150]
    rows = [(i, "".join(pick.choice([pick.choice(passages), some(0, 120)]) for _ in range(pick.randint(0, 6)))) for i in range(150)]
    seen, want = set(), []
    for i, text in [*rows, (900, None)]:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - LENGTH + 1):
            if data[at:at + LENGTH] in seen:
                gone.update(range(at, at + LENGTH))
            seen.add(data[at:at + LENGTH])
        spans = sum(k - 1 not in gone for k in gone)
        want.append((i, len(data), len(gone), spans, bytes(c for k, c in enumerate(data) if k not in gone)))
    got = remove_repeated_passages(frame(spark, [*rows, (900, None)])).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == want


def test_repeated_rows_keep_their_text(spark):
    pick = random.Random(5)
    one, two, three = ("".join(pick.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(1, one), (1, one), (2, two + one[50:250]), (2, two + one[50:250]), (3, three), (3, three), (3, three)]
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_passages(frame(spark, rows)).collect())
    assert [(i, len(t)) for i, t in got] == [(1, 300), (1, 300), (2, len(got[2][1])), (2, len(got[2][1])), *[(3, 300)] * 3]
    assert got[2] == got[3] and two.startswith(got[2][1]) and len(got[2][1]) > 290


def test_many_texts_without_an_id_keep_apart(spark):
    pick = random.Random(6)
    passage = "".join(pick.choices("abcdefgh ", k=150))
    own = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=120 + i)) for i in range(1000)]
    got = {r.n_bytes - 150: bytes(r.kept).decode()
           for r in remove_repeated_passages(frame(spark, [(None, t + passage) for t in own])).collect()}
    whole = [t for t in own if got[len(t)] == t + passage]
    assert len(whole) == 1  # the earliest keeps the passage; the others may lose a few equal letters before it
    assert all(t.startswith(got[len(t)]) and len(got[len(t)]) > len(t) - 10 for t in own if t not in whole)


def test_different_stretches_around_a_common_passage_differ():
    letters = np.random.default_rng(7).integers(97, 123, (20, 5000, 200), dtype=np.uint8)
    letters[:, :, 80:120] = np.frombuffer(b"forty bytes that all of these texts have", np.uint8)
    found = np.concatenate([stretches([t.tobytes() for t in part])[5] for part in letters])
    assert len(found) > 100_000 and len(np.unique(found)) == len(found)


def test_multikey_order():
    keys = [np.random.default_rng(i).integers(0, 3, 500) for i in range(4)]
    assert (np.stack(keys)[:, multikey_order(keys)] == np.stack(keys)[:, np.lexsort(keys[::-1])]).all()


@pytest.mark.parametrize("operator", [label_copies, similar_documents, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [(1, "x")]).where("false")).count() == 0
