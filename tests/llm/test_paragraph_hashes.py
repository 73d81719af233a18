"""Fingerprints: equality, arithmetic on paragraphs, and likeness beside the true overlap; texts are made up."""

from __future__ import annotations

import random

from lakestrata.llm.paragraph_hashes import Fingerprint, fingerprint_documents


def lines(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(12)) for _ in range(count)]


def test_paragraphs_can_be_reordered_added_and_taken():
    own = lines(1, 20)
    whole = Fingerprint.of("\n".join(own))
    assert str(whole) == str(Fingerprint.of("\n".join(reversed(own))))
    assert str(whole - Fingerprint.of(own[3])) == str(Fingerprint.of("\n".join(own[:3] + own[4:])))
    assert str(whole + Fingerprint.of("")) == str(Fingerprint.of("\n".join([*own, ""]))) != str(whole)
    assert str(whole) != str(Fingerprint.of("\n".join([*own, own[0]])))
    old, new = "\n".join(own), "\n".join(own[:9]) + "\nnew"
    assert str(whole.edited(old, new)) == str(Fingerprint.of(new))
    assert str(whole.edited(old, "other")) == str(Fingerprint.of("other"))


def test_likeness_follows_the_share_of_common_text():
    own, other = lines(2, 40), lines(3, 40)
    whole = Fingerprint.of("\n".join(own))
    for kept in (0, 10, 20, 30, 40):
        assert abs(whole.likeness(Fingerprint.of("\n".join(own[:kept] + other[kept:]))) - kept / 40) < 0.2
    assert Fingerprint.of("").likeness(Fingerprint.of("")) == 1 and Fingerprint.of("").likeness(whole) < 0.2


def test_documents_with_their_next_ones(spark):
    rows = [(i * 7 % 101 - 20, "\n".join(lines(i, i % 9 + 1))) for i in range(101)]
    rows += [(500, ""), (501, None), (502, "é"), (503, "日本\n" * 50_000), (600, rows[0][1]), (None, "without an id")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, guest string").repartition(5)
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(got) == len(rows)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: -1e9 if r[0] is None else r[0])
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (got[i].n_chars, got[i].edited) == (len(text), edited)
        assert got[i].fingerprint == str(Fingerprint.of(text)) and got[i].edited_fingerprint == str(Fingerprint.of(edited))
        assert got[i].near_next == Fingerprint.of(text).likeness(Fingerprint.of(after)) <= 1
    assert got[600].fingerprint == got[rows[0][0]].fingerprint


def test_repeated_ids_and_few_rows(spark):
    def run(rows):
        return sorted(tuple(r)[:3] for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())

    assert run([]) == []
    assert run([(1, "abcd")]) == [(1, 4, "abca")]
    assert run([(1, "abcd"), (1, "abcd"), (1, "wxyz")]) == [(1, 4, "abca"), (1, 4, "abcw"), (1, 4, "wxya")]
