"""Group spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into another.

Two such words agree in the first or in the last half of the shorter one. Words
that share a half start in the same state of the vocabulary's acceptor, so each
shared half is a partition of its own. There the rest of the words becomes a
minimal acceptor, which is composed with a transducer for one edit and with
itself; every path that the composition accepts is a pair of variants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import stored, stored_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Acceptor:
    """Minimal acceptor of a sorted list of distinct words, which also numbers them in their order.

    ``arcs[state]`` maps a letter to the next state and to the number of the
    state's words that come before those of the letter. States are numbered so
    that an arc always leads to a smaller one.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.count: list[int] = []
        known: dict[tuple, int] = {}
        open_: list[tuple[bool, dict]] = [(False, {})]  # states along the last word that may still grow
        last = ""
        for n, word in enumerate([*words, ""]):  # the empty word at the end closes all states
            same = len(commonprefix([last, word]))
            for letter in reversed(last[same:]):
                final, arcs = open_.pop()
                open_[-1][1][letter] = self._state(known, final, arcs)
            open_ += [(False, {}) for _ in word[same:]]
            if n < len(words):
                open_[-1] = (True, open_[-1][1])
            last = word
        self.start = self._state(known, *open_[0])

    def _state(self, known: dict[tuple, int], final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in known:
            known[key] = len(self.arcs)
            before, numbered = int(final), {}
            for letter, state in arcs.items():
                numbered[letter] = state, before
                before += self.count[state]
            self.arcs.append(numbered)
            self.final.append(final)
            self.count.append(before)
        return known[key]

    def common(self, p: int, q: int, i: int, j: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Numbers, from ``i`` and ``j`` on, of the words that states ``p`` and ``q`` share; none starts with ``but``."""
        todo = [(p, q, i, j)]
        while todo:
            p, q, i, j = todo.pop()
            if self.final[p] and self.final[q]:
                yield i, j
            mine, other = self.arcs[p], self.arcs[q]
            for letter in mine.keys() & other.keys():
                if letter != but:
                    (p2, i2), (q2, j2) = mine[letter], other[letter]
                    todo.append((p2, q2, i + i2, j + j2))
            but = ""

    def one_edit_apart(self) -> list[tuple[int, int]]:
        """Pairs of numbers of words that one edit turns into each other, each pair once.

        Before the edit both copies of the acceptor are in the same state, so
        the pairs of each state are found once and serve all ways that lead there.
        """
        pairs: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            own = []
            left = list(arcs.items())
            for k, (letter, (p, i)) in enumerate(left):
                own += [(i + x, i + y) for x, y in pairs[p]]
                own += self.common(p, state, i, 0, letter)  # deleted; of equal letters in a row, the last
                for _, (q, j) in left[k + 1:]:
                    own += self.common(p, q, i, j)  # replaced
            pairs.append(own)
        return pairs[self.start]


def count_words(docs: DataFrame, letters: str, least_length: int, least_count: int, damage: int) -> DataFrame:
    """``word, n``: how often each run of ``letters`` occurs in all texts, after damage to one in ``damage`` of them.

    Only A-Z are lower-cased. A run whose checksum with its document's id is
    divisible by ``damage`` loses one letter.
    """
    run = F.translate("run", UPPER, LOWER)
    # A run of least_length letters or more is matched from its first letter on, so it is always a whole run.
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all("text", F.lit(f"[{letters}]{{{least_length},}}"), F.lit(0))).alias("run")).select("id", run.alias("run"))
    check = F.crc32(F.concat_ws(":", "id", "run"))
    at = (check % F.length("run")).cast("int")
    cut = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))
    return (words.select(F.when(check % damage == 0, cut).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _halves() -> Column:
    """The halves by which a word can meet its variants, each with the rest of the word; last halves are reversed."""
    length, back = F.length("word"), F.reverse("word")
    first = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))
    last = F.array_distinct(F.array(F.floor((length + 1) / 2), F.floor(length / 2)))

    def parts(side: str, word: Column, sizes: Column) -> Column:
        return F.transform(sizes, lambda n: F.struct(
            F.concat(F.lit(side), word.substr(F.lit(1), n.cast("int"))).alias("half"),
            word.substr(n.cast("int") + 1, length).alias("rest")))

    return F.concat(parts(">", F.col("word"), first), parts("<", back, last))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words`` (``word, n``, distinct) that are one edit apart, both ways round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found: tuple[list, list, list] = ([], [], [])
        for half, group in groupby(rows, lambda r: r[0]):
            _, rests, counts = zip(*group, strict=True)
            if len(rests) < 2:
                continue
            side, shared = half[0], half[1:]
            words = [shared + r for r in rests] if side == ">" else [(shared + r)[::-1] for r in rests]
            for i, j in Acceptor(rests).one_edit_apart():
                u, v = words[i], words[j]
                shorter = min(len(u), len(v))
                # Each pair belongs to one half only: the first if the words agree that far, else the last.
                if (shorter // 2 if side == ">" else (shorter + 1) // 2) != len(shared) or (
                        side == "<" and u[:shorter // 2] == v[:shorter // 2]):
                    continue
                for column, both in zip(found, ((u, v), (v, u), (counts[j], counts[i])), strict=True):
                    column.extend(both)
            if len(found[0]) > 50_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["word", "near", "near_n"])
                found = ([], [], [])
        if found[0]:
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["word", "near", "near_n"])

    return (words.select(F.explode(_halves()).alias("part"), "n").select("part.half", "part.rest", "n")
            .repartition("half").sortWithinPartitions("half", "rest")
            .mapInArrow(run, "word string, near string, near_n long"))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root``: where following ``form`` from word to word ends, after at most ``steps`` steps.

    Each join doubles the number of steps that a row has taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(steps, 1))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ", least_length: int = 7, least_count: int = 2,
                      dominance: int = 10, damage: int = 31) -> DataFrame:
    """Every word of the corpus with the more usual spelling that it most likely stands for.

    Words are runs of ``letters`` with ``least_length`` letters and
    ``least_count`` occurrences at least; one run in ``damage`` loses a letter
    first, which makes misspellings of known origin. Returns ``word, form,
    root, n, n_near, form_n``: ``form`` is the most frequent word one edit away
    (ties: the first in code-point order) if it is ``dominance`` times as
    frequent, else NULL; ``root`` is where forms lead in the end. A NULL text
    has no words, a NULL id counts as empty text, repeated rows count each, and
    an empty table gives no rows. Other columns are ignored.
    """
    words = stored_table(count_words(docs, letters, least_length, least_count, damage), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= dominance * F.col("n")
    found = stored_table(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = last_forms(found.where("form is not null"), int(math.log(most, dominance)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
