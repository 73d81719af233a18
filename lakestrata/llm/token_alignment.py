"""Align the tokens of two tokenizers over the same texts and count which ones end together.

Both token sequences of a text cover the same bytes, so each is a sorted list
of byte offsets at which its tokens end. The shorter list is looked up in the
longer one by galloping: steps double until they pass the offset, then halve.
Offsets found in both cut the text into groups, and the ranks of neighbouring
hits give each group's range of tokens on either side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.byte_pairs import JOINED_SPACE, SPLIT
from lakestrata.llm.common import stored_table
from lakestrata.llm.packing import read_vocabulary

#: A space between two words. Neither tokenizer has a token that begins before and ends after such a place.
BETWEEN_WORDS = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")


def first_at_least(values: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first entry of the sorted ``values`` that is not below each ``wanted``, galloping from ``start``.

    ``start`` is at most that index, and no ``wanted`` is above the last value.
    """
    last = len(values) - 1
    low, step = start - 1, np.ones(len(start), np.int64)
    moving = np.arange(len(start))
    while len(moving):
        ahead = np.minimum(low[moving] + step[moving], last)
        moving = moving[values[ahead] < wanted[moving]]
        low[moving] += step[moving]
        step[moving] *= 2
    high = np.minimum(low + step, last)
    while (open_ := np.flatnonzero(high - low > 1)).size:
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < wanted[open_]
        low[open_[below]] = middle[below]
        high[open_[~below]] = middle[~below]
    return high


class Aligned(NamedTuple):
    """Tokens of a word on both sides: their numbers, the groups as text and the linked pairs as 64-bit integers."""

    n_first: int
    n_second: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns words, each with the space before it, and keeps what it has learned for the worker's next texts."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes, most_characters: int = 4_000_000):
        self.first = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        self.first_bytes = {i: token for token, i in vocabulary.items()}
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.cut = not any("▁" in p.lstrip("▁") for p in pieces)
        self.size = max(max(self.first_bytes) + 1, len(pieces))
        self.texts = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]
        self.words: dict[str, Aligned | None] = {}
        self.characters, self.most_characters = 0, most_characters

    def words_of(self, text: str) -> list[str]:
        """Parts of ``text`` that both tokenizers encode alone as they do in context, without the space before each."""
        if not text or not self.cut:
            return [text] * bool(text)
        if text[0] == " " or JOINED_SPACE.search(text):
            first, *rest = BETWEEN_WORDS.split(" " + text)
            return [first[1:], *rest]
        return text.split(" ")

    def learn(self, words: set[str]) -> None:
        """Align the words that are new to this worker. A word whose tokens don't spell it becomes None."""
        if self.characters > self.most_characters:
            self.words.clear()
            self.characters = 0
        new = list(words.difference(self.words))
        self.characters += sum(map(len, new))
        kept, first, second = [], [], []
        for word, b in zip(new, self.second.encode(new, num_threads=1), strict=True):
            data = (" " + word).encode()
            a = self.first.encode_ordinary(" " + word)
            if data == b"".join([self.second_bytes[i] for i in b]) == b"".join([self.first_bytes[i] for i in a]):
                kept.append(word)
                first.append(a)
                second.append(b)
            else:
                self.words[word] = None
        if kept:
            self.words.update(zip(kept, self._align(first, second), strict=True))

    def _align(self, first: list[list[int]], second: list[list[int]]) -> Iterator[Aligned]:
        """Align many words at once, laid end to end."""
        sides = []
        for own, spelling in ((first, self.first_bytes), (second, self.second_bytes)):
            counts = np.array([len(x) for x in own])
            ids = np.fromiter(chain.from_iterable(own), np.int64, counts.sum())
            used, back = np.unique(ids, return_inverse=True)
            sides.append((ids, counts, np.cumsum(np.array([len(spelling[i]) for i in used.tolist()])[back])))
        shorter, longer = sides if len(sides[0][0]) <= len(sides[1][0]) else sides[::-1]
        start = np.repeat(np.cumsum(longer[1]) - longer[1], shorter[1])
        found = first_at_least(longer[2], shorter[2], start)
        common = np.flatnonzero(longer[2][found] == shorter[2])
        ends = (common, found[common]) if shorter is sides[0] else (found[common], common)
        (a, counts_a, _), (b, counts_b, _) = sides
        size_a, size_b = (np.diff(e, prepend=-1) for e in ends)
        text = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[ends[0]], mark_b[ends[1]] = self.size, 2 * self.size
        text[np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = a + mark_a
        text[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = b + mark_b
        parts = [self.texts[i] for i in text.tolist()]
        links = (a[ends[0]] << 32 | b[ends[1]]).tobytes()
        groups = np.searchsorted(ends[0], np.cumsum(counts_a)).tolist()
        at = group = 0
        for n, m, end in zip(counts_a.tolist(), counts_b.tolist(), groups, strict=True):
            yield Aligned(n, m, end - group, "".join(parts[at:at + n + m]), links[8 * group:8 * end])
            at, group = at + n + m, end

    def align(self, text: str) -> Aligned:
        """All of a text whose words have been learned; without tokens if one of them isn't spelled by its tokens."""
        found = [self.words[w] for w in self.words_of(text)]
        if not found or None in found:
            return Aligned(0, 0, 0, "", b"")
        a, b, n, groups, links = zip(*found, strict=True)
        return Aligned(sum(a), sum(b), sum(n), "".join(groups)[:-1], b"".join(links))


_aligners: dict[bytes, Aligner] = {}


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes of every text.

    The first tokenizer is a byte-level BPE (JSON file) and reads a space
    before the text; the second is a sentencepiece model, which adds that space
    itself. Returns one row per row of ``docs``: ``doc_id, n_a, n_b``
    (tokens), ``n_groups, groups`` (decimal ids, as in ``a1,a2|b1;a3|b2,b3``)
    and ``links``, for each group the pair of tokens that end it, ``a << 32 |
    b``. A NULL or empty text, or one that either side's tokens don't spell,
    has no tokens. Repeated rows are aligned each, an empty table gives no
    rows, other columns are ignored. The driver reads both files, so executors
    need no copy.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    vocabulary = read_vocabulary(vocabulary_path)
    key = hashlib.sha256(model + repr(sorted(vocabulary.items())).encode()).digest()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        aligner = _aligners[key]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(1).to_pylist()
                aligner.learn({w for t in texts for w in aligner.words_of(t)})
                a, b, n, groups, links = zip(*map(aligner.align, texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, pa.int64()) for x in (a, b, n)), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(np.cumsum([0, *n], dtype=np.int32), np.frombuffer(b"".join(links), np.int64))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Compare the links of every row with how often their pairs are linked in the whole table.

    Adds ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its second token, ties included) and ``count_sum`` (the sum of the counts)
    in place of ``links``. ``aligned`` is written once, without what isn't
    needed. Of two tokens that end together, one spells the end of the other,
    so there are never more distinct pairs than the two vocabularies have
    bytes: their counts are broadcast.
    """
    rows = stored_table(aligned.withColumn("__row", F.monotonically_increasing_id()), "links")
    links = rows.select("__row", F.explode("links").alias("__pair"))
    counts = links.groupBy("__pair").agg(F.count("*").alias("__n"))
    second = Window.partitionBy(F.col("__pair").bitwiseAND(0xFFFFFFFF))
    counts = counts.withColumn("__best", (F.col("__n") == F.max("__n").over(second)).cast("long"))
    sums = (links.join(F.broadcast(counts), "__pair").groupBy("__row")
            .agg(F.count("*").alias("n_links"), F.sum("__best").alias("n_best"), F.sum("__n").alias("count_sum")))
    return (rows.drop("links").join(sums, "__row", "left").drop("__row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))
