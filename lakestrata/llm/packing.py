"""Pack tokenised documents into sequences of a fixed length.

The plan depends only on how many pieces have each length. Lengths are grouped
into narrow classes; patterns of up to three classes that fill a sequence are
fitted to the class counts by non-negative least squares, rounded down, and
whatever is left is packed best-fit, longest first, into the remaining room.
The plan has a few thousand entries whatever the size of the corpus; Spark
numbers the pieces of each length and looks their places up in it.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.byte_pairs import JOINED_SPACE, SPLIT
from lakestrata.llm.common import stored


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length in neighbouring sequences, ``each`` in one, from ``offset`` on."""

    length: int
    count: int
    each: int
    sequence: int
    offset: int


def fill_patterns(total: int) -> np.ndarray:
    """All ways to write ``total`` as a sum of one to three positive numbers; a missing one is 0."""
    a, b = np.meshgrid(np.arange(total // 3 + 1), np.arange(total + 1), indexing="ij")
    c = total - a - b
    keep = (a <= b) & (b <= c) & ~((b == 0) & (a > 0))
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_counts(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns with the least squared error against ``wanted`` class counts.

    Active-set method: the pattern that helps most joins, the unconstrained
    optimum of the joined ones is found, and a pattern that would turn
    negative leaves.
    """
    scale = max(float(wanted.max()), 1.0)
    goal = wanted / scale
    columns = np.zeros((len(goal), len(patterns)))
    for part in patterns.T:
        np.add.at(columns, (part, np.arange(len(patterns))), part > 0)
    x, joined = np.zeros(len(patterns)), []
    for _ in range(4 * len(goal)):
        gain = columns.T @ (goal - columns @ x)
        gain[joined] = 0
        best = int(gain.argmax())
        if gain[best] < 1e-7:
            break
        joined.append(best)
        while joined:
            own = columns[:, joined]
            z = np.linalg.solve(own.T @ own + 1e-10 * np.eye(len(joined)), own.T @ goal)
            if z.min() > 0:
                x[joined] = z
                break
            now = x[joined]
            falling = z <= 0
            step = (now[falling] / np.maximum(now[falling] - z[falling], 1e-300)).min()
            x[joined] = np.maximum(now + step * (z - now), 0)
            out = [j for j in joined if x[j] <= 1e-12]
            x[out] = 0
            joined = [j for j in joined if j not in set(out)] if out else joined[:-1]
    return x * scale


def plan_packing(histogram: dict[int, int], capacity: int, class_width: int = 8) -> list[Run]:
    """Places for ``histogram[length]`` pieces of each length (1 to ``capacity``), in runs.

    The pieces of a length are taken in the order of its runs.
    """
    left = dict(histogram)
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    open_: list[int] = []  # the keys of ``room``, sorted
    sequences = 0

    def add_room(free: int, first: int, count: int) -> None:
        if free > 0 and count:
            if free not in room:
                insort(open_, free)
            room[free].append((first, count))

    classes = capacity // class_width
    members: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        members[-(-length // class_width)].append(length)
    if capacity % class_width == 0 and classes >= 3:
        wanted = np.zeros(classes + 1)
        for length, count in left.items():
            wanted[-(-length // class_width)] += count
        patterns = fill_patterns(classes)
        repeats = fit_counts(patterns, wanted)
        for k in np.argsort(-repeats, kind="stable")[: 4 * classes]:
            todo = int(repeats[k] + 1e-6)
            slots = [int(c) for c in patterns[k] if c]
            while todo > 0:
                taken: dict[int, int] = defaultdict(int)
                lengths = []
                for c in slots:
                    length = next((n for n in reversed(members[c]) if left[n] > taken.get(n, 0)), 0)
                    lengths.append(length)
                    taken[length] += 1
                if 0 in lengths:
                    break
                count = min(todo, *(left[n] // t for n, t in taken.items()))
                offset = 0
                for length in lengths:
                    runs.append(Run(length, count, 1, sequences, offset))
                    left[length] -= count
                    offset += length
                add_room(capacity - offset, sequences, count)
                sequences += count
                todo -= count
    for length in sorted((n for n in left if left[n]), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(open_, length)
            if at < len(open_):
                free = open_[at]
                first, count = room[free].pop()
                if not room[free]:
                    del room[free]
                    open_.pop(at)
                each = min(free // length, -(-todo // count))
                full = min(count, todo // each)
                runs.append(Run(length, full * each, each, first, capacity - free))
                add_room(free - each * length, first, full)
                add_room(free, first + full, count - full)
                todo -= full * each
            else:
                each = min(capacity // length, todo)
                full = todo // each
                runs.append(Run(length, full * each, each, sequences, 0))
                add_room(capacity - each * length, sequences, full)
                sequences += full
                todo -= full * each
    return runs


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer's JSON file whose merges are in the order of the ids."""
    with open(path, encoding="utf-8") as file:
        stored_tokens = json.load(file)
    special = {t["content"] for t in stored_tokens["added_tokens"]}
    byte_of = _byte_characters()
    return {bytes(byte_of[c] for c in token): i for token, i in stored_tokens["model"]["vocab"].items()
            if token not in special}


class _Words(dict):
    """Token ids, as little-endian 32-bit integers, of each word the worker has met, with the space before it."""

    def __init__(self, ranks: dict[bytes, int], most: int = 1_000_000):
        super().__init__()
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.most = most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.verbatim(" " + word)
        return ids

    def verbatim(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text. A space before a word always starts a new piece; white space in a row belongs together."""
        if JOINED_SPACE.search(text):
            return self.verbatim(text)
        first, *rest = text.split(" ")
        return self.verbatim(first) + b"".join(map(self.__getitem__, rest))


_words: dict[int, _Words] = {}


def tokenised_pieces(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered by length within their task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        words = _words.setdefault(size, None)
        if words is None:
            words = _words[size] = _Words(shared.value)
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 task, int(seen[length])))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()],
                                                strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all documents into sequences.

    Only a document longer than ``capacity`` is cut: all its pieces but the
    first are full. Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. A NULL text counts as empty and still
    takes one token; repeated rows are packed each; an empty table gives no
    rows; columns besides ``doc_id`` and ``text`` are ignored. Each text is
    tokenised once; what is stored and shuffled are a few numbers a piece.
    """
    pieces = stored(tokenised_pieces(docs, read_vocabulary(vocabulary_path), capacity, end_id))
    counts = pieces.groupBy("length", "task").count()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = defaultdict(list)
    for run in plan_packing(histogram, capacity) if histogram else []:
        runs[run.length].append(run)
    table = {n: (np.cumsum([0] + [r.count for r in own])[:-1], np.array([(r.each, r.sequence, r.offset) for r in own]))
             for n, own in runs.items()}
    plan = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, rows in pd.Series(np.arange(len(length))).groupby(length.to_numpy()):
            starts, own = plan.value[n]
            at = nth.to_numpy()[rows]
            k = np.searchsorted(starts, at, side="right") - 1
            inside = at - starts[k]
            out[rows, 0] = own[k, 1] + inside // own[k, 0]
            out[rows, 1] = own[k, 2] + inside % own[k, 0] * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = (pieces.join(counts.select("length", "task", before.alias("before")), ["length", "task"])
                .withColumn("place", place("length", F.col("nth") + F.col("before"))))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
