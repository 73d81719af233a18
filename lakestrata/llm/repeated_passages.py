"""Remove passages that repeat across or within documents, by sorted suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier
in the corpus. Comparing the suffix at every byte would move the corpus a
hundred times over, so the work is narrowed first without losing a match:

1. Every string of ``LENGTH`` bytes has an anchor, its substring of ``GRAM``
   bytes with the least hash. Neighbouring strings with the same anchor form a
   stretch. Stretches that are equal as a whole are settled at once: all but
   the earliest go.
2. Stretches that share only the anchor may still share some strings, where the
   bytes beside the anchor agree. The suffixes at these places are dealt out
   by sampled splitters of their leading bytes and sorted in each bucket by
   multikey quicksort; of equal strings the earliest stays. A string that
   reaches over a bucket's border is compared with the bucket before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import by_size, scramble, stored_table
from lakestrata.llm.shingles import STEP, powers_of

LENGTH, GRAM = 100, 32
_BESIDE = (LENGTH - GRAM) // 2  # two equal strings agree on so many bytes left or right of their anchor
_BYTES = scramble(np.arange(1001, 1257, dtype=np.uint64))


class _Rolling:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        power, self.back = powers_of(len(data))
        self.sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power[:len(data)], dtype=np.uint64)]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64) * STEP)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of all ``texts``: text, first string, number of strings, anchor, and hashes of anchor, stretch and context."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, *[none.view(np.uint64)] * 3
    rolling = _Rolling(data)
    at = np.arange(len(data) - GRAM + 1)
    value, place, width = rolling(at, at + GRAM), at.astype(np.int32), 1
    while width < LENGTH - GRAM + 1:  # least value of 2, 4, 8 ... neighbours, the leftmost of equal ones
        step = min(width, LENGTH - GRAM + 1 - width)
        right = value[step:] < value[:-step]
        value = np.where(right, value[step:], value[:-step])
        place = np.where(right, place[step:], place[:-step])
        width += step
    ends = np.cumsum([len(t) for t in texts])
    text = np.searchsorted(ends, np.arange(len(place)), side="right")
    inside = np.arange(len(place)) + LENGTH <= ends[text]
    new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(inside & new)
    count = np.add.reduceat(inside, np.flatnonzero(new))[inside[new]] if len(first) else none
    text, anchor, start = text[first], place[first].astype(np.int64), (ends - [len(t) for t in texts])[text[first]]
    left, right = rolling(np.maximum(anchor - _BESIDE, start), anchor), rolling(
        anchor + GRAM, np.minimum(anchor + GRAM + _BESIDE, ends[text]))
    whole = scramble(rolling(first, first + count + LENGTH - 1) + (anchor - first).astype(np.uint64))
    context = (left & np.uint64(0xFFFF)) << np.uint64(16) | right & np.uint64(0xFFFF)
    return text, first - start, count, anchor - start, value[first], whole, context


def _anchors(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_size(pc.binary_length(batch.column(2)).to_pylist(), 1 << 20):
                texts = [t.encode() for t in batch.column(2).slice(a, b - a).to_pylist()]
                text, first, count, anchor, gram, whole, context = stretches(texts)
                ids, versions = (batch.column(k).slice(a, b - a).take(pa.array(text)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), ids,
                     versions, pa.array(first << 14 | count << 7 | anchor - first), pa.array(context.view(np.int64))],
                    ["gram", "whole", "doc_id", "version", "place", "context"])

    return docs.mapInArrow(run, "gram long, whole long, doc_id long, version long, place long, context long")


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Sorted columns without repeated ones: the same place of the same text, from a document that is stored twice."""
    return rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]]


def _compare_stretches(anchors: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs again: ``repeated`` if an equal stretch comes earlier."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row, with whether it is repeated and shares its anchor with the row before

        def out(rows: np.ndarray, repeated: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array(r[shared]) for r in np.delete(rows, 1, axis=0)), pa.array(repeated[shared])],
                                              ["gram", "doc_id", "version", "place", "context", "repeated"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            first = np.zeros(1, bool), np.zeros(1, bool)
            if waiting is not None:
                rows, first = np.column_stack([waiting[0], rows]), waiting[1:]
            rows = _distinct(rows)
            same = rows[0, 1:] == rows[0, :-1]
            repeated = np.r_[first[0], same & (rows[1, 1:] == rows[1, :-1])]
            shared = np.r_[first[1], same]
            waiting = rows[:, -1:], repeated[-1:], shared[-1:]
            yield out(rows[:, :-1], repeated[:-1], (shared | np.r_[same, False])[:-1])
        if waiting is not None:
            yield out(*waiting)

    return (anchors.repartition("gram").sortWithinPartitions("gram", "whole", "doc_id", "version", "place")
            .mapInArrow(run, "gram long, doc_id long, version long, place long, context long, repeated boolean"))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: quicksort by the first, then each run of equal ones by the next."""
    order = np.argsort(keys[0], kind="quicksort")
    tied = np.zeros(len(order), bool)
    run = np.zeros(len(order), np.int64)
    for key, nxt in zip(keys, keys[1:], strict=False):
        ordered = key[order]
        new = np.r_[True, (ordered[1:] != ordered[:-1]) | (run[1:] != run[:-1])]
        run = np.cumsum(new)
        tied = ~(new & np.r_[new[1:], True])
        at = np.flatnonzero(tied)
        inner = nxt[order[at]]
        by_key = np.argsort(inner, kind="quicksort")
        order[at] = order[at][by_key[np.argsort(run[at][by_key], kind="stable")]]
    return order


def _first(place: np.ndarray) -> np.ndarray:
    return place >> 14


def _suffixes(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """``lead, whole, doc_id, version, place`` of every string that may occur in another stretch with the same anchor."""
    beside = {n: F.count("*").over(Window.partitionBy("gram", n)) > 1 for n in ("left", "right")}
    open_ = (shared.where(~F.col("repeated"))
             .withColumns({"left": F.shiftrightunsigned("context", 16).bitwiseAND(0xFFFF),
                           "right": F.col("context").bitwiseAND(0xFFFF)})
             .withColumn("by_left", beside["left"]).withColumn("by_right", beside["right"]).where("by_left or by_right")
             .groupBy("doc_id", "version")
             .agg(F.collect_list("place").alias("places"), F.collect_list("by_left").alias("by_left"),
                  F.collect_list("by_right").alias("by_right")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text, places, by_left, by_right in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                place = np.array(places)
                count, anchor = place >> 7 & 127, place & 127
                # Equal strings agree left of the anchor if it lies late in them, and right of it if it lies early.
                low = np.where(by_left, 0, np.maximum(anchor - _BESIDE, 0))
                high = np.where(by_right, count, np.minimum(anchor - _BESIDE + 1, count))
                many = np.maximum(high - low, 0)
                start = np.repeat(_first(place) + low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
                lead = np.zeros(len(start), np.uint64)
                for k in range(8):
                    lead = lead << np.uint64(8) | data[start + k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((lead ^ np.uint64(1 << 63)).view(np.int64)),
                     pa.array(_Rolling(data)(start, start + LENGTH).view(np.int64)),
                     pa.array(np.full(len(start), doc_id, np.int64)), pa.array(np.full(len(start), version, np.int64)),
                     pa.array(start << 14 | 1 << 7)],
                    ["lead", "whole", "doc_id", "version", "place"])

    return (texts.join(open_, ["doc_id", "version"]).select("doc_id", "version", "text", "places", "by_left", "by_right")
            .mapInArrow(run, "lead long, whole long, doc_id long, version long, place long"))


def _repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """``doc_id, version, place`` of the strings that an earlier equal one precedes."""
    keys = ["lead", "whole", "doc_id", "version", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = [np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows]
        if not bucket:
            return
        rows = np.concatenate(bucket, axis=1)
        rows = _distinct(rows[:, multikey_order(list(rows))])
        again = np.r_[False, (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)]
        border = np.r_[True, np.zeros(again.sum(), bool)]
        keep = np.r_[0, np.flatnonzero(again)]
        last = [np.where(border, r[-1], 0) for r in rows[:2]]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(r[keep]) for r in rows), *map(pa.array, last),
             pa.array(np.where(border, TaskContext.get().partitionId(), -1).astype(np.int32))],
            [*keys, "last_lead", "last_whole", "bucket"])

    sorted_ = suffixes.repartitionByRange(*keys).mapInArrow(
        run, "lead long, whole long, doc_id long, version long, place long, last_lead long, last_whole long, bucket int")
    before = Window.orderBy("bucket")  # one row for each bucket
    over_border = (sorted_.where("bucket >= 0")
                   .withColumns({n: F.lag(n).over(before) for n in ("last_lead", "last_whole")})
                   .where("lead = last_lead and whole = last_whole"))
    return sorted_.where("bucket < 0").select("doc_id", "version", "place").union(over_border.select("doc_id", "version", "place"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that a string of ``LENGTH`` bytes covers which also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    byte. Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row
    (``kept`` is binary: a cut can fall inside a character). A NULL text
    counts as empty; exactly repeated rows count as one document, so none of
    them is earlier than the other. A NULL ``doc_id`` is treated as the
    smallest number.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    shared = stored_table(_compare_stretches(_anchors(texts)), "stretches")
    places = (shared.where("repeated").select("doc_id", "version", "place").union(_repeated_suffixes(_suffixes(texts, shared)))
              .groupBy("doc_id", "version").agg(F.collect_list("place").alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode()
                place = np.array(places.as_py() or [], np.int64)
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, _first(place), 1)
                np.add.at(steps, _first(place) + (place >> 7 & 127) + LENGTH - 1, -1)
                gone = np.cumsum(steps)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int(np.diff(np.r_[0, gone]).clip(0).sum()),
                             np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                                              pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(places, ["doc_id", "version"], "left").select("doc_id", "text", "places")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") > -(2**63), F.col("doc_id"))))
