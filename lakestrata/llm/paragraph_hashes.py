"""Fingerprints of documents that paragraphs can be added to and taken from.

A paragraph (a line) is hashed to a wide vector of unsigned integers, and a
document's fingerprint is the sum of its paragraphs' vectors, each component
modulo a power of two. So the order of paragraphs doesn't matter, and an edited
text's fingerprint follows from the old one by subtracting what went and adding
what came. Two parts of the vector serve two questions:

* four components modulo 2^64 come from a digest of the whole paragraph and
  tell whether two documents hold the same paragraphs;
* 256 components modulo 2^16 count the paragraph's 16-byte windows, each with
  sign +1 or -1, and tell how much of two documents is alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import MIX

COUNTERS = 256
WINDOW = 16
_GAP = b"\0" * (WINDOW - 1)
_CHUNK = 1 << 18
_LEAST = -(2**63)


class Fingerprint:
    """The sum of the vectors of some paragraphs."""

    def __init__(self, digests: np.ndarray, counters: np.ndarray):
        self.digests, self.counters = digests, counters

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Of all paragraphs of ``text``; an empty text is one empty paragraph."""
        data = text.encode()
        digests = np.zeros(4, np.uint64)
        for paragraph, n in Counter(data.split(b"\n")).items():
            digests += np.frombuffer(hashlib.blake2b(paragraph, digest_size=32).digest(), "<u8") * np.uint64(n)
        # A gap before and after each paragraph keeps every window inside one; windows of zeros alone don't count.
        spread = _GAP + data.replace(b"\n", _GAP) + _GAP
        counters = np.zeros(2 * COUNTERS, np.int64)
        for start in range(0, len(spread) - WINDOW + 1, _CHUNK):
            size = min(_CHUNK, len(spread) - WINDOW + 1 - start)
            left, right = (np.ndarray(size, "<u8", spread, start + k, 1) for k in (0, 8))
            mixed = (left * MIX ^ right) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
            counters += np.bincount((mixed >> np.uint64(55)).astype(np.int64)[(left | right) > 0], minlength=2 * COUNTERS)
        return cls(digests, (counters[::2] - counters[1::2]).astype(np.uint16))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digests + other.digests, self.counters + other.counters)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digests - other.digests, self.counters - other.counters)

    def __str__(self) -> str:
        return base64.b64encode(self.digests.astype("<u8").tobytes() + self.counters.astype("<u2").tobytes()).decode()

    def edited(self, old: str, new: str) -> Fingerprint:
        """Fingerprint of ``new`` from that of ``old``, by the paragraphs from the first changed one on."""
        same = _common_start(old, new)
        same = old.rfind("\n", 0, same) + 1
        return self - Fingerprint.of(old[same:]) + Fingerprint.of(new[same:]) if same else Fingerprint.of(new)

    def likeness(self, other: Fingerprint) -> float:
        """Share of windows in common, 0 to 1, within about 0.06; 1 for equal paragraphs."""
        if (self.digests == other.digests).all():
            return 1.0
        a, b = self.counters.astype(np.int16).astype(float), other.counters.astype(np.int16).astype(float)
        size = np.sqrt((a @ a) * (b @ b))
        return float(np.clip(a @ b / size, 0, 1)) if size else 0.0


def _common_start(a: str, b: str) -> int:
    """Number of characters that both texts begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def with_next_rows(docs: DataFrame) -> DataFrame:
    """Range-partition ``id, text`` by id, each partition followed by the first row of the next one.

    That row has ``guest`` set; the last partition is followed by the first
    row of all. Rows are sorted, guests last. Only the bounds and one id for
    each partition go to the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy()).astype(np.int32))

    heads = sorted(docs.groupBy(part("id").alias("part")).agg(F.min("id").alias("id")).collect())
    before = {head.id: heads[k - 1].part for k, head in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy()).tolist()
        return pd.Series([[p, before[i]] if i in before else [p] for p, i in zip(own, ids.tolist(), strict=True)])

    return (docs.select("id", "text", F.posexplode(places("id")).alias("guest", "part"))
            .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("guest", "id", "text")
            .select("id", "text", F.col("guest").cast("boolean").alias("guest")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and what it becomes when its end is replaced by the start of the next document.

    The next document is the one with the next larger ``doc_id`` (after the
    last, the first); the last quarter of a text's characters gives way to as
    many from there, or all. Returns one row per row of ``docs``: ``doc_id,
    n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``;
    the last two are the likeness of the text's fingerprint to those of the
    edited text and of the next document. A NULL text counts as empty, a NULL
    id as the smallest. Rows that share an id follow one another by text. An
    empty table gives no rows, other columns are ignored. Texts are shuffled
    once and streamed through their tasks. Counts of a window wrap at 2^16,
    which can disturb the likeness of texts that repeat a passage over 32,767
    times, but not their equality.
    """
    rows = with_next_rows(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("id"),
                                      F.coalesce("text", F.lit("")).alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        waiting = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(*batch.columns, strict=True):
                text = text.as_py()
                own = Fingerprint.of(text)
                if waiting:
                    last_id, last, mark = waiting
                    cut = len(last) // 4
                    edited = last[:len(last) - cut] + text[:cut]
                    changed = mark.edited(last, edited)
                    out.append((last_id, len(last), edited, str(mark), str(changed), mark.likeness(changed), mark.likeness(own)))
                waiting = None if guest.as_py() else (doc_id.as_py(), text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], pa.schema(
                list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2], strict=True))))

    return (rows.mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                                 "near_edited double, near_next double")
            .withColumn("doc_id", F.when(F.col("doc_id") > _LEAST, F.col("doc_id"))))
