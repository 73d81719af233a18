"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.session import new_run_folder, shared_folder

MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    Later steps start from the files, so a lost executor costs no recomputation
    and row numbers given to ``df`` stay the same in every step.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`stored`, for larger tables: a compressed Parquet table in the run's shared folder."""
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept away from training: a fifth of the ids, by checksum."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def by_size(lengths: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose lengths add up to ``most`` at most (a longer item stands alone)."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def bounded_sample(df: DataFrame, key: str, most: int, spare: int = 4, unique: bool = False) -> DataFrame:
    """Up to ``most`` rows of ``df``, chosen by a hash of ``key``, the same ones on every run.

    The hash first thins the table to about ``most * spare`` rows, so what is
    sent to the driver doesn't grow with the number of tasks. With ``unique``
    rows that share their ``key`` count once.
    """
    share = int(min(1.0, most * spare / max(df.count(), 1)) * (1 << 30))
    by = F.xxhash64(key)
    thinned = df.where(F.pmod(by, F.lit(1 << 30)) < share)
    return (thinned.dropDuplicates([key]) if unique else thinned).orderBy(by, key).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_docs: int,
                    most_chars: int) -> list[tuple[str, int]]:
    """Up to ``most_docs`` training texts with their label, the same ones on every run.

    Held-out rows never take part. A text is cut to ``most_chars`` here, for
    fitting only. A document with several labels counts as 1 if any says 1.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("__label")))
    chosen = bounded_sample(known, "doc_id", most_docs)
    rows = (docs.select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, most_chars).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("__label").alias("label")).collect())
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) / len(y) + ridge * w
        hess = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w = w - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probability of label 1 for the rows of ``x``."""
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
