"""Exact top-k search by inner product over vectors grouped by length.

Vectors become integers and are cut, longest first, into buckets. The longest
bucket gives every query a score to beat; from it follows the least length a
candidate must have, and within a bucket the least cosine. Where that cosine is
high, one coordinate of the normalised vectors rules most candidates out
(coordinate pruning); elsewhere the length does. The products of what is left
are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import stored

_BUCKET = 2048
_BLOCK = 512
_FIELDS = "part long, rows binary, ids binary, vectors binary, beat binary, top double"
_SLACK = 1 - 1e-9  # bounds are computed in floating point; nothing near a bound is pruned


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``row, vec_id, vector, length``: floor(scale * x) of each component; vectors with a bad component are left out."""
    good = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.coalesce(good, F.lit(False)))
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), whole.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``, limited to the range of a 64-bit integer."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a) @ whole(b).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _pack(df: DataFrame, most: int) -> DataFrame:
    """Rows of ``df``, in their order within each partition, as blocks of up to ``most``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = None
        for batch in batches:
            for start in range(0, len(batch), most):
                own = batch.iloc[start:start + most]
                part = int(own["row"].iloc[0])
                beat = own["beat"].to_numpy(float)
                length = own["length"].to_numpy(float)
                reach = np.where((length > 0) & (beat > 0), beat / np.maximum(length, 1e-300), 0.0)
                yield pd.DataFrame({"part": [part], "rows": [own["row"].to_numpy(np.int64).tobytes()],
                                    "ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [np.stack(own["vector"].to_numpy()).astype(float).tobytes()],
                                    "beat": [beat.tobytes()],
                                    "top": [length.max() if np.isneginf(beat).all() else reach.min()]})

    return df.mapInPandas(run, _FIELDS)


def _unpack(rows: bytes, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return np.frombuffer(rows, np.int64), ids, np.frombuffer(vectors).reshape(len(ids), -1)


def _survivors(query: np.ndarray, beat: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Candidates of a bucket (longest first) that could reach the score ``beat``."""
    size = np.sqrt(query @ query)
    if beat <= 0 or size == 0:
        return np.arange(len(vectors))
    least = beat / size * _SLACK
    end = int(np.searchsorted(-lengths, -least, side="right"))
    if not end:
        return np.arange(0)
    cosine = min(least / lengths[0], 1.0)
    if cosine < 0.7:
        return np.arange(end)
    focus = int(np.abs(query).argmax())
    own = query[focus] / size
    middle, spread = own * cosine, np.sqrt((1 - own * own) * (1 - cosine * cosine)) + 1e-9
    high = 1.0 if own >= cosine else middle + spread
    low = -1.0 if own <= -cosine else middle - spread
    at = vectors[:end, focus] / lengths[:end]
    return np.flatnonzero((at >= low - 1e-9) & (at <= high + 1e-9))


def nearest_vectors(vectors: DataFrame, query_every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products for every vector whose ``vec_id`` is divisible by ``query_every``.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``. Candidates are all rows but the query's own; fewer than ``k``
    candidates give fewer rows. Vectors that are NULL, or hold a NULL or
    non-finite component, take no part. All vectors have the same dimension.
    """
    spark = vectors.sparkSession
    rows = stored(scaled(vectors))
    top = rows.orderBy(F.desc("length"), "row").limit(_BUCKET).toPandas()  # one bucket, whatever the table's size
    head = spark.sparkContext.broadcast((top["row"].to_numpy(), np.stack(top["vector"]) if len(top) else np.zeros((0, 1))))

    @F.pandas_udf("double")
    def to_beat(row: pd.Series, vector: pd.Series) -> pd.Series:
        own, others = head.value
        score = products(np.stack(vector), others).astype(float)
        score[row.to_numpy()[:, None] == own] = -np.inf
        if score.shape[1] < k:
            return pd.Series(np.full(len(row), -1e300))
        return pd.Series(np.maximum(np.partition(score, -k, axis=1)[:, -k], -1e300))

    buckets = stored(_pack(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
                           .withColumn("beat", F.lit(float("-inf"))), _BUCKET))
    queries = (rows.where(F.col("vec_id") % query_every == 0).withColumn("beat", to_beat("row", "vector"))
               .withColumn("reach", F.col("beat") / F.greatest("length", F.lit(1e-300))))
    blocks = stored(_pack(queries.repartitionByRange("reach").sortWithinPartitions("reach").drop("reach"), _BLOCK))
    # Two numbers for each bucket, in one partition: the comparison then has as many tasks as the queries have.
    tops = stored(buckets.select(F.col("part").alias("bucket"), "top").repartition(1))
    near = (blocks.select(F.col("part").alias("block"), F.col("top").alias("reach"))
            .join(tops, F.col("top") >= F.col("reach") * _SLACK)
            .select("block", "bucket"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                q_rows, q_ids, q = _unpack(r.q_rows, r.q_ids, r.q_vectors)
                c_rows, c_ids, c = _unpack(r.rows, r.ids, r.vectors)
                lengths, beat, found = np.sqrt((c * c).sum(axis=1)), np.frombuffer(r.q_beat), []
                for i in range(len(q)):
                    left = _survivors(q[i], beat[i], c, lengths)
                    left = left[c_rows[left] != q_rows[i]]
                    if not len(left):
                        continue
                    score = products(q[i:i + 1], c[left])[0]
                    if len(left) > k:
                        best = score >= np.partition(score, -k)[-k]
                        left, score = left[best], score[best]
                    best = np.lexsort((c_ids[left], -score))[:k]
                    found.append(pd.DataFrame({"row": q_rows[i], "query_id": q_ids[i], "vec_id": c_ids[left[best]],
                                               "score": score[best]}))
                if found:
                    yield pd.concat(found)

    queried = blocks.select(F.col("part").alias("block"), F.col("rows").alias("q_rows"), F.col("ids").alias("q_ids"),
                            F.col("vectors").alias("q_vectors"), F.col("beat").alias("q_beat"))
    scores = (near.join(queried, "block").join(buckets.withColumnRenamed("part", "bucket"), "bucket")
              .select("q_rows", "q_ids", "q_vectors", "q_beat", "rows", "ids", "vectors")
              .mapInPandas(compare, "row long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
