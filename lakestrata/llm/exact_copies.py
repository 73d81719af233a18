"""Exact deduplication that takes frequent texts out before the shuffle.

A Misra-Gries summary of each partition finds the digests that could be
frequent; they are counted exactly, and the winner of each is broadcast (a
fixed number at most), so their rows never move. All other digests are
shuffled as usual and form groups that are small beside the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import stored


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the unchanged text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def frequent_values(df: DataFrame, column: str, most: int) -> DataFrame:
    """Up to ``most`` values of a binary column: among them is every one that holds over 2/``most`` of the rows."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = kept.add(batch[column].value_counts(), fill_value=0)
            if len(kept) > most:
                kept = kept.sort_values(ascending=False)
                kept = kept - kept.iloc[most]
                kept = kept[kept > 0]
        yield pd.DataFrame({column: kept.index, "n": kept.to_numpy("int64")})

    return (df.select(column).mapInPandas(summarise, f"{column} binary, n long")
            .groupBy(column).agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), column).limit(most)
            .select(column))


def label_copies(docs: DataFrame, most_frequent: int = 1000) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    digest``. The row with the largest ``doc_id`` stays (a NULL id is the
    smallest); of repeated rows with that id, one. A NULL text equals an empty
    one. Only the digest and the id are stored and shuffled, never the text.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"),
                              F.monotonically_increasing_id().alias("row")))
    best = F.max(F.struct("doc_id", "row"))
    frequent = F.broadcast(frequent_values(rows, "digest", most_frequent))
    winners = stored(rows.join(frequent, "digest").groupBy("digest")
                     .agg(best.alias("best"), F.count("*").alias("group_size")))
    same = Window.partitionBy("digest")
    alone = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
             .withColumns({"best": best.over(same), "group_size": F.count("*").over(same)}))
    both = rows.join(F.broadcast(winners), "digest").unionByName(alone)
    return both.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("best.row")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest ``doc_id``, and all its columns.

    Texts are shuffled once, by id and digest; rows that repeat both meet there.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    winners = label_copies(docs).where("kept").select(number.alias("__id"), F.col("digest").alias("__digest"))
    return (docs.withColumns({"__id": number, "__digest": text_digest()}).join(winners, ["__id", "__digest"], "left_semi")
            .dropDuplicates(["__id", "__digest"]).drop("__id", "__digest"))
