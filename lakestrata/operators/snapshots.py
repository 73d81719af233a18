"""What changed between two snapshots of a source that is delivered whole each time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_snapshots(df: DataFrame, snapshot_col: str) -> tuple[str | None, str | None]:
    """The newest snapshot and the one before it (None where there is none)."""
    newest = df.agg(F.max(snapshot_col)).first()[0]
    return newest, df.where(F.col(snapshot_col) < F.lit(newest)).agg(F.max(snapshot_col)).first()[0]


def snapshot_changes(df: DataFrame, key: str, snapshot_col: str = "dt", ignore: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Keys added, removed or changed between the two newest snapshots of ``df``.

    A key has changed in a column if the set of its distinct values there
    differs; NULL is a value, NaN equals itself, and repeated rows change
    nothing. Returns ``key, change, changed_columns, previous, newest``; rows
    without a key are ignored. One aggregate over the two snapshots.
    """
    newest, previous = newest_snapshots(df, snapshot_col)
    columns = [c for c in df.columns if c not in (key, snapshot_col, *ignore)]
    new = F.col(snapshot_col) == F.lit(newest)

    def values(column: str, chosen: Column) -> Column:
        return F.array_sort(F.array_distinct(F.collect_set(F.when(chosen, F.struct(column)))))

    rows = df.where(F.col(snapshot_col).isin([newest, previous]) & F.col(key).isNotNull())
    found = rows.groupBy(key).agg(
        F.count_if(new).alias("__new"), F.count_if(~new).alias("__old"),
        F.array_compact(F.array(*[F.when(values(c, new) != values(c, ~new), F.lit(c)) for c in columns])).alias("__changed"))
    change = F.when(F.col("__old") == 0, "added").when(F.col("__new") == 0, "removed").when(F.size("__changed") > 0, "changed")
    return (found.select(F.col(key), change.alias("change"),
                         F.when(change == "changed", F.col("__changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                         F.lit(previous).cast("string").alias("previous"), F.lit(newest).cast("string").alias("newest"))
            .where("change is not null and previous is not null"))
