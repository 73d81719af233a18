"""Latest-row selection per key.

"Keep the newest row of each key" is written as a grouped ``max`` over a
struct whose leading fields are the ordering columns and whose remaining
fields are the rest of the row. Struct comparison is field by field with
NULL lowest and NaN highest, so the winner is a whole row and ties resolve
the same way under any partitioning. Unlike a ``row_number()`` window, the
aggregate combines partial winners on the map side: a key holding a large
share of the rows still sends one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order_cols``, then on the other columns.

    ``columns`` is the output column order (default: the input's). NULL key
    values form groups like any other value.
    """
    out_cols = list(columns) if columns is not None else df.columns
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in list(order_cols) + rest]).alias("__w")
    winners = df.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return winners.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in list(order_cols) + rest]).select(*out_cols)


def dedup_latest(df: DataFrame, keys: Sequence[str], version_col: str,
                 tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Most recently ingested row per key; ``tie_breaks`` settle equal versions."""
    return latest_by(df, keys, [version_col, *tie_breaks])


def latest_per_entity(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Newest version of each entity over all snapshots (e.g. by ``dt`` then ``ingested_at``)."""
    return latest_by(df, [key], order_cols)


def latest_non_null(df: DataFrame, key: str | Sequence[str], value_col: str, period_col: str) -> DataFrame:
    """Per key, the newest period in which ``value_col`` has a value, and that value.

    If several rows share the key and that period, the greatest value wins.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return latest_by(df.where(F.col(value_col).isNotNull()).select(*keys, period_col, value_col),
                     keys, [period_col, value_col])
