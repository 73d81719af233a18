"""Projections and filters: renames, casts, NULL-key filters, snapshot selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..utils import all_not_null


def standardize(df: DataFrame, columns: Sequence[str | tuple[str, str] | tuple[str, str, str | T.DataType]]) -> DataFrame:
    """Select, rename and cast.

    Each entry is ``name`` (copied), ``(source, name)`` (renamed) or
    ``(source, name, type)`` (renamed and cast).
    """
    out = []
    for spec in columns:
        if isinstance(spec, str):
            out.append(F.col(spec))
        elif len(spec) == 2:
            out.append(F.col(spec[0]).alias(spec[1]))
        else:
            out.append(F.col(spec[0]).cast(spec[2]).alias(spec[1]))
    return df.select(*out)


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns all hold a value."""
    return df.where(all_not_null(cols))


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Drop rows whose flag is true or NULL; keep rows where it is false."""
    return df.where(F.col(flag) == F.lit(False))


def latest_snapshot(df: DataFrame, dt_col: str = "dt") -> DataFrame:
    """Keep the whole newest load partition.

    The newest value is computed first and applied as a literal, so the scan
    reads only that partition (partition pruning or a pushed Parquet filter).
    Any other filter must be applied after this one: the newest partition is
    chosen over all rows.
    """
    newest = df.agg(F.max(dt_col)).first()[0]
    if newest is None:
        return df.where(F.lit(False))
    return df.where(F.col(dt_col) == F.lit(newest))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where ``predicate`` is true (NULL counts as false)."""
    return df.where(predicate)


def presence_flags(df: DataFrame, flag_to_col: Mapping[str, str]) -> DataFrame:
    """Add boolean columns telling whether a column holds a value."""
    return df.select("*", *[F.col(c).isNotNull().alias(flag) for flag, c in flag_to_col.items()])
