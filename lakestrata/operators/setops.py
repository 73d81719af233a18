"""Sorting and bag union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key sort: ``order`` holds ``(column, "asc"|"desc")``; NULLs first ascending, last descending."""
    cols: list[Column] = []
    for name, direction in order:
        c = F.col(name)
        cols.append(c.desc_nulls_last() if direction.lower().startswith("d") else c.asc_nulls_first())
    return df.orderBy(*cols)


def union_all(*dfs: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Bag union by column name; a column absent from an input is a typed NULL.

    With ``schema`` every input is first projected onto it (order and types).
    """
    if not dfs:
        raise ValueError("union_all needs at least one input")
    if schema is not None:
        dfs = tuple(
            d.select(*[(F.col(f.name).cast(f.dataType) if f.name in d.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])
            for d in dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
