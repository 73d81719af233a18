"""Aggregations: bounds, grouped rollups, conditional counts, catalog-driven pivots, coverage.

All of them are plain grouped aggregates, so Spark combines partial results
on the map side before the shuffle; a key holding a large share of the rows
is reduced to one partial row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One-row relation with the greatest value of ``col`` (NULL on empty input)."""
    return df.agg(F.max(col).alias(col))


def high_water_value(df: DataFrame, col: str):
    """The greatest value of ``col`` as a Python scalar (None on empty input)."""
    return high_water_mark(df, col).first()[0]


def rollup_by_day(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregate: ``measures`` maps output names to aggregate expressions."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def conditional_count(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true, 0 when none (never NULL)."""
    return F.count_if(predicate)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value), deduplicated partially before the shuffle."""
    return df.select(*cols).distinct()


def collect_catalog(catalog: DataFrame, id_col: str, name_col: str, order_by: str | None = None) -> list[tuple[str, str]]:
    """Bring a small catalog (ids and output column names) to the driver.

    The catalog decides the output columns of a pivot, so it must be known
    when the plan is built.
    """
    rows = catalog.select(id_col, name_col).collect()
    pairs = [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]
    return sorted(pairs, key=lambda p: p[1] if order_by in (None, name_col) else p[0])


def pivot_by_catalog(df: DataFrame, keys: Sequence[str], id_col: str, value_col: str,
                     catalog: Sequence[tuple[str, str]]) -> DataFrame:
    """Long to wide: one column per catalog entry, named by it.

    Each cell is the greatest non-NULL value among the rows of that key and
    id, NULL when there is none. Ids not in the catalog get no column.
    Conditional ``max`` aggregates in a single shuffle, and ids with dots
    never become column names.
    """
    ids = [i for i, _ in catalog]
    relevant = df.where(F.col(id_col).isin(ids)) if ids else df.where(F.lit(False))
    aggs = [F.max(F.when(F.col(id_col) == F.lit(i), F.col(value_col))).alias(name) for i, name in catalog]
    if not aggs:
        return relevant.select(*keys).distinct()
    return relevant.groupBy(*keys).agg(*aggs)


def column_coverage(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str],
                    label_col: str = "label") -> DataFrame:
    """Per group and column: expected rows, rows with a value.

    ``cols`` maps a label to a column. One aggregation computes every count
    in a single pass; the result is then unpivoted to one row per group and
    label with ``expected`` and ``present``.
    """
    aggs = [F.count(F.lit(1)).alias("__expected")]
    aggs += [F.count(F.col(c)).alias(f"__present_{i}") for i, c in enumerate(cols.values())]
    wide = df.groupBy(*keys).agg(*aggs)
    labels = list(cols.keys())
    if not labels:
        return wide.select(*keys, F.lit(None).cast(T.StringType()).alias(label_col),
                           F.col("__expected").alias("expected"),
                           F.lit(None).cast(T.LongType()).alias("present")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"__present_{i}").alias("present"))
                      for i, label in enumerate(labels)])
    return (wide.select(*keys, F.col("__expected").alias("expected"), F.inline(pairs))
            .withColumnRenamed("label", label_col)
            .select(*keys, label_col, "expected", "present"))


def group_having(df: DataFrame, keys: Sequence[str], agg: Column, predicate_on: str,
                 predicate) -> DataFrame:
    """Aggregate per group and keep groups whose aggregate passes ``predicate``."""
    return df.groupBy(*keys).agg(agg.alias(predicate_on)).where(predicate(F.col(predicate_on)))


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows_found") -> DataFrame:
    """Key values on more than one row, with their row counts; NULL is a key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
