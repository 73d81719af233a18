"""Reading raw sources and reference lists.

A raw source is Parquet with a text ``dt`` load partition. It may be laid out
as ``dt=YYYY-MM-DD`` folders or carry ``dt`` as a column; either way the
``dt`` predicate is expressed on the DataFrame, so Catalyst turns it into a
partition filter (folders) or a pushed Parquet filter (column statistics).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas


def _cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, absent columns NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet_with_schema(spark: SparkSession, path: str, schema: T.StructType,
                             infer: bool = False) -> DataFrame:
    """Read Parquet under a declared schema.

    The schema is handed to the reader, so no file footer is read to infer
    it and a ``dt=`` partition folder stays text instead of being inferred
    as a date. Columns absent from older files read as NULL. With ``infer``
    the files' own schema is read and then cast to the declared one, for
    sources whose stored types differ from the declared ones.
    """
    if infer:
        return _cast_to(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def scan_source(spark: SparkSession, path: str, schema: T.StructType,
                dt_range: tuple[str | None, str | None] | None = None) -> DataFrame:
    """Read a raw source, keeping only load partitions inside ``dt_range``.

    ``dt_range`` is ``(low, high)`` on the ``YYYY-MM-DD`` text, both ends
    included, either end open when ``None``.
    """
    df = read_parquet_with_schema(spark, path, schema)
    return filter_dt(df, dt_range)


def filter_dt(df: DataFrame, dt_range: tuple[str | None, str | None] | None) -> DataFrame:
    if not dt_range:
        return df
    low, high = dt_range
    cond: Column | None = None
    if low is not None:
        cond = F.col("dt") >= F.lit(low)
    if high is not None:
        upper = F.col("dt") <= F.lit(high)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def load_seed(spark: SparkSession, path: str, schema: T.StructType, blank_to_null: Sequence[str] = ()) -> DataFrame:
    """Load a reference list with its declared types.

    CSV files are read with a header, quoted fields and empty fields as NULL;
    Parquet files are read under the schema. Text is kept as it is, but in the
    columns ``blank_to_null`` a text of spaces alone, or none, becomes NULL.
    """
    if path.lower().endswith(".csv"):
        df = (spark.read.schema(schema).option("header", True).option("quote", '"')
              .option("escape", '"').option("mode", "FAILFAST").csv(path))
    else:
        df = read_parquet_with_schema(spark, path, schema)
    return df.withColumns({c: F.when(F.trim(c) != "", F.col(c)) for c in blank_to_null})


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation under a name without storing it (a staging view)."""
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class LakeFolder:
    """Where the raw sources and reference lists of one lake live.

    Each table is ``<root>/<name>.parquet`` (a file or a folder), unless
    ``names`` maps a logical name to another table name.
    """

    root: str
    names: tuple[tuple[str, str], ...] = ()

    def path(self, name: str) -> str:
        mapped = dict(self.names).get(name, name)
        if "/" in mapped or mapped.endswith(".csv"):
            return mapped if os.path.isabs(mapped) or "://" in mapped else f"{self.root}/{mapped}"
        return f"{self.root.rstrip('/')}/{mapped}.parquet"

    def bronze(self, spark: SparkSession, name: str,
               dt_range: tuple[str | None, str | None] | None = None) -> DataFrame:
        return scan_source(spark, self.path(name), schemas.BRONZE[name], dt_range)

    def seed(self, spark: SparkSession, name: str) -> DataFrame:
        schema, _ = schemas.REFERENCE_LISTS[name]
        return load_seed(spark, self.path(name), schema, schemas.BLANK_MEANS_NONE.get(name, ()))
