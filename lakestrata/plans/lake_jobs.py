"""Jobs over the whole lake: reference lists and source freshness."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.incremental import source_freshness as freshness_of
from ..operators.setops import union_all
from ..session import new_run_folder
from ..sources.readers import LakeFolder
from ..sources.schemas import BRONZE, REFERENCE_LISTS
from ..sources.sinks import replace_table

log = logging.getLogger(__name__)

#: Clock of the freshness job when none is given.
DEFAULT_NOW = dt.datetime(2026, 5, 30, 12, 0, 0)


def reference_list_keys(name: str, df: DataFrame, key: str) -> DataFrame:
    """One row for a list and key column: rows, keys on more than one row, NULL keys."""
    totals = df.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(F.col(key).isNull()).alias("null_keys"))
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    return totals.crossJoin(dups).select(F.lit(name).alias("list_name"), F.lit(key).alias("key_column"),
                                         "rows_loaded", "duplicate_keys", "null_keys")


def reference_lists_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the three reference lists with their declared types, store them, and check their keys.

    Each list is read with its schema (a blank crosswalk target loads as NULL),
    written as a table, and read back; the key checks run on the stored rows.
    Crosswalk rules without a reason are logged as a warning.
    """
    lake = LakeFolder(lake_dir)
    root = new_run_folder(spark, "reference-lists")
    parts = []
    for name, (_, keys) in REFERENCE_LISTS.items():
        stored = replace_table(lake.seed(spark, name), f"{root}/silver/{name}")
        parts.extend(reference_list_keys(name, stored, key) for key in keys)
        if "reason" in stored.columns and (missing := stored.where(F.col("reason").isNull()).count()):
            log.warning("%s: %s rows without a reason", name, missing)
    return union_all(*parts)


def source_freshness(spark: SparkSession, lake_dir: str, now: dt.datetime = DEFAULT_NOW,
                     warn_after_hours: float = 24.0, error_after_hours: float = 48.0) -> DataFrame:
    """Freshness of all five raw sources against ``now``: pass, warn after a day, error after two (logged as errors)."""
    lake = LakeFolder(lake_dir)
    found = union_all(*[freshness_of(lake.bronze(spark, name).select("ingested_at"), name, "ingested_at", now,
                                     warn_after_hours, error_after_hours) for name in BRONZE])
    rows = found.collect()  # one for each source
    for row in rows:
        if row["status"] == "error":
            log.error("source is stale: %s", row.asDict())
    return spark.createDataFrame(rows, found.schema)
