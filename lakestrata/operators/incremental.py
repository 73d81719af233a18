"""Incremental processing windows and source freshness.

An incremental run either reloads an explicit window (a backfill) or looks
back a number of days from the newest date already in its target. The bound
is a single value computed first and applied as a literal, so the scan of the
raw source prunes load partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import merge_upsert, read_table, write_day_partitioned, write_partitioned
from ..sources.table_folders import current_folder, partition_values


def backfill_window(df: DataFrame, col: str, start, end=None) -> DataFrame:
    """Rows with ``start <= col <= end`` (``end`` defaults to ``start``)."""
    end = end if end is not None else start
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def newest_day(spark: SparkSession, path: str, day_col: str = "observed_date") -> dt.date | None:
    """Newest day of a stored day-partitioned table, from its folder names; None when absent or empty."""
    folder = current_folder(spark, path)
    days = partition_values(spark, folder, day_col) if folder else []
    return dt.date.fromisoformat(days[-1]) if days else None


def lookback_bound(target_max: dt.date | None, days: int) -> dt.date | None:
    """First date an incremental run reloads: the target's newest date minus ``days``."""
    if target_max is None:
        return None
    return target_max - dt.timedelta(days=days)


def lookback_window(df: DataFrame, col: str, target_max: dt.date | None, days: int = 3,
                    as_text: bool = False) -> DataFrame:
    """Rows from ``target_max - days`` onward, with no upper end.

    With no target date (a first build, or an empty target) every row is
    kept. ``as_text`` compares against ``YYYY-MM-DD`` text, as for a ``dt``
    load partition.
    """
    bound = lookback_bound(target_max, days)
    if bound is None:
        return df
    lit = F.lit(bound.isoformat()) if as_text else F.lit(bound)
    return df.where(F.col(col) >= lit)


def incremental_rollup(spark, detail: DataFrame, target_path: str, rollup, keys, day_col: str = "observed_date",
                       window: tuple | None = None, lookback_days: int = 3, full_refresh: bool = False,
                       columns=None) -> DataFrame:
    """Recompute whole days of a rollup from detail rows and upsert them into the target.

    The days recomputed are the explicit ``window`` (both ends included) or
    everything from ``lookback_days`` before the target's newest day. Only
    detail partitions of those days are read, every group of those days is
    recomputed from all of its detail rows, and the results replace the
    target's rows by ``keys`` (rows of other days keep their files). With no
    target (or ``full_refresh``) the whole rollup is written. Rerunning with
    the same inputs changes nothing. ``rollup`` maps detail rows to rollup
    rows.
    """
    newest = None if full_refresh else newest_day(spark, target_path, day_col)
    if newest is None:
        out = write_day_partitioned(rollup(detail), target_path, day_col, cluster_by=[k for k in keys if k != day_col])
        return out.select(*columns) if columns else out
    if window:
        chosen = backfill_window(detail, day_col, *(dt.date.fromisoformat(str(v)) for v in window))
    else:
        chosen = lookback_window(detail, day_col, newest, lookback_days)
    return merge_upsert(spark, target_path, rollup(chosen), keys, day_col, columns=columns)


def day_fingerprints(rows: DataFrame, day_col: str) -> DataFrame:
    """``day_col, n, digest``: equal for two tables on a day exactly if they hold the same rows there, in any order."""
    columns = sorted(rows.columns)
    missing = F.array(*[F.col(c).isNull() for c in columns])  # a hash passes over NULLs, so their places count too
    return rows.groupBy(day_col).agg(F.count(F.lit(1)).alias("n"),
                                     F.sum(F.xxhash64(missing, *columns).cast("decimal(38,0)")).alias("digest"))


def repair_days(spark: SparkSession, path: str, rebuild: Callable[[list | None], DataFrame], keys: Sequence[str],
                day_col: str = "observed_date") -> list[dt.date]:
    """Bring the days of a stored table that differ from a full build to its state, and return them.

    ``rebuild(days)`` gives the full build's rows of some days, or of all with
    None. Only days whose fingerprints differ are rewritten, whole: wrong rows
    go, missing ones come, surplus ones disappear. Other days keep their files.
    If a stored day has no rows in the full build, the table is replaced whole.
    A second repair finds nothing; a repair that was stopped can be run again.
    """
    full = rebuild(None)
    stored = read_table(spark, path).select(*full.columns)
    before, after = day_fingerprints(stored, day_col), day_fingerprints(full, day_col).withColumnsRenamed({"n": "m", "digest": "d"})
    differing = (before.join(after, day_col, "full_outer")
                 .where(~F.col("n").eqNullSafe(F.col("m")) | ~F.col("digest").eqNullSafe(F.col("d")))
                 .select(day_col, F.col("m").isNull().alias("gone")).orderBy(day_col).collect())
    days = [r[0] for r in differing]
    if any(r.gone for r in differing):
        write_day_partitioned(full, path, day_col, cluster_by=keys)
    elif days:
        write_partitioned(rebuild(days), current_folder(spark, path), [day_col], keys, dynamic=True)
    return days


FRESHNESS_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
    T.StructField("age_hours", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def source_freshness(df: DataFrame, name: str, loaded_at: str, now: dt.datetime,
                     warn_after_hours: float = 24.0, error_after_hours: float = 48.0) -> DataFrame:
    """Age of a source's newest load against ``now``: pass, warn or error.

    ``age_hours`` is fractional; a table without rows is an error with NULL
    age. One aggregate over the whole source, partial per task.
    """
    last = df.agg(F.max(loaded_at).cast(T.TimestampNTZType()).alias("last_loaded_at"))
    # Zone-less arithmetic throughout: the clock is given as wall time text,
    # so neither it nor the difference depends on the session time zone.
    now_lit = F.lit(now.isoformat(sep=" ")).cast(T.TimestampNTZType())
    age = F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), now_lit) / F.lit(3_600_000_000.0)
    status = (F.when(F.col("last_loaded_at").isNull(), F.lit("error"))
              .when(F.col("age_hours") <= F.lit(float(warn_after_hours)), F.lit("pass"))
              .when(F.col("age_hours") <= F.lit(float(error_after_hours)), F.lit("warn"))
              .otherwise(F.lit("error")))
    return (last.select(F.lit(name).alias("source_table"), F.col("last_loaded_at").cast(T.TimestampNTZType()).alias("last_loaded_at"))
            .withColumn("age_hours", age.cast("double"))
            .withColumn("status", status))
