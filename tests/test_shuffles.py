"""How often larger tables are shuffled."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakestrata import utils
from lakestrata.operators.windows import dedup_latest
from lakestrata.utils import SPREAD, place_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_placed_rows_are_grouped_without_another_shuffle(spark):
    rows = spark.range(100).select(F.col("id").alias("city"), (F.col("id") % 3).alias("day"), F.col("id").alias("hour"))
    grouped = place_rows(rows, ["day"], ["city", "hour"]).groupBy("day", SPREAD, "city", "hour").agg(F.max("day").alias("n"))
    assert plan(grouped).count("Exchange") == 1
    assert grouped.count() == 100


def test_placed_groups_are_written_in_order_without_a_second_sort(spark):
    rows = spark.range(100).select(F.col("id").alias("city"), (F.col("id") % 3).alias("day"), F.col("id").alias("hour"), F.col("id").alias("at"))
    latest = dedup_latest(place_rows(rows, ["day"], ["city", "hour"]), ["day", "city", "hour", SPREAD], "at").drop(SPREAD)
    ordered = latest.sortWithinPartitions("day", "city", "hour")
    ordered.write.format("noop").mode("overwrite").save()
    assert plan(ordered).count("Sort [") == 1


def test_large_files_are_placed_in_more_tasks_than_the_session_has_partitions(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="placed-") + "/t"
    spark.range(20_000).select(F.col("id").alias("city"), (F.col("id") % 3).alias("day")).write.parquet(path)
    stored = spark.read.parquet(path)
    assert place_rows(stored, ["day"], ["city"]).rdd.getNumPartitions() <= 8
    monkeypatch.setattr(utils, "TASK_BYTES", utils.input_bytes(stored) // 20)
    assert place_rows(stored, ["day"], ["city"]).rdd.getNumPartitions() == 20


def test_eight_million_readings_are_placed_in_tasks_for_many_cores(spark, monkeypatch):
    monkeypatch.setattr(utils, "input_bytes", lambda df: 100_000_000)
    rows = spark.range(100).select(F.col("id").alias("city"), (F.col("id") % 3).alias("day"))
    assert place_rows(rows, ["day"], ["city"]).rdd.getNumPartitions() >= 24


def test_large_tables_are_not_sorted_before_the_shuffle_in_sessions_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(utils, "input_bytes", lambda df: 100_000_000)
    rows, before = spark.range(100).select(F.col("id").alias("city"), (F.col("id") % 3).alias("day")), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        assert place_rows(rows, ["day"], ["city"]).rdd.getNumPartitions() == utils.MOST_UNSORTED
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
