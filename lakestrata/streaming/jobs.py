"""Streaming weather jobs: each takes a session and the folder holding the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_folder
from ..sources.readers import LakeFolder
from .weather_stream import (WeatherStreamTables, daily_stream_table, hourly_stream_table, read_raw_stream,
                             start_hourly_merge)


def _run(spark: SparkSession, lake_dir: str, label: str, with_daily: bool,
         max_files_per_trigger: int | None = None) -> WeatherStreamTables:
    """Start the stream over the raw hourly readings, process everything available, and return the tables it maintains."""
    lake = LakeFolder(lake_dir)
    tables = WeatherStreamTables(new_run_folder(spark, label))
    raw = read_raw_stream(spark, lake.path("weather_hourly"), max_files_per_trigger)
    query = start_hourly_merge(spark, raw, lake.seed(spark, "weather_codes"), tables, with_daily=with_daily)
    query.awaitTermination()
    return tables


def weather_hourly_stream_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all raw readings into the hourly table, newest reading per city-hour; returns the table."""
    return hourly_stream_table(spark, _run(spark, lake_dir, "hourly-stream", with_daily=False))


def weather_daily_stream_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all raw readings into the hourly table and keep the daily summary current; returns the summary."""
    return daily_stream_table(spark, _run(spark, lake_dir, "daily-stream", with_daily=True))
