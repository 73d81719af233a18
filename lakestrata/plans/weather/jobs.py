"""Weather jobs: each takes a session and the folder holding the raw tables.

Jobs that maintain stored tables write them under a fresh folder inside the
session's shared checkpoint folder and return the stored table read back.
Incremental jobs first rebuild the state the schedule would have had at a
cut-off load day (raw partitions up to that ``dt``), then run the
incremental step over everything loaded since, exactly as the daily
schedule would.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.quality import REPORT_SCHEMA
from ...session import RunConfig, new_run_folder
from ...sources.readers import LakeFolder
from ...sources.sinks import replace_table
from . import analyses, spelling
from . import checks as wc
from .models import (DAILY_COLUMNS, city_dimension as city_dimension_rows, daily_from_staged,
                     hourly_from_staged, stage_weather_hourly as stage_hourly_rows,
                     stage_weather_locations as stage_location_rows, weather_report as weather_report_rows)
from .pipeline import WeatherPipeline, WeatherTables
from .quarantine import quarantined_readings, split_readings

log = logging.getLogger(__name__)

#: Load day up to which the prior state of an incremental job is built.
DEFAULT_CUT = "2026-05-20"
#: Explicit backfill window of the backfill jobs (both ends included).
DEFAULT_BACKFILL = ("2026-05-10", "2026-05-12")
#: Window checked by the days-complete check.
DEFAULT_CHECK_WINDOW = ("2026-05-01", "2026-05-28")


def pipeline(spark: SparkSession, lake_dir: str, label: str, config: RunConfig | None = None) -> WeatherPipeline:
    """A weather pipeline over ``lake_dir`` with fresh stored tables."""
    return WeatherPipeline(spark, LakeFolder(lake_dir), WeatherTables(new_run_folder(spark, label)),
                           config or RunConfig())


# -- staging ----------------------------------------------------------------

def stg_weather_hourly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw readings renamed with units, the code as a 32-bit integer; nothing filtered."""
    return stage_hourly_rows(LakeFolder(lake_dir).bronze(spark, "weather_hourly"))


def stg_weather_locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The last known location row of each city over all snapshots, with the checks of its source and keys."""
    p = pipeline(spark, lake_dir, "stg-locations")
    p.run_checks(p.location_checks())
    return p.staged_locations()


def city_dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The city dimension table, replaced whole, read back."""
    p = pipeline(spark, lake_dir, "dim_city")
    out = p.city_dimension_build()
    p.run_checks(p.city_checks())
    return out


# -- hourly table -----------------------------------------------------------

def hourly_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Deduplicated, decoded hourly rows over all raw readings (not stored)."""
    lake = LakeFolder(lake_dir)
    return hourly_from_staged(stage_hourly_rows(lake.bronze(spark, "weather_hourly")), lake.seed(spark, "weather_codes"))


def daily_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily summary over all raw readings (not stored)."""
    lake = LakeFolder(lake_dir)
    return daily_from_staged(stage_hourly_rows(lake.bronze(spark, "weather_hourly")), lake.seed(spark, "weather_codes"))


def weather_hourly_first_build(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First build of the hourly table: source checks, full write by day, checks after the write."""
    p = pipeline(spark, lake_dir, "hourly-first-build")
    p.run_checks(p.source_checks())
    out = p.hourly_first_build()
    p.run_checks(p.hourly_checks())
    return out


def weather_hourly_lookback_run(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT,
                                lookback_days: int = 3) -> DataFrame:
    """Incremental hourly run after a first build up to load day ``cut``.

    Reloads raw partitions from ``lookback_days`` before the table's newest
    date and upserts the latest reading per city-hour.
    """
    p = pipeline(spark, lake_dir, "hourly-lookback", RunConfig(lookback_days=lookback_days))
    p.hourly_first_build(up_to_dt=cut)
    out = p.hourly_incremental()
    p.run_checks(p.hourly_checks())
    return out


def weather_hourly_backfill_run(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT,
                                start: str = DEFAULT_BACKFILL[0], end: str | None = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Backfill of the hourly table for raw load days ``start``..``end`` after a build up to ``cut``."""
    p = pipeline(spark, lake_dir, "hourly-backfill", RunConfig(start_date=start, end_date=end))
    p.hourly_first_build(up_to_dt=cut)
    out = p.hourly_incremental()
    p.run_checks(p.hourly_checks())
    return out


# -- daily table ------------------------------------------------------------

def weather_daily_first_build(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First build of the daily summary from a first-built hourly table."""
    p = pipeline(spark, lake_dir, "daily-first-build")
    p.hourly_first_build()
    p.city_dimension_build()
    out = p.daily_first_build()
    p.run_checks(p.daily_checks())
    return out


def weather_daily_from_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole weather job from raw readings to the daily summary, with every check.

    Source checks run first, then the hourly table is written and checked,
    then the city dimension and the daily table. Check outcomes are stored
    beside the tables; the returned rows are the daily table.
    """
    p = pipeline(spark, lake_dir, "daily-from-bronze")
    p.build(stop_on_error=False)
    return p.daily_table()


def weather_daily_lookback_run(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT,
                               lookback_days: int = 3) -> DataFrame:
    """Incremental daily run after first builds up to load day ``cut``.

    The hourly table gets its own lookback run first; the daily table then
    recomputes whole days from ``lookback_days`` before its newest date.
    """
    p = pipeline(spark, lake_dir, "daily-lookback", RunConfig(lookback_days=lookback_days))
    p.hourly_first_build(up_to_dt=cut)
    p.daily_first_build()
    p.hourly_incremental()
    out = p.daily_incremental()
    p.run_checks(p.daily_checks()[-1:])
    return out


def weather_daily_backfill_run(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT,
                               start: str = DEFAULT_BACKFILL[0], end: str | None = DEFAULT_BACKFILL[1]) -> DataFrame:
    """Backfill of the daily summary for observed days ``start``..``end`` after builds up to ``cut``."""
    p = pipeline(spark, lake_dir, "daily-backfill", RunConfig(start_date=start, end_date=end))
    p.hourly_first_build(up_to_dt=cut)
    p.daily_first_build()
    p.hourly_incremental()
    out = p.daily_incremental()
    p.run_checks(p.daily_checks()[-1:])
    return out


def weather_daily_replay(spark: SparkSession, lake_dir: str, lookback_days: int = 3) -> DataFrame:
    """Replay the daily schedule over history: one lookback run per load day, in order.

    The first load day is a first build; every later day runs the hourly and
    daily lookback runs over the raw partitions loaded up to that day. The
    load days are the distinct ``dt`` values (one per day of history). The
    result is the daily table after the last run.
    """
    p = pipeline(spark, lake_dir, "daily-replay", RunConfig(lookback_days=lookback_days))
    days = [r[0] for r in p.bronze_hourly().select("dt").where(F.col("dt").isNotNull()).distinct().orderBy("dt").collect()]
    for day in days:
        staged = stage_hourly_rows(p.bronze_hourly((None, day)))
        p.hourly_incremental(staged=staged)
        p.daily_incremental()
    return p.daily_table()


def weather_build(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the whole weather domain with its checks; returns one row per check.

    An error stops the tables that depend on the failed relation; the other
    tables are still built.
    """
    p = pipeline(spark, lake_dir, "weather-build")
    rows = p.build(stop_on_error=True)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def weather_quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every weather check with its failure count and outcome, on a full build of all tables."""
    p = pipeline(spark, lake_dir, "weather-quality")
    rows = p.build(stop_on_error=False)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def weather_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily weather with region: newest days first, then region and city."""
    return weather_report_rows(daily_rows(spark, lake_dir), stg_weather_locations(spark, lake_dir))


# -- checks and audits ------------------------------------------------------

def weather_source_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw weather rows missing a city, an observed hour or a load date, counted per column over all history."""
    lake = LakeFolder(lake_dir)
    return wc.weather_source_not_null(lake.bronze(spark, "weather_hourly"), lake.bronze(spark, "weather_locations"))


def bronze_repeated_city_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw city-hours delivered more than once, with row and distinct-ingestion counts: how much re-ingestion deduplication absorbs."""
    return wc.bronze_repeated_city_hours(LakeFolder(lake_dir).bronze(spark, "weather_hourly"))


def check_one_row_per_city_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repeated city-hours in the stored hourly table after an incremental run."""
    return wc.one_row_per_city_hour(weather_hourly_lookback_run(spark, lake_dir))


def check_weather_ranges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Deduplicated hourly readings with impossible humidity, temperature, rain or wind (NaN fails, NULL passes)."""
    return wc.weather_ranges(hourly_rows(spark, lake_dir))


def check_weather_code_known(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weather codes in the deduplicated hourly rows that the code list lacks, with row counts."""
    return wc.weather_code_known(hourly_rows(spark, lake_dir), LakeFolder(lake_dir).seed(spark, "weather_codes"))


def check_city_relationships(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities of the hourly and daily rows unknown to the location list or the city dimension (exact text)."""
    cities = stg_weather_locations(spark, lake_dir)
    return wc.city_relationships(hourly_rows(spark, lake_dir), cities, daily_rows(spark, lake_dir),
                                 city_dimension_rows(cities))


def check_city_region_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Regions of the city dimension outside the five accepted names (exact, case-sensitive)."""
    return wc.city_region_values(city_dimension_rows(stg_weather_locations(spark, lake_dir)))


def check_city_dimension_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Missing or repeated cities and missing state or region in the staged city list."""
    return wc.city_dimension_keys(stg_weather_locations(spark, lake_dir))


def check_days_complete(spark: SparkSession, lake_dir: str, start: str = DEFAULT_CHECK_WINDOW[0],
                        end: str | None = DEFAULT_CHECK_WINDOW[1]) -> DataFrame:
    """Days of a window missing from the daily summary, and city-days without exactly 24 readings."""
    return wc.days_complete(spark, daily_rows(spark, lake_dir), start, end)


def check_days_complete_latest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities lacking 24 readings on the newest summarised day (one violation if the summary is empty)."""
    return wc.days_complete_latest(spark, daily_rows(spark, lake_dir))


def city_day_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per monitored city, every day between its first and last summarised day that lacks 24 readings, absent days counting 0."""
    return wc.city_day_completeness(daily_rows(spark, lake_dir),
                                    city_dimension_rows(stg_weather_locations(spark, lake_dir)))


def late_reading_audit(spark: SparkSession, lake_dir: str, lookback_days: int = 3) -> DataFrame:
    """Per load day: rows loaded, rows older than the lookback (which an incremental run would not revisit), the largest lateness and the late cities."""
    return wc.late_reading_audit(LakeFolder(lake_dir).bronze(spark, "weather_hourly"), lookback_days)


def daily_reporting_cities_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate distinct reporting cities per observed day (HyperLogLog, within a few percent) with exact reading counts, for dashboards over very large feeds."""
    return wc.daily_reporting_cities_approx(LakeFolder(lake_dir).bronze(spark, "weather_hourly"))


def city_location_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities whose state, region or coordinates changed across location snapshots."""
    return wc.city_location_changes(LakeFolder(lake_dir).bronze(spark, "weather_locations"))


def incremental_drift(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """City-days where the incrementally maintained summary disagrees with a full rebuild."""
    incremental = weather_daily_lookback_run(spark, lake_dir, cut=cut)
    return wc.incremental_drift(incremental, daily_rows(spark, lake_dir))


def city_hours_missing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city and day, the hours of the day without a reading, so that a completeness alert can name them."""
    return wc.city_hours_missing(LakeFolder(lake_dir).bronze(spark, "weather_hourly"))


# -- repair and quarantine --------------------------------------------------

def weather_drift_repair(spark: SparkSession, lake_dir: str, cut: str = DEFAULT_CUT, lookback_days: int = 3) -> DataFrame:
    """Repair the days that late readings left wrong in the incrementally maintained tables; returns the daily table.

    Starts from the tables as a lookback run after ``cut`` leaves them.
    """
    p = pipeline(spark, lake_dir, "drift-repair", RunConfig(lookback_days=lookback_days))
    p.hourly_first_build(up_to_dt=cut)
    p.daily_first_build()
    p.hourly_incremental()
    p.daily_incremental()
    log.info("repaired days: hourly %s, daily %s", p.hourly_repair(), p.daily_repair())
    return p.daily_table()


def weather_readings_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Split raw readings into a clean table and a quarantine; returns the quarantined ones with their reasons."""
    lake, path = LakeFolder(lake_dir), f"{new_run_folder(spark, 'quarantine')}/silver/weather_readings"
    split_readings(lake.bronze(spark, "weather_hourly"), lake.seed(spark, "weather_codes"),
                   stg_weather_locations(spark, lake_dir), path)
    return quarantined_readings(spark, path)


def city_spelling_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Unknown cities of the readings with the monitored city that they merely misspell, and the hours that would recover."""
    return spelling.city_spelling_matches(LakeFolder(lake_dir).bronze(spark, "weather_hourly"), stg_weather_locations(spark, lake_dir))


def weather_hourly_recovered(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The hourly table built from readings that pass the row checks, and from those whose only fault is the city's spelling."""
    lake = LakeFolder(lake_dir)
    return spelling.rebuild_recovered(lake.bronze(spark, "weather_hourly"), lake.seed(spark, "weather_codes"),
                                      stg_weather_locations(spark, lake_dir), f"{new_run_folder(spark, 'hourly-recovered')}/silver")


# -- analyses ---------------------------------------------------------------

def weather_hourly_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every version of each city-hour reading with its time span, stored as a table by observed day."""
    versions = analyses.reading_versions(stg_weather_hourly(spark, lake_dir))
    stored = replace_table(versions,
                           f"{new_run_folder(spark, 'hourly-history')}/silver/weather_hourly_history",
                           partition_by=["observed_date"], cluster_by=["city", "observed_at"], placed=True)
    return stored.drop("observed_date")


def state_weather_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily weather per state, each city counted in the state that it belonged to on that day."""
    return analyses.state_weather_daily(hourly_rows(spark, lake_dir), LakeFolder(lake_dir).bronze(spark, "weather_locations"))


def city_rain_24h_peaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Heaviest rain within any 24 consecutive hours per city and day, which calendar days would split at midnight."""
    return analyses.rain_24h_peaks(hourly_rows(spark, lake_dir))
