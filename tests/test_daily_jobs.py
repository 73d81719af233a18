"""Daily weather jobs and what is built on them, on a small made-up feed with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_weather_semantics import write_lake

from lakestrata.operators.incremental import day_fingerprints
from lakestrata.plans.weather import jobs
from lakestrata.plans.weather.quarantine import clean_readings, quarantined_readings, split_readings
from lakestrata.sources.sinks import write_day_partitioned
from lakestrata.sources.table_folders import current_folder

MAY = lambda day, hour=0: dt.datetime(2026, 5, day, hour)


def reading(city, day, hour, temperature, load, code=0, rain=0.0):
    return city, MAY(day, hour), temperature, 50.0, rain, 3.0, code, MAY(load, 23), f"2026-05-{load:02d}"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """City A on four days, one of them revised long after; B is not monitored."""
    return write_lake(spark, str(tmp_path_factory.mktemp("lake")), [
        reading("A", 10, 0, 1.0, 10), reading("A", 18, 0, 10.0, 18), reading("A", 18, 1, 20.5, 18, 75, 0.25), reading("A", 20, 0, 5.0, 20),
        reading("B", 20, 5, 6.0, 20), reading("A", 10, 0, 3.0, 25), reading("A", 21, 0, 7.0, 21), reading(None, 18, 3, 2.0, 18)])


def days(df):
    return sorted((r.city or "-", r.observed_date.day, r.hours_observed, r.temperature_min_c, r.temperature_avg_c) for r in df.collect())


FULL = [("-", 18, 1, 2.0, 2.0), ("A", 10, 1, 3.0, 3.0), ("A", 18, 2, 10.0, 15.3), ("A", 20, 1, 5.0, 5.0), ("A", 21, 1, 7.0, 7.0),
        ("B", 20, 1, 6.0, 6.0)]
STALE = [("A", 10, 1, 1.0, 1.0) if r[:2] == ("A", 10) else r for r in FULL]  # the revision came after the lookback


def test_full_builds(spark, lake):
    for job in (jobs.weather_daily_first_build, jobs.weather_daily_from_bronze, jobs.weather_daily_replay):
        assert days(job(spark, lake)) == (STALE if job is jobs.weather_daily_replay else FULL)
    row = jobs.weather_daily_first_build(spark, lake).where("city = 'A' and hours_observed = 2").first()
    assert (row.temperature_max_c, row.precipitation_total_mm, row.hours_with_precipitation, row.humidity_avg_pct, row.wind_speed_max_kmh,
            row.most_severe_weather_code, row.most_severe_weather_description) == (20.5, 0.3, 1, 50.0, 3.0, 75, "Heavy snow")


def test_incremental_runs_and_their_drift(spark, lake):
    lookback = days(jobs.weather_daily_lookback_run(spark, lake))
    assert [r for r in lookback if r[0] != "-"] == [r for r in STALE if r[0] != "-"]
    backfill = days(jobs.weather_daily_backfill_run(spark, lake))
    assert backfill == [r for r in STALE if r[1] != 21]
    drift = {(r.city, r.observed_date.day, r.status) for r in jobs.incremental_drift(spark, lake).collect()}
    assert drift == {("A", 10, "differs"), (None, 18, "differs")}  # a reading without a city is added again


def test_repair_rewrites_only_wrong_days(spark, lake):
    p = jobs.pipeline(spark, lake, "repair-test")
    p.hourly_first_build(up_to_dt="2026-05-20")
    p.daily_first_build()
    p.hourly_incremental()
    p.daily_incremental()
    folder = current_folder(spark, p.tables.daily)
    kept = os.listdir(f"{folder}/observed_date=2026-05-20".removeprefix("file:"))
    assert p.hourly_repair() == [dt.date(2026, 5, 18)] and p.daily_repair() == [dt.date(2026, 5, 10), dt.date(2026, 5, 18)]
    assert days(p.daily_table()) == FULL
    assert os.listdir(f"{folder}/observed_date=2026-05-20".removeprefix("file:")) == kept
    assert p.hourly_repair() == [] and p.daily_repair() == []
    surplus = p.daily_table().where("city = 'B'").withColumn("observed_date", F.date_sub("observed_date", 15))
    write_day_partitioned(p.daily_table().union(surplus), p.tables.daily)
    assert len(days(p.daily_table())) == 7 and p.daily_repair() == [dt.date(2026, 5, 5)] and days(p.daily_table()) == FULL
    assert days(jobs.weather_drift_repair(spark, lake)) == FULL


def test_fingerprints_see_moved_nulls_and_counts(spark):
    def of(*rows):
        return day_fingerprints(spark.createDataFrame(rows, "day int, a string, b string"), "day").first()

    assert of((1, "x", None), (1, "y", "z")) == of((1, "y", "z"), (1, "x", None))
    assert len({of((1, "x", None)), of((1, None, "x")), of((1, "x", None), (1, "x", None))}) == 3


def test_report_and_completeness(spark, lake):
    assert [(r.observed_date.day, r.region, r.city) for r in jobs.weather_report(spark, lake).collect()] == [
        (d, "Sul", "A") for d in (21, 20, 18, 10)]
    window = {(r.observed_date.day, r.city, r.hours_observed) for r in jobs.check_days_complete(spark, lake, "2026-05-18", "2026-05-20").collect()}
    assert window == {(18, None, 1), (18, "A", 2), (19, None, None), (20, "A", 1), (20, "B", 1)}
    assert [(r.observed_date.day, r.city) for r in jobs.check_days_complete_latest(spark, lake).collect()] == [(21, "A")]
    found = {r.observed_date.day: r.missing_hours for r in jobs.city_day_completeness(spark, lake).collect()}
    assert found == {d: {10: 23, 18: 22, 20: 23, 21: 23}.get(d, 24) for d in range(10, 22)}
    unknown = {(r.check_name, r.city, r.rows_found) for r in jobs.check_city_relationships(spark, lake).collect()}
    assert unknown == {("hourly_city", "B", 1), ("daily_city", "B", 1)}


def test_missing_hours_are_named(spark, lake):
    got = {(r.city, r.observed_date.day): r.hours_missing for r in jobs.city_hours_missing(spark, lake).collect()}
    assert got == {("B", 20): [h for h in range(24) if h != 5], (None, 18): [h for h in range(24) if h != 3],
                   **{("A", d): list(range({18: 2, 10: 1, 20: 1, 21: 1}.get(d, 0), 24)) for d in range(10, 22)}}


def test_every_reading_is_clean_or_quarantined(spark, tmp_path):
    nan, good = float("nan"), reading("A", 1, 0, 60.0, 1)
    bad = [reading(None, 1, 0, 1.0, 1), ("A", None, *good[2:]), reading("A", 1, 1, 60.1, 1), reading("A", 1, 2, nan, 2),
           reading("A", 1, 3, None, 2, 99), reading("a", 1, 4, 1.0, 2), reading("A ", 1, 4, -99.0, 2, 99)]
    folder = write_lake(spark, str(tmp_path / "lake"), [good, good, reading("A", 2, 0, None, 2, None), *bad, bad[-1]])
    raw = spark.read.parquet(f"{folder}/weather_hourly.parquet")
    parts = raw, spark.read.parquet(f"{folder}/weather_codes.parquet"), spark.read.parquet(f"{folder}/weather_locations.parquet")
    path = str(tmp_path / "split")
    for _ in range(2):
        split_readings(*parts, path)
        clean, held = clean_readings(spark, path), quarantined_readings(spark, path)
        assert clean.columns == raw.columns and clean.count() == 3 and held.count() == 8
    want = [["city_missing"], ["observed_at_missing"], ["out_of_range"], ["out_of_range"], ["unknown_weather_code"], ["unknown_city"],
            *[["out_of_range", "unknown_weather_code", "unknown_city"]] * 2]
    assert sorted(r.reasons for r in held.collect()) == sorted(want)
    split_readings(clean, *parts[1:], str(tmp_path / "again"))
    assert quarantined_readings(spark, str(tmp_path / "again")).count() == 0
    assert jobs.weather_readings_quarantine(spark, folder).count() == 8
