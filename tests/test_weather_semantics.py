"""Weather semantics on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lakestrata.functions.scalar import exact_mean, exact_sum
from lakestrata.operators.incremental import source_freshness
from lakestrata.plans.weather import checks as wc
from lakestrata.plans.weather.models import (DAILY_COLUMNS, daily_rollup, hourly_from_staged,
                                             stage_weather_hourly, stage_weather_locations)
from lakestrata.plans.weather.pipeline import WeatherPipeline, WeatherTables
from lakestrata.session import RunConfig
from lakestrata.sources import schemas
from lakestrata.sources.readers import LakeFolder
from lakestrata.sources.sinks import merge_upsert, write_day_partitioned
from lakestrata.sources.table_folders import current_folder

D = dt.datetime


def raw(spark, rows):
    """Raw hourly rows: (city, observed_at, temperature, humidity, rain, wind, code, ingested_at, dt)."""
    full = [(c, -10.0, -40.0, o, t, h, r, w, code, i, d) for c, o, t, h, r, w, code, i, d in rows]
    return spark.createDataFrame(full, schemas.WEATHER_HOURLY)


def codes(spark):
    return spark.createDataFrame([(0, "Clear"), (75, "Heavy snow"), (80, "Showers")], schemas.WEATHER_CODES)


def write_lake(spark, folder, hourly_rows, location_rows=None, code_rows=None):
    os.makedirs(folder, exist_ok=True)
    raw(spark, hourly_rows).write.mode("overwrite").parquet(f"{folder}/weather_hourly.parquet")
    loc = location_rows or [("A", "S1", "Sul", -1.0, -2.0, D(2026, 1, 1, 1), "2026-01-01")]
    spark.createDataFrame(loc, schemas.WEATHER_LOCATIONS).write.mode("overwrite").parquet(
        f"{folder}/weather_locations.parquet")
    spark.createDataFrame(code_rows or [(0, "Clear"), (75, "Heavy snow"), (80, "Showers")],
                          schemas.WEATHER_CODES).write.mode("overwrite").parquet(f"{folder}/weather_codes.parquet")
    return folder


def test_daily_measures_count_null_rows_and_take_highest_code(spark):
    hourly = hourly_from_staged(stage_weather_hourly(raw(spark, [
        ("A", D(2026, 1, 1, 0), 10.0, None, 0.0, None, 75, D(2026, 1, 1, 1), "2026-01-01"),
        ("A", D(2026, 1, 1, 1), 11.0, None, 0.5, None, 80, D(2026, 1, 1, 2), "2026-01-01"),
        ("A", D(2026, 1, 1, 2), None, None, None, None, None, D(2026, 1, 1, 3), "2026-01-01"),
    ])), codes(spark))
    row = daily_rollup(hourly, codes(spark)).collect()[0].asDict()
    assert row["hours_observed"] == 3
    assert row["temperature_avg_c"] == 10.5
    assert row["precipitation_total_mm"] == 0.5
    assert row["hours_with_precipitation"] == 1
    assert row["most_severe_weather_code"] == 80
    assert row["most_severe_weather_description"] == "Showers"
    assert row["humidity_avg_pct"] is None


def test_mean_on_an_exact_tie_rounds_away_from_zero(spark):
    # 20.1 and 20.2 average to 20.15 exactly; the double sum lands just below.
    rows = [("A", D(2026, 1, 1, h), t, None, None, None, None, D(2026, 1, 1, 23), "2026-01-01")
            for h, t in enumerate([20.1, 20.2])]
    rows += [("B", D(2026, 1, 1, h), t, None, None, None, None, D(2026, 1, 1, 23), "2026-01-01")
             for h, t in enumerate([-20.1, -20.2])]
    daily = daily_rollup(hourly_from_staged(stage_weather_hourly(raw(spark, rows)), codes(spark)), codes(spark))
    got = {r["city"]: r["temperature_avg_c"] for r in daily.collect()}
    assert got == {"A": 20.2, "B": -20.2}


def test_measures_are_rounded_once_after_adding_up(spark):
    rows = spark.createDataFrame([("low", 0.0499999999), ("low", 0.0499999999), ("large", 100000000000.04), ("large", 100000000000.06),
                                  ("huge", 1e300), ("huge", 2e300), ("many", 0.04), ("many", 0.04), ("none", None)], "k string, v double")
    got = {r.k: (r.s, r.m) for r in rows.groupBy("k").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    assert got == {"low": (0.1, 0.0), "large": (200000000000.1, 100000000000.1), "huge": (3e300, 1.5e300), "many": (0.1, 0.0),
                   "none": (None, None)}


def test_nan_makes_mean_nan_and_wins_max(spark):
    rows = [("A", D(2026, 1, 1, 0), 1.0, 50.0, 0.0, float("nan"), 0, D(2026, 1, 1, 1), "2026-01-01"),
            ("A", D(2026, 1, 1, 1), 2.0, float("nan"), 0.0, 3.0, 0, D(2026, 1, 1, 2), "2026-01-01")]
    row = daily_rollup(hourly_from_staged(stage_weather_hourly(raw(spark, rows)), codes(spark)),
                       codes(spark)).collect()[0]
    assert row["wind_speed_max_kmh"] != row["wind_speed_max_kmh"]
    assert row["humidity_avg_pct"] != row["humidity_avg_pct"]
    assert row["temperature_avg_c"] == 1.5


def test_latest_ingestion_wins_as_a_whole_row(spark):
    hourly = hourly_from_staged(stage_weather_hourly(raw(spark, [
        ("A", D(2026, 1, 1, 5), 20.0, 50.0, 0.0, 1.0, 0, D(2026, 1, 1, 10), "2026-01-01"),
        ("A", D(2026, 1, 1, 5), None, None, None, None, None, D(2026, 1, 1, 11), "2026-01-01"),
        (None, D(2026, 1, 1, 5), 1.0, None, None, None, None, D(2026, 1, 1, 11), "2026-01-01"),
        (None, D(2026, 1, 1, 5), 2.0, None, None, None, None, D(2026, 1, 1, 12), "2026-01-01"),
        ("A", None, 9.0, None, None, None, None, D(2026, 1, 1, 12), "2026-01-01"),
    ])), codes(spark)).collect()
    assert len(hourly) == 2
    a = [r for r in hourly if r["city"] == "A"][0]
    assert a["temperature_c"] is None and a["weather_code"] is None
    n = [r for r in hourly if r["city"] is None][0]
    assert n["temperature_c"] == 2.0


def test_equal_ingestion_ties_resolve_the_same_under_any_partitioning(spark):
    ts = D(2026, 1, 1, 10)
    rows = [("A", D(2026, 1, 1, 5), t, 50.0, 0.0, w, 0, ts, "2026-01-01")
            for t, w in [(20.0, 1.0), (21.0, None), (21.0, float("nan")), (None, 9.0)]]
    base = stage_weather_hourly(raw(spark, rows))
    winners = set()
    for n in (1, 3, 7):
        r = hourly_from_staged(base.repartition(n), codes(spark)).collect()[0]
        winners.add((r["temperature_c"], str(r["wind_speed_kmh"])))
    assert winners == {(21.0, "nan")}


def test_locations_keep_last_row_of_cities_that_left_the_feed(spark):
    loc = spark.createDataFrame([
        ("X", "old", "Sul", 1.0, 1.0, D(2026, 1, 1, 1), "2026-01-01"),
        ("X", None, "Sul ", 2.0, 2.0, D(2026, 1, 2, 1), "2026-01-02"),
        ("Y", "s", "sudeste", 3.0, 3.0, D(2026, 1, 3, 1), "2026-01-03"),
        ("Y", "t", "sudeste", 3.0, 3.0, D(2026, 1, 3, 1), "2026-01-03"),
    ], schemas.WEATHER_LOCATIONS)
    got = {r["city"]: (r["state"], r["region"]) for r in stage_weather_locations(loc).collect()}
    assert got == {"X": (None, "Sul "), "Y": ("t", "sudeste")}
    bad = {r["region"] for r in wc.city_region_values(stage_weather_locations(loc)).collect()}
    assert bad == {"Sul ", "sudeste"}


def test_weather_ranges_inclusive_bounds_null_passes_nan_fails(spark):
    rows = [("A", D(2026, 1, 1, h), 20.0, hum, 0.0, 1.0, 0, D(2026, 1, 1, 23), "2026-01-01")
            for h, hum in enumerate([0.0, 100.0, 101.0, None, float("nan")])]
    hourly = hourly_from_staged(stage_weather_hourly(raw(spark, rows)), codes(spark))
    bad = sorted(str(r["relative_humidity_pct"]) for r in wc.weather_ranges(hourly).collect())
    assert bad == ["101.0", "nan"]


def _daily(spark, rows):
    schema = "city string, observed_date date, hours_observed bigint"
    return spark.createDataFrame(rows, schema)


def test_days_complete_window_reports_missing_day_and_incomplete_city(spark):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    daily = _daily(spark, [("A", d1, 24), ("B", d1, 23), ("A", d3, 24)])
    got = sorted((r["observed_date"], r["problem"], r["city"]) for r in wc.days_complete(spark, daily, d1, d3).collect())
    assert got == [(d1, wc.CITY_INCOMPLETE, "B"), (d2, wc.DAY_MISSING, None)]


def test_days_complete_latest_on_empty_table_is_one_violation(spark):
    got = wc.days_complete_latest(spark, _daily(spark, [])).collect()
    assert [(r["observed_date"], r["problem"], r["city"], r["hours_observed"]) for r in got] == [
        (None, wc.DAY_MISSING, None, None)]


def test_city_day_completeness_fills_absent_days_with_zero(spark):
    d = [dt.date(2026, 1, i) for i in (1, 2, 3, 4)]
    daily = _daily(spark, [("A", d[0], 24), ("A", d[3], 25), ("B", d[1], 24), ("Z", d[0], 1)])
    cities = spark.createDataFrame([("A",), ("B",), ("C",)], "city string")
    got = sorted(tuple(r) for r in wc.city_day_completeness(daily, cities).collect())
    assert got == [("A", d[1], 0, 24), ("A", d[2], 0, 24), ("A", d[3], 25, -1)]


def test_source_freshness_pass_warn_error(spark):
    now = D(2026, 5, 30, 12)
    for hours, status in [(12, "pass"), (36, "warn"), (60, "error"), (24, "pass"), (48, "warn")]:
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ingested_at timestamp_ntz")
        row = source_freshness(df, "t", "ingested_at", now).collect()[0]
        assert row["status"] == status and row["age_hours"] == float(hours)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(D(2026, 3, 8, 1),)], "ingested_at timestamp_ntz")
        row = source_freshness(df, "t", "ingested_at", D(2026, 3, 8, 12)).collect()[0]
        assert row["age_hours"] == 11.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    empty = spark.createDataFrame([], "ingested_at timestamp_ntz")
    row = source_freshness(empty, "t", "ingested_at", now).collect()[0]
    assert row["status"] == "error" and row["last_loaded_at"] is None


def test_upsert_replaces_only_batch_keys_and_keeps_other_partitions(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    schema = "city string, observed_at timestamp_ntz, v double, observed_date date"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    target = spark.createDataFrame([("A", D(2026, 1, 1, 0), 1.0, d1), ("B", D(2026, 1, 1, 0), 2.0, d1),
                                    ("A", D(2026, 1, 2, 0), 3.0, d2), (None, D(2026, 1, 1, 0), 4.0, d1)], schema)
    path = f"{root}/t"
    write_day_partitioned(target, path)
    untouched = sorted(os.listdir(f"{current_folder(spark, path)}/observed_date=2026-01-02"))
    batch = spark.createDataFrame([("A", D(2026, 1, 1, 0), 0.5, d1), (None, D(2026, 1, 1, 0), 5.0, d1)], schema)
    out = merge_upsert(spark, path, batch, ["city", "observed_at"], "observed_date")
    got = sorted((r["city"] or "", r["observed_at"], r["v"]) for r in out.collect())
    assert got == [("", D(2026, 1, 1, 0), 4.0), ("", D(2026, 1, 1, 0), 5.0), ("A", D(2026, 1, 1, 0), 0.5),
                   ("A", D(2026, 1, 2, 0), 3.0), ("B", D(2026, 1, 1, 0), 2.0)]
    assert sorted(os.listdir(f"{current_folder(spark, path)}/observed_date=2026-01-02")) == untouched


def _pipeline(spark, lake, tables, **config):
    return WeatherPipeline(spark, LakeFolder(lake), WeatherTables(tables), RunConfig(**config))


def test_lookback_reloads_from_newest_date_minus_lookback(spark):
    base = tempfile.mkdtemp(prefix="lookback-")
    first = [("A", D(2026, 1, d, 0), 10.0, 50.0, 0.0, 1.0, 0, D(2026, 1, d, 1), f"2026-01-{d:02d}")
             for d in range(1, 11)]
    v1 = write_lake(spark, f"{base}/v1", first)
    # Re-ingestions of day 5 land in load days 06, 07 and 12.
    later = [("A", D(2026, 1, 5, 0), t, 50.0, 0.0, 1.0, 0, D(2026, 1, d, 9), f"2026-01-{d:02d}")
             for d, t in [(6, 6.0), (7, 7.0)]]
    v2 = write_lake(spark, f"{base}/v2", first + later)
    tables = f"{base}/tables"
    _pipeline(spark, v1, tables).hourly_first_build()
    out = _pipeline(spark, v2, tables, lookback_days=3).hourly_incremental()
    got = {r["observed_at"].day: r["temperature_c"] for r in out.collect()}
    assert got[5] == 7.0  # the 01-07 load is reloaded (bound 01-07), the 01-06 one alone would not be
    v3 = write_lake(spark, f"{base}/v3", first + later[:1])
    tables2 = f"{base}/tables2"
    _pipeline(spark, v1, tables2).hourly_first_build()
    out2 = _pipeline(spark, v3, tables2, lookback_days=3).hourly_incremental()
    assert {r["observed_at"].day: r["temperature_c"] for r in out2.collect()}[5] == 10.0


def test_rerun_changes_nothing_and_incremental_equals_full_refresh(spark, sf0001):
    from lakestrata.plans.weather import jobs
    tables = tempfile.mkdtemp(prefix="rerun-")
    p = _pipeline(spark, sf0001, tables)
    p.hourly_first_build(up_to_dt="2026-05-20")
    p.daily_first_build()
    p.hourly_incremental()
    first = sorted((tuple(r) for r in p.daily_incremental().collect()), key=str)
    p.hourly_incremental()
    again = sorted((tuple(r) for r in p.daily_incremental().collect()), key=str)
    assert first == again
    full = jobs.daily_rows(spark, sf0001)
    drift = wc.incremental_drift(p.daily_incremental(), full)
    # Only days whose raw rows arrived later than the lookback can differ.
    late_days = {r["observed_date"] for r in drift.collect()}
    assert all(d < dt.date(2026, 5, 18) for d in late_days)


def test_first_build_and_lookback_on_empty_target_agree(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="empty-")
    a = _pipeline(spark, sf0001, tables).hourly_incremental()
    b = _pipeline(spark, sf0001, tempfile.mkdtemp(prefix="full-")).hourly_first_build()
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_weather_build_stops_dependents_on_error(spark, tmp_path):
    lake = write_lake(spark, str(tmp_path / "lake"), [
        (None, D(2026, 1, 1, 0), 10.0, 50.0, 0.0, 1.0, 0, D(2026, 1, 1, 1), "2026-01-01")])
    p = _pipeline(spark, lake, str(tmp_path / "tables"))
    report = {r[0]: r[4] for r in p.build(stop_on_error=True)}
    assert report["source_not_null_weather_hourly_city"] == "error"
    assert report["days_complete"] == "skipped"
    assert report["city_dimension_keys"] == "pass"


def test_daily_columns_follow_the_declared_order(spark):
    df = daily_rollup(hourly_from_staged(stage_weather_hourly(raw(spark, [])), codes(spark)), codes(spark))
    assert df.columns == DAILY_COLUMNS


def test_dt_filter_reaches_the_scan(spark, tmp_path):
    rows = [("A", D(2026, 1, d, 0), 1.0, 1.0, 0.0, 1.0, 0, D(2026, 1, d, 1), f"2026-01-{d:02d}") for d in (1, 2, 3)]
    folder = str(tmp_path / "partitioned")
    raw(spark, rows).write.partitionBy("dt").parquet(f"{folder}/weather_hourly.parquet")
    df = LakeFolder(folder).bronze(spark, "weather_hourly", ("2026-01-02", None))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-01-02" in plan
    assert df.count() == 2


@pytest.mark.parametrize("job", ["weather_hourly_first_build", "weather_daily_lookback_run", "late_reading_audit"])
def test_jobs_run_without_python_udfs(spark, sf0001, job):
    from lakestrata.plans.weather import jobs
    plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_hot_city_hour_with_a_third_of_the_rows(spark):
    hot = [("HOT", D(2026, 1, 1, 0), float(i % 50), 50.0, 0.0, 1.0, 0, D(2026, 1, 1, 0) + dt.timedelta(seconds=i),
            "2026-01-01") for i in range(1500)]
    rest = [(f"C{i % 40}", D(2026, 1, 1 + i % 3, i % 24), 1.0, 50.0, 0.0, 1.0, 0, D(2026, 1, 5), "2026-01-05")
            for i in range(3000)]
    staged = stage_weather_hourly(raw(spark, hot + rest).repartition(12))
    rows = hourly_from_staged(staged, codes(spark))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    got = {(r["city"], r["observed_at"]): r["temperature_c"] for r in rows.collect()}
    assert got[("HOT", D(2026, 1, 1, 0))] == float(1499 % 50)
    assert len(got) == 1 + len({(f"C{i % 40}", D(2026, 1, 1 + i % 3, i % 24)) for i in range(3000)})


def test_repeated_city_hours_are_found_on_and_between_full_hours(spark):
    at = dt.datetime(2026, 5, 1, 3)
    rows = [("A", at), ("A", at), ("A", at.replace(hour=4)), (None, at), (None, at), ("B", at), ("B", at.replace(minute=5)),
            ("B", at.replace(minute=5)), ("B", at.replace(minute=6)), ("C", None), ("C", None), ("D", None)]
    found = wc.one_row_per_city_hour(spark.createDataFrame(rows, "city string, observed_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("A", at, 2), (None, at, 2), ("B", at.replace(minute=5), 2), ("C", None, 2)], key=str)
    assert "observed_at#" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1].split(")")[0]
