"""Queries without a single exact answer, checked against brute force and properties."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile

import test_country_semantics as countries
from pyspark.sql import functions as F

from lakestrata.plans.countries import jobs as country_jobs
from lakestrata.plans.weather import checks as wc
from lakestrata.plans.weather import jobs as weather_jobs
from lakestrata.plans.weather.pipeline import WeatherPipeline, WeatherTables
from lakestrata.session import RunConfig
from lakestrata.sources import schemas
from lakestrata.operators.quality import Check, RowChecks, WriteCounter, count_failures
from lakestrata.plans.countries.pipeline import CountryPipeline
from lakestrata.sources.readers import LakeFolder
from lakestrata.sources.sinks import read_table, replace_table


def test_approximate_daily_cities_within_five_percent_of_exact(spark, sf001):
    approx = {r["observed_date"]: (r["cities_estimate"], r["readings"])
              for r in weather_jobs.daily_reporting_cities_approx(spark, sf001).collect()}
    raw = LakeFolder(sf001).bronze(spark, "weather_hourly").where("observed_at is not null and city is not null")
    exact = {r["d"]: (r["cities"], r["readings"]) for r in raw.groupBy(F.to_date("observed_at").alias("d")).agg(
        F.count_distinct("city").alias("cities"), F.count("*").alias("readings")).collect()}
    assert approx.keys() == exact.keys()
    for day, (estimate, readings) in approx.items():
        cities, n = exact[day]
        assert abs(estimate - cities) <= 0.05 * cities, day
        assert readings == n


def test_weather_report_counts_equal_the_check_queries(spark, sf0001):
    p = weather_jobs.pipeline(spark, sf0001, "report-check")
    report = {r[0]: r for r in p.build(stop_on_error=False)}
    nulls = {(r["source_table"], r["column_name"]): r["rows_failing"]
             for r in weather_jobs.weather_source_not_null(spark, sf0001).collect()}
    assert report["source_not_null_weather_hourly_city"][3] == nulls.get(("weather_hourly", "city"), 0)
    assert report["source_not_null_weather_hourly_observed_at"][3] == nulls.get(("weather_hourly", "observed_at"), 0)
    assert report["weather_ranges"][3] == weather_jobs.check_weather_ranges(spark, sf0001).count()
    codes = weather_jobs.check_weather_code_known(spark, sf0001).agg(F.sum("rows_found")).first()[0] or 0
    assert report["weather_code_known"][3] == codes
    assert report["one_row_per_city_hour"][4] == "pass"
    assert {r[4] for r in report.values()} <= {"pass", "error", "warn"}


def test_country_build_stops_below_a_failed_check(spark, sf0001):
    rows = {r["check_name"]: r["outcome"] for r in country_jobs.countries_build(spark, sf0001).collect()}
    failed_steps = [_step(name) for name, outcome in rows.items() if outcome == "error"]
    assert failed_steps, "the test tables are dirty, so some check must fail"
    first = min(failed_steps)
    for name, outcome in rows.items():
        assert (outcome == "skipped") == (_step(name) > first), name
    full = {r["check_name"]: r["outcome"] for r in country_jobs.countries_quality_report(spark, sf0001).collect()}
    assert "skipped" not in full.values() and full.keys() == rows.keys()
    assert full["population_consistent"] in ("pass", "warn")


def _step(check_name: str) -> int:
    steps = [("crosswalk_", "catalog_"), ("country_source", "iso_status", "indicator_catalogued"), ("staged_",),
             ("reconciliation_", "sources_matched"), ("dimension_", "population_"),
             ("yearly_", "one_row_per_country_year", "indicator_ranges"), ("coverage_",)]
    for i, prefixes in enumerate(steps):
        if check_name.startswith(prefixes):
            return i
    raise AssertionError(check_name)


def test_replay_only_drifts_on_days_with_readings_later_than_the_lookback(spark, tmp_path):
    D = dt.datetime
    rows = []
    for day in range(1, 9):
        for hour in range(24):
            observed = D(2026, 1, day, hour)
            for delay_days in (0, 1):
                ingested = observed + dt.timedelta(days=delay_days, minutes=30)
                rows.append(("A", 1.0, 2.0, observed, float(day + delay_days), 50.0, 0.0, 1.0, 0, ingested,
                             ingested.date().isoformat()))
    # One reading of day 2 arrives six days late: beyond the three-day lookback.
    rows.append(("A", 1.0, 2.0, D(2026, 1, 2, 5), 99.0, 50.0, 0.0, 1.0, 0, D(2026, 1, 8, 12), "2026-01-08"))
    lake = str(tmp_path / "lake")
    os.makedirs(lake)
    spark.createDataFrame(rows, schemas.WEATHER_HOURLY).write.parquet(f"{lake}/weather_hourly.parquet")
    spark.createDataFrame([("A", "S", "Sul", 1.0, 2.0, D(2026, 1, 1), "2026-01-01")],
                          schemas.WEATHER_LOCATIONS).write.parquet(f"{lake}/weather_locations.parquet")
    spark.createDataFrame([(0, "Clear")], schemas.WEATHER_CODES).write.parquet(f"{lake}/weather_codes.parquet")
    replayed = weather_jobs.weather_daily_replay(spark, lake)
    full = weather_jobs.daily_rows(spark, lake)
    drift = {r["observed_date"]: r["status"] for r in wc.incremental_drift(replayed, full).collect()}
    late = {r["dt"] for r in wc.late_reading_audit(LakeFolder(lake).bronze(spark, "weather_hourly")).collect()
            if r["late_rows"] > 0}
    assert drift == {dt.date(2026, 1, 2): "differs"}
    assert late == {"2026-01-08"}


def test_full_refresh_ignores_the_window(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="refresh-")
    p = WeatherPipeline(spark, LakeFolder(sf0001), WeatherTables(tables),
                        RunConfig(start_date="2026-05-10", full_refresh=True))
    p.hourly_first_build(up_to_dt="2026-05-05")
    out = p.hourly_incremental()
    assert out.count() == weather_jobs.hourly_rows(spark, sf0001).count()


def test_failed_indicator_check_stops_only_indicator_tables(spark, sf0001, monkeypatch):
    failing = Check("indicator_catalogued", "world_bank_indicators", lambda: spark.range(1))
    passing = Check("reconciliation_keys_unique", "int_countries", lambda: spark.range(0))
    monkeypatch.setattr(CountryPipeline, "source_checks", lambda self: [failing])
    monkeypatch.setattr(CountryPipeline, "reconciliation_checks", lambda self: [passing])
    rows = {r["check_name"]: r["outcome"] for r in country_jobs.countries_build(spark, sf0001).collect()}
    assert {n for n, outcome in rows.items() if outcome == "skipped"} == {n for n in rows if n.startswith(
        ("yearly_", "one_row_per_country_year", "indicator_ranges", "population_", "coverage_"))}


def test_failures_counted_during_the_write_equal_a_scan(spark, sf0001):
    p = weather_jobs.pipeline(spark, sf0001, "counted-write")
    p.hourly_first_build()
    counted = p.hourly_checks()[0]
    scanned = dataclasses.replace(counted, counted=None)
    found = {c.name: n for c, n in count_failures([counted])}
    assert found == {c.name: n for c, n in count_failures([scanned])} and found["weather_ranges"] > 0
    p.hourly_incremental()
    assert p.hourly_checks()[0].counted is None, "an upsert changes the table, so the counts are void"


def test_counted_checks_read_no_table(spark):
    def rows():
        raise AssertionError("scanned")
    checks = [RowChecks("t", rows, lambda: {"a": F.lit(True), "b": F.lit(True)}, counted={"a": 3, "b": 0})]
    assert [(c.name, n) for c, n in count_failures(checks)] == [("a", 3), ("b", 0)]


def test_an_empty_table_is_counted_too(spark, tmp_path):
    counter = WriteCounter({"bad": F.col("id") > 1, "unknown": F.lit(None).cast("boolean")})
    replace_table(spark.range(0).withColumn("day", F.lit("d")), str(tmp_path / "t"), ["day"], ["id"], watch=counter.watch)
    assert counter.failures() == {"bad": 0, "unknown": 0}


def test_weather_job_stores_its_report(spark, sf0001):
    p = weather_jobs.pipeline(spark, sf0001, "stored-report")
    p.build(stop_on_error=False)
    stored = read_table(spark, p.tables.report).collect()
    assert sorted(tuple(r)[:5] for r in stored) == sorted(p.reports) and {r.run_failed for r in stored} == {True}


def test_a_gap_in_the_indicators_stops_no_country_table(spark, tmp_path):
    lake = _country_lake(spark, str(tmp_path / "lake"), indicator_year=None)
    rows = {r["check_name"]: r["outcome"] for r in country_jobs.countries_build(spark, lake).collect()}
    assert rows["country_source_not_null_world_bank_indicators"] == "error"
    assert rows["dimension_keys_unique"] == "pass" and rows["yearly_not_null"] == "skipped"


def test_staged_countries_and_the_dimension_report_their_checks(spark, tmp_path, caplog):
    lake = _country_lake(spark, str(tmp_path / "lake"), repeats=2, population=900)
    country_jobs.stg_world_bank_countries(spark, lake)
    assert "staged_keys_unique_stg_world_bank_countries" in caplog.text and "rest_countries:" not in caplog.text
    country_jobs.country_dimension(spark, lake)
    assert "population_consistent" in caplog.text


def _country_lake(spark, folder, indicator_year=2020, repeats=1, population=100):
    """One country with one population value; ``population`` is what the other source says."""
    tables = {
        "world_bank_countries": countries.wb(spark, ["BRA"] * repeats), "rest_countries": countries.rc(spark, ["BRA"], population),
        "world_bank_indicators": countries.indicators(spark, [("POP", "BRA", indicator_year, 100.0), ("POP", "BRA", 2021, 100.0)]),
        "country_code_crosswalk": countries.crosswalk(spark, countries.RULES), "indicator_catalog": countries.catalog_df(spark)}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
