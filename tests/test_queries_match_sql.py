"""Every job with a reference query returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import importlib
import os

import pytest
import support

W = "lakestrata.plans.weather"
C = "lakestrata.plans.countries"
L = "lakestrata.plans"

CASES = [
    # (job module, job, sql module, sql constant)
    (f"{W}.jobs", "stg_weather_hourly", f"{W}.expected_sql", "STG_WEATHER_HOURLY_SQL"),
    (f"{W}.jobs", "stg_weather_locations", f"{W}.expected_sql", "STG_WEATHER_LOCATIONS_SQL"),
    (f"{W}.jobs", "city_dimension", f"{W}.expected_sql", "CITY_DIMENSION_SQL"),
    (f"{W}.jobs", "weather_hourly_first_build", f"{W}.expected_sql", "WEATHER_HOURLY_FIRST_BUILD_SQL"),
    (f"{W}.jobs", "weather_hourly_lookback_run", f"{W}.expected_sql", "WEATHER_HOURLY_LOOKBACK_RUN_SQL"),
    (f"{W}.jobs", "weather_hourly_backfill_run", f"{W}.expected_sql", "WEATHER_HOURLY_BACKFILL_RUN_SQL"),
    (f"{W}.jobs", "check_one_row_per_city_hour", f"{W}.expected_sql", "CHECK_ONE_ROW_PER_CITY_HOUR_SQL"),
    (f"{W}.jobs", "weather_source_not_null", f"{W}.expected_sql", "WEATHER_SOURCE_NOT_NULL_SQL"),
    (f"{W}.jobs", "bronze_repeated_city_hours", f"{W}.expected_sql", "BRONZE_REPEATED_CITY_HOURS_SQL"),
    (f"{W}.jobs", "check_weather_ranges", f"{W}.expected_sql", "CHECK_WEATHER_RANGES_SQL"),
    (f"{W}.jobs", "check_weather_code_known", f"{W}.expected_sql", "CHECK_WEATHER_CODE_KNOWN_SQL"),
    (f"{W}.jobs", "check_city_region_values", f"{W}.expected_sql", "CHECK_CITY_REGION_VALUES_SQL"),
    (f"{W}.jobs", "check_city_dimension_keys", f"{W}.expected_sql", "CHECK_CITY_DIMENSION_KEYS_SQL"),
    (f"{W}.jobs", "late_reading_audit", f"{W}.expected_sql", "LATE_READING_AUDIT_SQL"),
    ("lakestrata.streaming.jobs", "weather_hourly_stream_merge", f"{W}.expected_sql", "WEATHER_HOURLY_FIRST_BUILD_SQL"),
    (f"{L}.lake_jobs", "source_freshness", f"{L}.lake_expected_sql", "SOURCE_FRESHNESS_SQL"),
    (f"{L}.lake_jobs", "reference_lists_load", f"{L}.lake_expected_sql", "REFERENCE_LISTS_LOAD_SQL"),
    (f"{C}.jobs", "stg_rest_countries", f"{C}.expected_sql", "STG_REST_COUNTRIES_SQL"),
    (f"{C}.jobs", "stg_world_bank_countries", f"{C}.expected_sql", "STG_WORLD_BANK_COUNTRIES_SQL"),
    (f"{C}.jobs", "stg_world_bank_indicators", f"{C}.expected_sql", "STG_WORLD_BANK_INDICATORS_SQL"),
    (f"{C}.jobs", "latest_indicator_values", f"{C}.expected_sql", "LATEST_INDICATOR_VALUES_SQL"),
    (f"{C}.jobs", "country_source_not_null", f"{C}.expected_sql", "COUNTRY_SOURCE_NOT_NULL_SQL"),
    (f"{C}.jobs", "check_iso_status_values", f"{C}.expected_sql", "CHECK_ISO_STATUS_VALUES_SQL"),
    (f"{C}.jobs", "check_indicator_catalogued", f"{C}.expected_sql", "CHECK_INDICATOR_CATALOGUED_SQL"),
    (f"{C}.jobs", "crosswalk_rule_usage", f"{C}.expected_sql", "CROSSWALK_RULE_USAGE_SQL"),
    (f"{C}.jobs", "indicator_revisions", f"{C}.expected_sql", "INDICATOR_REVISIONS_SQL"),
    (f"{W}.jobs", "city_location_changes", f"{W}.expected_sql", "CITY_LOCATION_CHANGES_SQL"),
]


@pytest.mark.parametrize("job_module,job,sql_module,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, sf0001, job_module, job, sql_module, sql_name):
    fn = getattr(importlib.import_module(job_module), job)
    sql = getattr(importlib.import_module(sql_module), sql_name)
    got = support.spark_rows(fn(spark, sf0001))
    want = support.duck_rows(support.duck(sf0001), sql)
    assert got == want, support.diff(got, want)


@pytest.mark.parametrize("job_module,job,sql_module,sql_name", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match_reference_sql(spark, job_module, job, sql_module, sql_name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = support.scale_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    fn = getattr(importlib.import_module(job_module), job)
    sql = getattr(importlib.import_module(sql_module), sql_name)
    got = support.spark_rows(fn(spark, folder))
    want = support.duck_rows(support.duck(folder), sql)
    assert got == want, support.diff(got, want)


def test_job_schemas_have_the_declared_types(spark, sf0001):
    from lakestrata.plans.weather import jobs
    hourly = jobs.weather_hourly_first_build(spark, sf0001)
    assert hourly.schema.simpleString() == (
        "struct<city:string,latitude:double,longitude:double,observed_at:timestamp_ntz,observed_date:date,"
        "temperature_c:double,relative_humidity_pct:double,precipitation_mm:double,wind_speed_kmh:double,"
        "weather_code:int,weather_description:string,ingested_at:timestamp_ntz>")
    daily = jobs.weather_daily_first_build(spark, sf0001)
    assert [f.dataType.simpleString() for f in daily.schema.fields] == [
        "string", "date", "bigint", "double", "double", "double", "double", "bigint", "double", "double", "int",
        "string"]
