"""Cities that are merely misspelled: what they match, and what taking them back gives. All readings are made up."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from lakestrata.plans.weather import spelling
from lakestrata.plans.weather.spelling import city_spelling_matches, rebuild_recovered
from lakestrata.sources import schemas
from lakestrata.sources.sinks import read_table, store_once

AT = dt.datetime(2026, 5, 1)


def reading(city, hour=0, temperature=20.0, ingested=0, code=0):
    return (city, 1.0, 2.0, None if hour is None else AT + dt.timedelta(hours=hour), temperature, 50.0, 0.0, 3.0, code,
            AT + dt.timedelta(days=1, seconds=ingested), "2026-05-02")


def tables(spark, rows, cities):
    return (spark.createDataFrame(rows, schemas.WEATHER_HOURLY),
            spark.createDataFrame([(0, "Clear sky")], schemas.WEATHER_CODES),
            spark.createDataFrame([(c,) for c in cities], "city string"))


def test_matches_and_lost_hours(spark):
    decomposed = unicodedata.normalize("NFD", "Água Boa")
    readings, _, cities = tables(spark, [
        reading("Água Boa", 0), reading(decomposed, 0), reading(decomposed, 1), reading(decomposed, 1, ingested=5),
        reading(" ÁGUA BOA\t", 1), reading("Agua Boa", 0), reading("Água  Boa", 0), reading("twin", 3), reading(None, 0),
        reading("ÁGUA BOA", None)], ["Água Boa", "Twin", "TWIN", None])
    assert {tuple(r) for r in city_spelling_matches(readings, cities).collect()} == {
        (decomposed, "Água Boa", 2, 1), (" ÁGUA BOA\t", "Água Boa", 1, 1), ("Agua Boa", None, 1, 0),
        ("Água  Boa", None, 1, 0), ("twin", "Twin", 1, 1), ("twin", "TWIN", 1, 1)}
    assert city_spelling_matches(readings.limit(0), cities).count() == 0


def test_recovered_readings_compete_with_clean_ones(spark, tmp_path):
    readings, codes, cities = tables(spark, [
        reading("Lima", 0, 10.0), reading("LIMA", 0, 11.0, ingested=9),  # the misspelled one came later and wins
        reading("Lima", 1, 12.0), reading("lima", 1, 12.0),  # equal but for the spelling: the clean one counts
        reading("LIMA", 2, 99.0), reading("LIMA", 3, code=77),  # further faults keep a reading out
        reading("twin", 0), reading("Nowhere", 0), reading(None, 0), reading("Lima", None)], ["Lima", "Twin", "TWIN"])
    for _ in range(2):  # a rerun replaces both tables
        got = rebuild_recovered(readings.union(readings), codes, cities, str(tmp_path))
        assert {(r.city, r.observed_at.hour, r.temperature_c, r.recovered) for r in got.collect()} == {
            ("Lima", 0, 11.0, True), ("Lima", 1, 12.0, False)}
        assert got.count() == 2
    left = read_table(spark, f"{tmp_path}/weather_quarantine").collect()
    assert {(r.city, *r.reasons) for r in left} == {
        ("LIMA", "out_of_range", "unknown_city"), ("LIMA", "unknown_weather_code", "unknown_city"), ("twin", "unknown_city"),
        ("Nowhere", "unknown_city"), (None, "city_missing"), ("Lima", "observed_at_missing")}
    assert len(left) == 12


def test_few_matches_are_looked_up_without_shuffling_all_readings(spark, tmp_path, monkeypatch):
    some, codes, cities = tables(spark, [reading("Lima"), reading("LIMA")], ["Lima"])
    some.crossJoin(spark.range(20_000)).withColumn("latitude", F.rand(1)).drop("id").write.parquet(f"{tmp_path}/readings")
    readings = spark.read.schema(schemas.WEATHER_HOURLY).parquet(f"{tmp_path}/readings")
    plans, write = [], spelling.replace_table
    monkeypatch.setattr(spelling, "replace_table", lambda df, *a, **b: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *a, **b))[1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # below the size of the readings
    try:
        rebuild_recovered(readings, store_once(codes), store_once(cities), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2 and not any("SortMergeJoin" in p for p in plans)
