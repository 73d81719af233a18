"""Reading versions, weather per state, rain within 24 hours, and indicators by group, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from lakestrata.plans.countries.analyses import coverage_by_region, filled_series, income_level_indicators
from lakestrata.plans.weather.analyses import rain_24h_peaks, reading_versions, state_weather_daily
from lakestrata.plans.weather.models import HOURLY_SCHEMA, deduplicate_hourly, stage_weather_hourly
from lakestrata.sources import schemas

AT = dt.datetime(2026, 5, 1)
NAN = float("nan")


def hourly(spark, rows):
    """Hourly rows from ``(city, hours after the start, measures by name)``."""
    def row(city, hour, **values):
        at = AT + dt.timedelta(hours=hour)
        known = {"city": city, "observed_at": at, "observed_date": at.date(), **values}
        return tuple(known.get(c) for c in HOURLY_SCHEMA.names)
    return spark.createDataFrame([row(c, h, **v) for c, h, v in rows], HOURLY_SCHEMA)


def test_versions_give_the_current_reading_of_any_moment(spark):
    rng, rows = random.Random(3), []
    for _ in range(300):
        loaded = AT + dt.timedelta(hours=rng.randrange(9))
        rows.append((rng.choice(["a", "b", None]), 1.0, 2.0, rng.choice([AT, AT + dt.timedelta(hours=1), None]),
                     rng.choice([1.0, NAN, None]), 5.0, rng.choice([0.0, 1.0]), 3.0, 0, loaded, str(loaded.date())))
    raw = spark.createDataFrame(rows, schemas.WEATHER_HOURLY)
    versions = reading_versions(stage_weather_hourly(raw.union(raw))).collect()

    def values(r):
        return r.city, r.observed_at, str(r.temperature_c), r.precipitation_mm

    for hour in range(9):
        moment = AT + dt.timedelta(hours=hour)
        current = [values(v) for v in versions if v.valid_from <= moment and (v.valid_to is None or v.valid_to > moment)]
        wanted = deduplicate_hourly(stage_weather_hourly(raw.where(raw.ingested_at <= moment))).collect()
        assert sorted(map(str, current)) == sorted(str(values(r)) for r in wanted)
    by_key = {}
    for v in sorted(versions, key=lambda v: v.version):
        before = by_key.get((v.city, v.observed_at))
        assert v.version == (before.version + 1 if before else 1)
        assert before is None or (before.valid_to == v.valid_from and values(before) != values(v))
        by_key[v.city, v.observed_at] = v


def test_a_city_counts_in_the_state_of_its_day(spark):
    rows = hourly(spark, [("a", h, {"temperature_c": float(h), "precipitation_mm": 1.0}) for h in (0, 24, 48)]
                  + [("b", 24, {"wind_speed_kmh": 7.0}), (None, 0, {}), ("c", 0, {"temperature_c": NAN})])
    places = spark.createDataFrame([
        ("a", state, "R", 1.0, 2.0, AT + dt.timedelta(hours=hour), day) for state, hour, day in [
            ("Old", 0, "2026-05-02"), ("old", 1, "2026-05-02"), ("NEW", 2, "2026-05-03"), ("lost", 1, "2026-05-03"), (None, 9, "2026-05-03")]]
        + [("b", "New", "R", 1.0, 2.0, AT, "2026-05-09"), ("b", "x", "R", 1.0, 2.0, AT, "2026-05-10")], schemas.WEATHER_LOCATIONS)
    got = {(r.state, r.observed_date.day): tuple(r)[2:] for r in state_weather_daily(rows, places).collect()}
    assert math.isnan(got[None, 1][2]) and got.pop((None, 1))[:2] == (2, 2)
    assert got == {("old", 1): (1, 1, 0.0, 0.0, 0.0, 1.0, None), ("old", 2): (1, 1, 24.0, 24.0, 24.0, 1.0, None),
                   ("new", 2): (1, 1, None, None, None, None, 7.0), ("new", 3): (1, 1, 48.0, 48.0, 48.0, 1.0, None)}


def test_rain_peaks_match_every_window_summed_by_hand(spark):
    rng = random.Random(5)
    rain = {(c, h): rng.choice([None, 0.0, 0.1, 2.3, -0.2]) for c in ("a", None) for h in range(96) if rng.random() < 0.7}
    rain |= {("n", 0): NAN, ("n", 23): 1.0, ("n", 24): 1.0, ("e", 0): None}
    got = {(r.city, r.observed_date): (r.rain_24h_max_mm, r.peak_ended_at) for r in rain_24h_peaks(
        hourly(spark, [(c, h, {"precipitation_mm": v}) for (c, h), v in rain.items()])).collect()}
    wanted = {}
    for city, hour in sorted(rain, key=lambda k: (str(k[0]), k[1])):
        seen = [rain[city, h] for h in range(hour - 23, hour + 1) if rain.get((city, h)) is not None]
        total, at = round(sum(seen), 1) if seen else None, AT + dt.timedelta(hours=hour)
        best = wanted.get((city, at.date()), (None, None))
        if total is not None and (best[0] is None or total > best[0] or math.isnan(total) and not math.isnan(best[0])):
            best = (total, at)
        wanted[city, at.date()] = best
    assert {k: str(v) for k, v in got.items()} == {k: str((None if v[0] is None else v[0] + 0.0, v[1])) for k, v in wanted.items()}


def test_income_levels_weigh_countries_with_both_values(spark):
    fact = spark.createDataFrame([
        ("High", 2000, 100.0, 10.0, 10.0, 80.0), ("High", 2000, 900.0, None, None, 50.0), ("High", 2000, None, 30.0, None, 60.0),
        (None, 2000, 5.0, 0.0, None, None), ("High", None, None, None, None, None)],
        "income_level string, year int, gdp_usd double, population double, gdp_per_capita_usd double, life_expectancy_years double")
    assert {tuple(r) for r in income_level_indicators(fact).collect()} == {
        ("High", 2000, 3, 2, 2, 1000.0, 40.0, 10.0, 65.0), (None, 2000, 1, 1, 1, 5.0, 0.0, None, None),
        ("High", None, 1, 0, 0, None, None, None, None)}


def test_regions_add_up_to_the_whole(spark):
    fact = spark.createDataFrame([("N", 2000, 1.0), ("N", 2000, None), (None, 2000, 2.0), ("N", None, None)],
                                 "world_bank_region string, year int, population double")
    coverage = spark.createDataFrame([("POP", "population", 2000, "ok"), ("POP", "population", None, "low")],
                                     "indicator_id string, column_name string, year int, status string")
    assert {tuple(r) for r in coverage_by_region(fact, coverage, [("POP", "population")]).collect()} == {
        ("POP", "population", "N", 2000, 2, 1, 1, 50.0, "ok"), ("POP", "population", None, 2000, 1, 1, 0, 100.0, "ok"),
        ("POP", "population", "N", None, 1, 0, 1, 0.0, "low")}


def test_gaps_are_filled_between_published_years_only(spark):
    rows = spark.createDataFrame([("A", "P", 2000, 1.0), ("A", "P", 2000, 0.5), ("A", "P", 2003, 2.0), ("A", "P", 1999, None),
                                  ("A", "P", 2004, 5.0), ("A", "P", None, 9.0), ("B", "P", 2001, 7.0), ("A", "unlisted", 2000, 1.0)],
                                 "country_iso3 string, indicator_id string, year int, value double")
    catalog = spark.createDataFrame([("P", "population")], "indicator_id string, column_name string")
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in filled_series(rows, catalog).collect()) == [
        ("A", 2000, 1.0, False), ("A", 2001, 1.333333, True), ("A", 2002, 1.666667, True), ("A", 2003, 2.0, False),
        ("A", 2004, 5.0, False), ("B", 2001, 7.0, False)]
