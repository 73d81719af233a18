"""Weather models: staged readings, the deduplicated hourly table, the daily summary, cities.

Pure ``DataFrame -> DataFrame`` functions; reading and writing live in
:mod:`lakestrata.plans.weather.pipeline`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.scalar import exact_mean, exact_sum, round_measure
from ...operators.aggregations import conditional_count, rollup_by_day
from ...operators.joins import inner_join, lookup_join
from ...operators.projections import standardize
from ...operators.setops import sort_rows
from ...operators.windows import dedup_latest, latest_per_entity
from ...utils import SPREAD, place_rows

HOURLY_COLUMNS = [
    "city", "latitude", "longitude", "observed_at", "observed_date", "temperature_c",
    "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh", "weather_code",
    "weather_description", "ingested_at",
]

DAILY_COLUMNS = [
    "city", "observed_date", "hours_observed", "temperature_min_c", "temperature_max_c",
    "temperature_avg_c", "precipitation_total_mm", "hours_with_precipitation", "humidity_avg_pct",
    "wind_speed_max_kmh", "most_severe_weather_code", "most_severe_weather_description",
]

CITY_COLUMNS = ["city", "state", "region", "latitude", "longitude"]


def _schema(cols: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType()), True) for c in cols])


_TYPES = {
    "city": T.StringType(), "observed_at": T.TimestampNTZType(), "observed_date": T.DateType(),
    "weather_code": T.IntegerType(), "weather_description": T.StringType(), "ingested_at": T.TimestampNTZType(),
    "hours_observed": T.LongType(), "hours_with_precipitation": T.LongType(),
    "most_severe_weather_code": T.IntegerType(), "most_severe_weather_description": T.StringType(),
}

#: Stored schemas of the hourly and daily tables (day partition column last).
HOURLY_SCHEMA = _schema([c for c in HOURLY_COLUMNS if c != "observed_date"] + ["observed_date"], _TYPES)
DAILY_SCHEMA = _schema([c for c in DAILY_COLUMNS if c != "observed_date"] + ["observed_date"], _TYPES)

HOURLY_KEYS = ["city", "observed_at"]
DAILY_KEYS = ["city", "observed_date"]

#: Order that picks the surviving reading of a city-hour: newest ingestion,
#: then newest load partition, then the greatest measures (NULL lowest, NaN
#: highest), so equal ingestion times resolve the same way everywhere.
HOURLY_VERSION_ORDER = [
    "ingested_at", "dt", "temperature_c", "relative_humidity_pct", "precipitation_mm",
    "wind_speed_kmh", "weather_code", "latitude", "longitude",
]

#: Order that picks a city's location row: newest snapshot, newest
#: ingestion, then the greatest attributes.
LOCATION_VERSION_ORDER = ["dt", "ingested_at", "state", "region", "latitude", "longitude"]

#: Region names accepted in the city dimension (exact, case-sensitive).
ACCEPTED_REGIONS = ["Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"]


def stage_weather_hourly(bronze: DataFrame, new_measures: dict[str, str] | None = None) -> DataFrame:
    """Raw readings with units in the measure names and the code as a 32-bit integer.

    Nothing is filtered: one output row per raw row. ``new_measures`` maps
    raw columns the feed has gained to their staged names; they are carried
    after the standard columns.
    """
    extra = [(raw, name) for raw, name in (new_measures or {}).items()]
    return standardize(bronze, [
        "city", "latitude", "longitude", "observed_at",
        ("temperature_2m", "temperature_c"),
        ("relative_humidity_2m", "relative_humidity_pct"),
        ("precipitation", "precipitation_mm"),
        ("wind_speed_10m", "wind_speed_kmh"),
        ("weather_code", "weather_code", "int"),
        "ingested_at", "dt",
        *extra,
    ])


def stage_weather_locations(bronze: DataFrame) -> DataFrame:
    """The last known location row of every city, over all snapshots.

    A city that left the feed keeps its last row. The winner is a whole row:
    its NULLs are not filled from older snapshots. Text is kept as loaded.
    """
    latest = latest_per_entity(bronze.select("city", *LOCATION_VERSION_ORDER), "city", LOCATION_VERSION_ORDER)
    return latest.select(*CITY_COLUMNS)


def city_dimension(staged_locations: DataFrame) -> DataFrame:
    """City, state, region and coordinates of each monitored city."""
    return staged_locations.select(*CITY_COLUMNS)


def deduplicate_hourly(staged: DataFrame, extra_columns: Sequence[str] = (),
                       order: Sequence[str] = HOURLY_VERSION_ORDER) -> DataFrame:
    """Latest ingested reading per city-hour; rows without an hour are dropped.

    NULL city is one group. Ties on ``ingested_at`` go by
    :data:`HOURLY_VERSION_ORDER`. ``extra_columns`` are carried from the
    winning reading (new measures). A shorter ``order`` leaves its last columns
    out of the result. The rows come out placed by day, ready to be written by
    ``observed_date``.
    """
    carried = [c for c in extra_columns if c not in HOURLY_KEYS and c not in order]
    rows = staged.where(F.col("observed_at").isNotNull()).select(*HOURLY_KEYS, *order, *carried)
    placed = place_rows(rows.withColumn("observed_date", F.to_date("observed_at")), ["observed_date"], HOURLY_KEYS)
    return dedup_latest(placed, ["observed_date", *HOURLY_KEYS, SPREAD], order[0], order[1:]).drop(SPREAD)


def decode_hourly(deduplicated: DataFrame, codes: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add the code's description (NULL when unlisted)."""
    decoded = lookup_join(deduplicated, codes.select("weather_code", F.col("description").alias("weather_description")),
                          "weather_code")
    return decoded.select(*HOURLY_COLUMNS, *extra_columns)


def hourly_from_staged(staged: DataFrame, codes: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate and decode staged readings into hourly-table rows.

    ``extra_columns`` are carried from the winning reading (new measures).
    """
    return decode_hourly(deduplicate_hourly(staged, extra_columns), codes, extra_columns)


def hourly_versions(staged: DataFrame, codes: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Staged readings as hourly-table rows, all versions of each city-hour, with ``dt`` to order them by."""
    rows = staged.where(F.col("observed_at").isNotNull()).withColumn("observed_date", F.to_date("observed_at"))
    return decode_hourly(rows, codes, ["dt", *extra_columns])


def daily_from_staged(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily summary of staged readings.

    It needs no coordinates. They come last in the order of versions, so the
    same measures win without them.
    """
    return daily_rollup(deduplicate_hourly(staged, order=HOURLY_VERSION_ORDER[:-2]), codes)


def daily_rollup(hourly: DataFrame, codes: DataFrame) -> DataFrame:
    """Summary per city and day of the deduplicated hourly rows.

    Counts every row, all-NULL ones included; measures are rounded to one
    decimal, half away from zero, after aggregating (sums and means in exact
    decimal arithmetic); the most severe code is simply the highest.
    Aggregation happens before the code lookup, which then touches one row
    per city-day.
    """
    daily = rollup_by_day(hourly, DAILY_KEYS, {
        "hours_observed": F.count(F.lit(1)),
        "temperature_min_c": round_measure(F.min("temperature_c")),
        "temperature_max_c": round_measure(F.max("temperature_c")),
        "temperature_avg_c": exact_mean("temperature_c"),
        "precipitation_total_mm": exact_sum("precipitation_mm"),
        "hours_with_precipitation": conditional_count(F.col("precipitation_mm") > F.lit(0.0)),
        "humidity_avg_pct": exact_mean("relative_humidity_pct"),
        "wind_speed_max_kmh": round_measure(F.max("wind_speed_kmh")),
        "most_severe_weather_code": F.max("weather_code"),
    })
    decoded = lookup_join(daily, codes.select(F.col("weather_code").alias("most_severe_weather_code"),
                                              F.col("description").alias("most_severe_weather_description")),
                          "most_severe_weather_code")
    return decoded.select(*DAILY_COLUMNS)


def weather_report(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily weather with each city's region: newest days first, then region and city."""
    joined = inner_join(daily, cities.select("city", "region").where(F.col("city").isNotNull()), "city")
    rows = joined.select("observed_date", "region", "city", "temperature_max_c", "precipitation_total_mm",
                         "most_severe_weather_description")
    return sort_rows(rows, [("observed_date", "desc"), ("region", "asc"), ("city", "asc")])
