"""Further tables from hourly readings: their versions over time, daily weather per state, rain within 24 hours.

All windows run per city-hour, per city or per city's location rows. After
deduplication a city has one row an hour, so even a city that holds a large
share of the raw readings makes no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...functions.scalar import exact_sum, safe_ratio
from ...operators.windows import dedup_latest, latest_by
from ...utils import SPREAD, place_rows
from .models import HOURLY_KEYS, HOURLY_VERSION_ORDER

#: Columns whose change makes a new version of a reading.
VALUES = ["latitude", "longitude", "temperature_c", "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh", "weather_code"]

_DAY = 86_400_000_000  # microseconds


def reading_versions(staged: DataFrame) -> DataFrame:
    """Every version of each city-hour reading, with the time span in which it was the current one.

    Readings that repeat the values before them start no version. Of rows with
    equal ingestion time the one that the hourly table would take counts. One
    shuffle serves all steps and a write by ``observed_date``, the last column.
    """
    readings = (staged.where(F.col("observed_at").isNotNull()).select(*HOURLY_KEYS, *HOURLY_VERSION_ORDER)
                .withColumn("observed_date", F.to_date("observed_at")))
    hour = ["observed_date", *HOURLY_KEYS, SPREAD]
    rows = dedup_latest(place_rows(readings, ["observed_date"], HOURLY_KEYS), [*hour, "ingested_at"], "dt", HOURLY_VERSION_ORDER[2:])
    by_time, values = Window.partitionBy(*hour).orderBy("ingested_at"), F.struct(*VALUES)
    changed = rows.withColumn("__same", values.eqNullSafe(F.lag(values).over(by_time))).where("not __same")
    return changed.select("city", "observed_at", F.row_number().over(by_time).alias("version"),
                          F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(by_time).alias("valid_to"), *VALUES, "observed_date")


def state_periods(locations: DataFrame) -> DataFrame:
    """``city, state, since, until``: the lower-case state of each city over time.

    ``since`` and ``until`` (not included) are load days as text; the first
    period is open at its start, the last one at its end. Rows without a city
    or a state don't count.
    """
    rows = locations.where(F.col("city").isNotNull() & F.col("state").isNotNull())
    daily = latest_by(rows.select("city", "dt", "ingested_at", F.lower("state").alias("state")), ["city", "dt"], ["ingested_at", "state"])
    by_day = Window.partitionBy("city").orderBy("dt")
    moves = daily.withColumn("__before", F.lag("state").over(by_day)).where("__before is null or __before <> state")
    return moves.select("city", "state", F.when(F.col("__before").isNotNull(), F.col("dt")).alias("since"),
                        F.lead("dt").over(by_day).alias("until"))


def state_weather_daily(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily weather per state, each city counted in the state that it belonged to on that day.

    Cities without a known state make up the NULL state. Hours are summed up
    per city and day before they meet the locations.
    """
    days = hourly.groupBy("city", "observed_date").agg(
        F.count("*").alias("hours"), F.min("temperature_c").alias("coldest"), F.max("temperature_c").alias("warmest"),
        F.sum("temperature_c").alias("degrees"), F.count("temperature_c").alias("measured"),
        F.sum("precipitation_mm").alias("rain"), F.max("wind_speed_kmh").alias("wind"))
    periods, day = state_periods(locations).withColumnRenamed("city", "__city"), F.col("observed_date").cast("string")
    placed = days.join(periods, (F.col("city") == F.col("__city")) & (F.col("since").isNull() | (F.col("since") <= day))
                       & (F.col("until").isNull() | (day < F.col("until"))), "left")
    return placed.groupBy("state", "observed_date").agg(
        F.count("*").alias("cities"), F.sum("hours").alias("hours_observed"),
        F.min("coldest").alias("temperature_min_c"), F.max("warmest").alias("temperature_max_c"),
        safe_ratio(F.sum("degrees"), F.sum("measured")).alias("temperature_avg_c"),
        safe_ratio(F.sum("rain"), F.count("rain")).alias("precipitation_avg_mm"),
        F.max("wind").alias("wind_speed_max_kmh"))


def rain_24h_peaks(hourly: DataFrame) -> DataFrame:
    """Per city and day, the heaviest rain within 24 consecutive hours that end on that day, and when they first end.

    Hours without a reading add nothing. Totals are exact to one decimal; NaN
    counts above every number.
    """
    moment = F.unix_micros(F.col("observed_at").cast("timestamp"))
    day_before = Window.partitionBy("city").orderBy("moment").rangeBetween(1 - _DAY, 0)
    totals = (hourly.select("city", "observed_date", "observed_at", "precipitation_mm", moment.alias("moment"))
              .withColumn("total", exact_sum("precipitation_mm", window=day_before)))
    peak = F.max(F.struct("total", (-F.col("moment")).alias("earliest"), "observed_at")).alias("peak")
    return totals.groupBy("city", "observed_date").agg(peak).select(
        "city", "observed_date", F.col("peak.total").alias("rain_24h_max_mm"),
        F.when(F.col("peak.total").isNotNull(), F.col("peak.observed_at")).alias("peak_ended_at"))
