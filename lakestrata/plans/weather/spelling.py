"""Readings whose city is a monitored one, merely spelled differently.

Two spellings match when they are equal after composing accents, lower-casing
and removing white space at both ends; the accents and inner spaces count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...sources import schemas
from ...sources.sinks import replace_table, store_once
from .models import HOURLY_COLUMNS, hourly_from_staged, stage_weather_hourly
from .quarantine import with_reasons


def _plain(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower().str.normalize("NFC").str.strip()


def spelling_matches(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, monitored_city`` for each city of ``readings`` that ``cities`` lacks, NULL where none matches.

    Spark has no function that composes accents, so each distinct name goes
    through pandas once; the readings themselves don't.
    """
    plain = F.pandas_udf(_plain, T.StringType())
    known = cities.where(F.col("city").isNotNull()).select("city").distinct()
    unknown = readings.where(F.col("city").isNotNull()).select("city").distinct().join(known, "city", "left_anti")
    monitored = known.select(F.col("city").alias("monitored_city"), plain("city").alias("plain"))
    return unknown.withColumn("plain", plain("city")).join(monitored, "plain", "left").select("city", "monitored_city")


def city_spelling_matches(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per unknown city and its match: the hours found, and those that the monitored city has no reading for.

    ``readings`` may repeat city-hours; each counts once. All spellings of a
    city meet at their common name and hour, so the hours are read and
    shuffled once, two columns wide.
    """
    hours = readings.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull()).select("city", "observed_at").distinct()
    matches = spelling_matches(hours, cities).withColumn("unknown", F.lit(True))
    met = (hours.join(matches, "city", "left")
           .groupBy(F.coalesce("monitored_city", "city").alias("place"), "observed_at")
           .agg(F.max(F.col("unknown").isNull()).alias("held"),
                F.collect_list(F.when(F.col("unknown"), F.struct("city", "monitored_city"))).alias("asking")))
    return (met.select(F.explode("asking").alias("asks"), "held")
            .groupBy("asks.city", "asks.monitored_city")
            .agg(F.count("*").alias("hours_found"),
                 F.count_if(F.col("asks.monitored_city").isNotNull() & ~F.col("held")).alias("hours_recoverable")))


def sure_matches(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, __monitored`` for each unknown city of ``readings`` that exactly one monitored city matches."""
    return (spelling_matches(readings, cities).groupBy("city")
            .agg(F.count("monitored_city").alias("n"), F.min("monitored_city").alias("__monitored"))
            .where("n = 1").drop("n"))


def recover_misspelled(checked: DataFrame, sure: DataFrame) -> DataFrame:
    """``checked`` readings with their ``reasons``, where a misspelled city was the only one taken back.

    Such a row takes the monitored city's name from :func:`sure_matches` and
    loses its reason; ``clean`` is false for it and true for all other rows.
    """
    recovered = F.col("__monitored").isNotNull() & (F.col("reasons") == F.array(F.lit("unknown_city")))
    changed = {"city": F.when(recovered, F.col("__monitored")).otherwise(F.col("city")),
               "reasons": F.when(~recovered, F.col("reasons")).otherwise(F.array().cast("array<string>"))}
    return (checked.join(sure, "city", "left")
            .select(*[changed.get(c, F.col(c)).alias(c) for c in checked.columns], (~recovered).alias("clean")))


def rebuild_recovered(readings: DataFrame, codes: DataFrame, cities: DataFrame, folder: str) -> DataFrame:
    """Replace the hourly table by one of clean and recovered readings; the rest is stored with its reasons.

    Both tables lie under ``folder``: ``weather_quarantine`` and
    ``int_weather_hourly``. Returns the latter, where ``recovered`` says that a
    row's winning reading was a recovered one.
    """
    # Both writes look the matches up. They are few; stored, they can be broadcast instead of shuffling all readings by city.
    sure = store_once(sure_matches(readings, cities))
    rows = recover_misspelled(with_reasons(readings, codes, cities), sure)
    fails, order = F.size("reasons") > 0, ["city", "observed_at"]
    replace_table(rows.where(fails).select(*schemas.WEATHER_HOURLY.names, "reasons"), f"{folder}/weather_quarantine",
                  partition_by=["dt"], cluster_by=order)
    staged = stage_weather_hourly(rows.where(~fails), {"clean": "clean"})
    hourly = hourly_from_staged(staged, codes, ["clean"]).select(*HOURLY_COLUMNS, (~F.col("clean")).alias("recovered"))
    return replace_table(hourly, f"{folder}/int_weather_hourly", partition_by=["observed_date"], cluster_by=order, placed=True)
