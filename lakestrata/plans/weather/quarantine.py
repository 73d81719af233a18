"""Readings that fail the row checks go to a quarantine, with every reason, instead of into the clean table.

Both tables come from one write: the rows are partitioned by where they go and
by load day, in one version folder, so readers see both change at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...operators.quality import range_violation
from ...sources import schemas
from ...sources.sinks import read_table, replace_table

#: Accepted ranges of the raw measures, both ends included.
RAW_BOUNDS = {"relative_humidity_2m": (0, 100), "temperature_2m": (-60, 60), "precipitation": (0, None), "wind_speed_10m": (0, None)}

_PLACE = "quarantined"
_STORED = T.StructType([*schemas.WEATHER_HOURLY.fields, T.StructField("reasons", T.ArrayType(T.StringType())),
                        T.StructField(_PLACE, T.BooleanType())])


def with_reasons(readings: DataFrame, codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw readings with ``reasons``, the list of row checks that each one fails (empty for a clean one).

    ``codes`` and ``cities`` hold the known weather codes and cities, compared
    byte for byte. Repeated readings stay; NULL measures and codes pass.
    """
    known_codes = codes.select(F.col("weather_code").cast("long").alias("weather_code"), F.lit(True).alias("__code")).distinct()
    known_cities = cities.where(F.col("city").isNotNull()).select("city", F.lit(True).alias("__city")).distinct()
    out_of_range = F.lit(False)
    for column, (low, high) in RAW_BOUNDS.items():
        out_of_range = out_of_range | F.coalesce(range_violation(column, low, high), F.lit(False))
    failed = {
        "city_missing": F.col("city").isNull(),
        "observed_at_missing": F.col("observed_at").isNull(),
        "out_of_range": out_of_range,
        "unknown_weather_code": F.col("weather_code").isNotNull() & F.col("__code").isNull(),
        "unknown_city": F.col("city").isNotNull() & F.col("__city").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return (readings.join(known_codes, "weather_code", "left").join(known_cities, "city", "left")
            .select(*readings.columns, reasons.alias("reasons")))


def split_readings(readings: DataFrame, codes: DataFrame, cities: DataFrame, path: str) -> None:
    """Write clean and quarantined readings under ``path``, each partitioned by ``dt``, in place of earlier ones."""
    rows = with_reasons(readings, codes, cities).withColumn(_PLACE, F.size("reasons") > 0)
    replace_table(rows, path, partition_by=[_PLACE, "dt"], cluster_by=["city", "observed_at"])


def clean_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings without any reason, with the raw columns."""
    return read_table(spark, path, schema=_STORED).where(~F.col(_PLACE)).select(*schemas.WEATHER_HOURLY.names)


def quarantined_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings with their reasons."""
    return read_table(spark, path, schema=_STORED).where(_PLACE).select(*schemas.WEATHER_HOURLY.names, "reasons")
