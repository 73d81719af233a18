"""Weather quality checks and audits. Each check returns its violation rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.scalar import date_spine
from ...operators.joins import missing_keys
from ...operators.quality import check_accepted_values, check_ranges, check_relationships, not_null_counts
from ...operators.setops import union_all
from .models import ACCEPTED_REGIONS

DAY_MISSING = "dia sem dados na gold"
CITY_INCOMPLETE = "cidade sem as 24 horas"
EXPECTED_HOURS = 24

DAYS_COMPLETE_SCHEMA = T.StructType([
    T.StructField("observed_date", T.DateType()),
    T.StructField("problem", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("hours_observed", T.LongType()),
])

#: Physical bounds of the hourly measures, both ends included; NaN fails.
WEATHER_BOUNDS = {
    "relative_humidity_pct": (0.0, 100.0),
    "temperature_c": (-60.0, 60.0),
    "precipitation_mm": (0.0, None),
    "wind_speed_kmh": (0.0, None),
}


def weather_source_not_null(bronze_hourly: DataFrame, bronze_locations: DataFrame) -> DataFrame:
    """Raw rows missing a city, an observed hour or a load date; one row per failing check."""
    hourly = not_null_counts(bronze_hourly, {"city": None, "observed_at": None, "dt": None},
                             {"source_table": "weather_hourly"})
    locations = not_null_counts(bronze_locations, {"city": None, "dt": None},
                                {"source_table": "weather_locations"})
    return hourly.unionByName(locations)


def bronze_repeated_city_hours(bronze_hourly: DataFrame) -> DataFrame:
    """Raw city-hours delivered more than once: rows, distinct ingestions, newest ingestion.

    Distinct ingestions are counted by first reducing to one row per
    city-hour and ingestion time (a partial aggregate), so a city-hour with
    many repeats never holds them all in one task.
    """
    per_ingestion = bronze_hourly.groupBy("city", "observed_at", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_ingestion.groupBy("city", "observed_at").agg(
        F.sum("n").alias("rows_found"),
        F.count("ingested_at").alias("ingestions"),
        F.max("ingested_at").alias("last_ingested_at"))
        .where(F.col("rows_found") > 1)
        .select("city", "observed_at", F.col("rows_found").cast("bigint"), F.col("ingestions").cast("bigint"),
                "last_ingested_at"))


def one_row_per_city_hour(hourly: DataFrame) -> DataFrame:
    """City-hours stored more than once (NULL city is a group value).

    Readings on the full hour are counted in 24 places per city and day, which
    makes far fewer groups than one per reading; others are grouped by their time.
    """
    time, kind = F.col("observed_at"), hourly.schema["observed_at"].dataType
    full = (F.minute(time) == 0) & (F.date_part(F.lit("SECOND"), time) == 0)
    hours = [F.count_if(full & (F.hour(time) == h)) for h in range(EXPECTED_HOURS)]
    days = (hourly.groupBy("city", F.to_date(time).alias("day"), F.when(~full, time).alias("between"))
            .agg(F.count(F.lit(1)).alias("n"), F.array(*hours).alias("hours")))
    at = [F.struct((F.col("day").cast(kind) + F.make_dt_interval(hours=F.lit(h))).alias("observed_at"),
                   F.col("hours")[h].alias("rows_found")) for h in range(EXPECTED_HOURS)]
    by_time = F.array(F.struct(F.col("between").alias("observed_at"), F.col("n").alias("rows_found")))
    repeated = days.where((F.col("n") > 1) & (F.col("between").isNotNull() | F.col("day").isNull() | (F.array_max("hours") > 1)))
    found = F.when(F.col("between").isNotNull() | F.col("day").isNull(), by_time).otherwise(F.array(*at))
    return repeated.select("city", F.inline(found)).where(F.col("rows_found") > 1)


def weather_ranges(hourly: DataFrame) -> DataFrame:
    """Whole hourly rows with a physically impossible measure; NULL passes, NaN fails."""
    return check_ranges(hourly, WEATHER_BOUNDS, nan_fails=True)


def weather_code_known(hourly: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes in the hourly table that the code list lacks, with row counts; NULL passes."""
    known = codes.select("weather_code").where(F.col("weather_code").isNotNull()).distinct()
    return (hourly.where(F.col("weather_code").isNotNull())
            .groupBy("weather_code").agg(F.count(F.lit(1)).alias("rows_found"))
            .join(F.broadcast(known), "weather_code", "left_anti"))


def unknown_cities(rows: DataFrame, known: DataFrame, check_name: str) -> DataFrame:
    """Non-NULL cities of ``rows`` that ``known`` lacks, with row counts.

    Rows are counted per city first, so the relationship check (an anti
    join) sees one row per city however many readings a city has.
    """
    counts = rows.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows_found"))
    return (check_relationships(counts, "city", known, "city")
            .select(F.lit(check_name).alias("check_name"), "city", "rows_found"))


def city_relationships(hourly: DataFrame, staged_locations: DataFrame, daily: DataFrame,
                       cities: DataFrame) -> DataFrame:
    """Cities of the hourly and daily tables unknown to the location list or the dimension.

    Rows are first counted per city, so the anti join sees one row per city.
    """
    return (unknown_cities(hourly, staged_locations, "hourly_city")
            .unionByName(unknown_cities(daily, cities, "daily_city")))


def city_region_values(cities: DataFrame) -> DataFrame:
    """Regions of the dimension outside the accepted names; NULL passes."""
    return check_accepted_values(cities, "region", ACCEPTED_REGIONS)


def city_dimension_keys(staged_locations: DataFrame) -> DataFrame:
    """Missing or repeated cities and missing state or region in the staged city list."""
    s = staged_locations
    one = F.count(F.lit(1)).alias("rows_found")
    null_city = (s.where(F.col("city").isNull()).agg(one)
                 .select(F.lit("city_not_null").alias("check_name"), F.lit(None).cast("string").alias("city"), "rows_found")
                 .where(F.col("rows_found") > 0))
    dup = (s.where(F.col("city").isNotNull()).groupBy("city").agg(one).where(F.col("rows_found") > 1)
           .select(F.lit("city_unique").alias("check_name"), "city", "rows_found"))
    state = (s.where(F.col("state").isNull()).groupBy("city").agg(one)
             .select(F.lit("state_not_null").alias("check_name"), "city", "rows_found"))
    region = (s.where(F.col("region").isNull()).groupBy("city").agg(one)
              .select(F.lit("region_not_null").alias("check_name"), "city", "rows_found"))
    return union_all(null_city, dup, state, region)


def _date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(date_spine(F.lit(start), F.lit(end))).alias("observed_date"))


def days_complete(spark: SparkSession, daily: DataFrame, start: str | dt.date,
                  end: str | dt.date | None = None, expected_hours: int = EXPECTED_HOURS) -> DataFrame:
    """Days of the window missing from the daily table, and city-days without all hours.

    A city absent on a day that other cities report is not noticed here; see
    :func:`city_day_completeness` for the per-city view.
    """
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = end if end is not None else start
    e = dt.date.fromisoformat(e) if isinstance(e, str) else e
    in_window = daily.where(F.col("observed_date").between(F.lit(s), F.lit(e)))
    present_days = in_window.select("observed_date").distinct()
    # The window is at most (end - start + 1) dates: a proven bound.
    missing = (missing_keys(F.broadcast(_date_range(spark, s, e)), present_days, "observed_date")
               .select("observed_date", F.lit(DAY_MISSING).alias("problem"),
                       F.lit(None).cast("string").alias("city"), F.lit(None).cast("bigint").alias("hours_observed")))
    incomplete = (in_window.where(F.col("hours_observed") != F.lit(expected_hours))
                  .select("observed_date", F.lit(CITY_INCOMPLETE).alias("problem"), "city",
                          F.col("hours_observed").cast("bigint")))
    return missing.unionByName(incomplete)


def days_complete_latest(spark: SparkSession, daily: DataFrame, expected_hours: int = EXPECTED_HOURS) -> DataFrame:
    """Without a window: cities lacking all hours on the newest day; an empty table is one violation."""
    latest = daily.agg(F.max("observed_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([(None, DAY_MISSING, None, None)], DAYS_COMPLETE_SCHEMA)
    return (daily.where((F.col("observed_date") == F.lit(latest)) & (F.col("hours_observed") != F.lit(expected_hours)))
            .select("observed_date", F.lit(CITY_INCOMPLETE).alias("problem"), "city",
                    F.col("hours_observed").cast("bigint")))


def city_day_completeness(daily: DataFrame, cities: DataFrame, expected_hours: int = EXPECTED_HOURS) -> DataFrame:
    """Per monitored city, every day between its first and last summarised day lacking all hours.

    A day without a daily row counts 0 hours. Each summarised day also
    generates the absent days up to the city's next one, so the daily rows are
    read once.
    """
    members = cities.select("city").where(F.col("city").isNotNull()).distinct()
    mine = daily.where(F.col("city").isNotNull() & F.col("observed_date").isNotNull()).join(members, "city", "left_semi")
    hours = mine.groupBy("city", "observed_date").agg(F.sum("hours_observed").alias("hours_observed"))
    following = F.lead("observed_date").over(Window.partitionBy("city").orderBy("observed_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("observed_date"))
    days = hours.withColumn("until", until).withColumn("day", F.explode(date_spine(F.col("observed_date"), F.col("until"))))
    observed = F.when(F.col("day") == F.col("observed_date"), F.col("hours_observed"))
    filled = days.select("city", F.col("day").alias("observed_date"),
                         F.coalesce(observed, F.lit(0)).cast("bigint").alias("hours_observed"))
    return (filled.where(F.col("hours_observed") != F.lit(expected_hours))
            .withColumn("missing_hours", (F.lit(expected_hours) - F.col("hours_observed")).cast("bigint")))


def city_hours_missing(readings: DataFrame) -> DataFrame:
    """Per city and day, from its first to its last day with a reading, the hours without one.

    ``readings`` has ``city`` and ``observed_at``; re-ingested readings change
    nothing. Each day's hours are the bits of one number, so a hot city is
    combined before the shuffle. NULL is one city; complete days are left out.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.hour("observed_at"))
    days = (readings.where(F.col("observed_at").isNotNull())
            .groupBy("city", F.to_date("observed_at").alias("day")).agg(F.bit_or(bit).alias("hours")))
    following = F.lead("day").over(Window.partitionBy("city").orderBy("day"))
    spans = (days.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("day")))
             .withColumn("observed_date", F.explode(date_spine("day", "until"))))
    hours = F.when(F.col("day") == F.col("observed_date"), F.col("hours")).otherwise(F.lit(0))
    missing = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.col("found").bitwiseAND(F.call_function("shiftleft", F.lit(1), h)) == 0)
    return (spans.withColumn("found", hours).select("city", "observed_date", missing.alias("hours_missing"))
            .where(F.size("hours_missing") > 0))


def late_reading_audit(bronze_hourly: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Per load day: rows, rows older than the lookback, the largest lateness, late cities."""
    rows = bronze_hourly.where(F.col("observed_at").isNotNull()).select(
        "dt", "city",
        F.datediff(F.to_date("dt"), F.to_date("observed_at")).alias("lateness"))
    late = F.col("lateness") > F.lit(lookback_days)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(late).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
        F.count_distinct(F.when(late, F.col("city"))).alias("late_cities"),
    ).select("dt", F.col("rows_loaded").cast("bigint"), F.col("late_rows").cast("bigint"), "max_lateness_days",
             F.col("late_cities").cast("bigint"))


def daily_reporting_cities_approx(bronze_hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cities per observed day (HyperLogLog++), with exact reading counts.

    The sketch merges on the map side and its size does not grow with the
    number of cities; ``rsd`` is the relative standard deviation.
    """
    rows = bronze_hourly.where(F.col("observed_at").isNotNull() & F.col("city").isNotNull())
    return rows.groupBy(F.to_date("observed_at").alias("observed_date")).agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("cities_estimate"),
        F.count(F.lit(1)).alias("readings"))


def incremental_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """City-days where an incrementally maintained daily table disagrees with a full rebuild.

    Keys match with NULL equal to NULL; measures compare NULL-safe, and NaN
    equals NaN. A key repeated on one side is compared per copy and reported
    once: 'differs' if any copy differs, else the one-sided status.
    """
    measures = [c for c in incremental.columns if c not in ("city", "observed_date")]
    a = incremental.select(*[F.col(c).alias(f"a_{c}") for c in incremental.columns], F.lit(True).alias("a_present"))
    b = full.select(*[F.col(c).alias(f"b_{c}") for c in full.columns], F.lit(True).alias("b_present"))
    cond = (F.col("a_city").eqNullSafe(F.col("b_city")) & (F.col("a_observed_date") == F.col("b_observed_date")))
    joined = a.join(b, cond, "full_outer")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))
    status = (F.when(F.col("b_present").isNull(), F.lit("only_incremental"))
              .when(F.col("a_present").isNull(), F.lit("only_full"))
              .when(~same, F.lit("differs")))
    rank = F.when(status == "differs", 3).when(status == "only_incremental", 2).when(status == "only_full", 1).otherwise(0)
    per_pair = joined.select(
        F.coalesce("a_city", "b_city").alias("city"),
        F.coalesce("a_observed_date", "b_observed_date").alias("observed_date"),
        status.alias("status"), rank.alias("rank"),
        F.col("a_hours_observed").alias("hours_incremental"), F.col("b_hours_observed").alias("hours_full"))
    flagged = per_pair.where(F.col("status").isNotNull())
    best = flagged.groupBy("city", "observed_date").agg(
        F.max(F.struct("rank", "status", "hours_incremental", "hours_full")).alias("w"))
    return best.select("city", "observed_date", "w.status",
                       F.col("w.hours_incremental").cast("bigint").alias("hours_incremental"),
                       F.col("w.hours_full").cast("bigint").alias("hours_full"))


def city_location_changes(bronze_locations: DataFrame) -> DataFrame:
    """Cities whose location attributes changed across daily snapshots.

    Per city (NULL city is one group): snapshots seen, distinct versions of
    (state, region, latitude, longitude) (a NULL attribute is a value), first
    and last snapshot. Only cities with more than one version are listed.
    Distinct versions are counted by first reducing to one row per city and
    version, so a city with many snapshots is never held whole by one task.
    """
    versions = bronze_locations.groupBy("city", "state", "region", "latitude", "longitude").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    per_city = versions.groupBy("city").agg(F.count(F.lit(1)).alias("versions"),
                                            F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"))
    snapshots = bronze_locations.groupBy("city").agg(F.count_distinct("dt").alias("snapshots"))
    return (per_city.where(F.col("versions") > 1)
            .join(snapshots, per_city["city"].eqNullSafe(snapshots["city"]), "inner")
            .select(per_city["city"], F.col("snapshots").cast("bigint"), F.col("versions").cast("bigint"),
                    "first_dt", "last_dt"))
