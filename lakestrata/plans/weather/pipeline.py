"""Weather builds: read raw readings, maintain the hourly and daily tables, run checks.

The hourly ("silver") and daily ("gold") tables are stored partitioned by
``observed_date``. A first build (or full refresh) rewrites all of a table;
an incremental run reloads either an explicit window or everything from a
few days before the table's newest date, and upserts by key into only the
day partitions it touches. A rerun with the same inputs leaves the tables as
they were, so a run that stopped half-way is repaired by running it again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.incremental import incremental_rollup, lookback_bound, newest_day, repair_days
from ...operators.quality import (ERROR, REPORT_SCHEMA, Check, RowChecks, WriteCounter, build_failed, check_not_null,
                                  check_unique, count_failures, range_violation, report_rows)
from ...session import RunConfig
from ...sources.readers import LakeFolder
from ...sources.sinks import merge_upsert, read_table, replace_table, write_day_partitioned
from . import checks as wc
from .models import (DAILY_COLUMNS, DAILY_KEYS, DAILY_SCHEMA, HOURLY_COLUMNS, HOURLY_KEYS, HOURLY_SCHEMA,
                     HOURLY_VERSION_ORDER, city_dimension, daily_rollup, hourly_from_staged, hourly_versions,
                     stage_weather_hourly, stage_weather_locations)

log = logging.getLogger(__name__)


@dataclass
class WeatherTables:
    """Where one deployment keeps its weather tables."""

    root: str

    @property
    def hourly(self) -> str:
        return f"{self.root}/silver/int_weather_hourly"

    @property
    def daily(self) -> str:
        return f"{self.root}/gold/fct_weather_daily"

    @property
    def cities(self) -> str:
        return f"{self.root}/gold/dim_city"

    @property
    def codes(self) -> str:
        return f"{self.root}/silver/weather_codes"

    @property
    def report(self) -> str:
        return f"{self.root}/gold/weather_check_report"


@dataclass
class WeatherPipeline:
    """Builds of the weather domain over one lake and one set of stored tables."""

    spark: SparkSession
    lake: LakeFolder
    tables: WeatherTables
    config: RunConfig = field(default_factory=RunConfig)
    reports: list = field(default_factory=list)
    _codes: DataFrame | None = None
    _known_codes: list[int] | None = None
    #: Failures by check name, counted while a table was written whole; an upsert makes them void.
    _counted: dict[str, dict[str, int]] = field(default_factory=dict)

    # -- inputs -----------------------------------------------------------
    def codes(self) -> DataFrame:
        """The weather code list, read once per pipeline (it is small and never grows)."""
        if self._codes is None:
            self._codes = self.lake.seed(self.spark, "weather_codes").cache()
        return self._codes

    def bronze_hourly(self, dt_range=None) -> DataFrame:
        return self.lake.bronze(self.spark, "weather_hourly", dt_range)

    def bronze_locations(self) -> DataFrame:
        return self.lake.bronze(self.spark, "weather_locations")

    def staged_hourly(self, dt_range=None) -> DataFrame:
        return stage_weather_hourly(self.bronze_hourly(dt_range))

    def staged_locations(self) -> DataFrame:
        return stage_weather_locations(self.bronze_locations())

    # -- hourly table -----------------------------------------------------
    def hourly_rows(self, dt_range=None, staged: DataFrame | None = None,
                    extra_columns: Sequence[str] = ()) -> DataFrame:
        """Deduplicated, decoded hourly rows from raw partitions in ``dt_range``."""
        src = staged if staged is not None else self.staged_hourly(dt_range)
        return hourly_from_staged(src, self.codes(), extra_columns)

    def hourly_first_build(self, up_to_dt: str | None = None) -> DataFrame:
        """Rebuild the hourly table from all raw partitions (up to ``up_to_dt`` when given)."""
        rows = self.hourly_rows((None, up_to_dt) if up_to_dt else None)
        return self._write_hourly(rows).select(*HOURLY_COLUMNS)

    def _write_hourly(self, rows: DataFrame) -> DataFrame:
        counter = WriteCounter(self.hourly_conditions())
        written = write_day_partitioned(rows, self.tables.hourly, cluster_by=HOURLY_KEYS, watch=counter.watch, placed=True)
        self._counted["hourly"] = counter.failures()
        return written

    def hourly_batch_range(self) -> tuple[str | None, str | None] | None:
        """Raw load partitions an incremental hourly run reads; None means all (first build)."""
        if self.config.full_refresh:
            return None
        newest = newest_day(self.spark, self.tables.hourly)
        if newest is None:
            return None
        if self.config.window:
            return self.config.window
        return (lookback_bound(newest, self.config.lookback_days).isoformat(), None)

    def hourly_incremental(self, staged: DataFrame | None = None,
                           extra_columns: Sequence[str] = ()) -> DataFrame:
        """Incremental hourly run: reload the window or lookback, upsert per city-hour.

        With no stored table (or an empty one) this is a first build over all
        rows, ignoring any window. ``staged`` replaces the raw reader, for a
        feed that arrives in another shape; the ``dt`` range still applies.
        """
        dt_range = self.hourly_batch_range()
        src = staged if staged is not None else self.staged_hourly(dt_range)
        if staged is not None and dt_range:
            lo, hi = dt_range
            if lo is not None:
                src = src.where(F.col("dt") >= F.lit(lo))
            if hi is not None:
                src = src.where(F.col("dt") <= F.lit(hi))
        columns = HOURLY_COLUMNS + list(extra_columns)
        if dt_range is None:
            return self._write_hourly(self.hourly_rows(staged=src, extra_columns=extra_columns)).select(*columns)
        self._counted.pop("hourly", None)
        return merge_upsert(self.spark, self.tables.hourly, hourly_versions(src, self.codes(), extra_columns), HOURLY_KEYS,
                            "observed_date", columns=columns, latest=[*HOURLY_VERSION_ORDER, *extra_columns], unstored=["dt"])

    # -- daily table ------------------------------------------------------
    def daily_first_build(self) -> DataFrame:
        """Rebuild the daily summary from the whole stored hourly table."""
        hourly = self.hourly_table()
        rows = daily_rollup(hourly, self.codes())
        return write_day_partitioned(rows, self.tables.daily, cluster_by=["city"]).select(*DAILY_COLUMNS)

    def daily_incremental(self) -> DataFrame:
        """Incremental daily run: recompute whole days of the window or lookback and upsert them.

        Only hourly partitions from the bound onward are read.
        """
        codes = self.codes()
        return incremental_rollup(
            self.spark, self.hourly_table(), self.tables.daily, lambda rows: daily_rollup(rows, codes), DAILY_KEYS,
            window=self.config.window, lookback_days=self.config.lookback_days,
            full_refresh=self.config.full_refresh, columns=DAILY_COLUMNS)

    def hourly_table(self) -> DataFrame:
        """The stored hourly table (standard columns, read with its declared schema)."""
        return read_table(self.spark, self.tables.hourly, schema=HOURLY_SCHEMA).select(*HOURLY_COLUMNS)

    def daily_table(self) -> DataFrame:
        return read_table(self.spark, self.tables.daily, schema=DAILY_SCHEMA).select(*DAILY_COLUMNS)

    # -- repair -----------------------------------------------------------
    def hourly_repair(self) -> list:
        """Bring every day of the hourly table to the state of a full build; returns the days that were wrong."""
        def rebuild(days):
            staged = self.staged_hourly()
            return self.hourly_rows(staged=staged if days is None else staged.where(F.to_date("observed_at").isin(days)))

        self._counted.pop("hourly", None)
        return repair_days(self.spark, self.tables.hourly, rebuild, HOURLY_KEYS)

    def daily_repair(self) -> list:
        """Bring every day of the daily table to what the hourly table says; returns the days that were wrong."""
        def rebuild(days):
            hourly = self.hourly_table()
            return daily_rollup(hourly if days is None else hourly.where(F.col("observed_date").isin(days)), self.codes())

        return repair_days(self.spark, self.tables.daily, rebuild, ["city"])

    # -- city dimension ---------------------------------------------------
    def city_dimension_build(self) -> DataFrame:
        """Replace the whole city dimension from the latest location rows."""
        return replace_table(city_dimension(self.staged_locations()), self.tables.cities)

    # -- reference list ---------------------------------------------------
    def codes_table_build(self) -> DataFrame:
        """Store the code list as a table (declared types) for readers of the gold layer."""
        return replace_table(self.codes(), self.tables.codes)

    def reference_checks(self) -> list[Check | RowChecks]:
        """The code list: codes present and unique, descriptions present."""
        def codes():
            return read_table(self.spark, self.tables.codes)

        return [
            RowChecks("weather_codes", codes, lambda: {
                "codes_not_null_weather_code": F.col("weather_code").isNull(),
                "codes_not_null_description": F.col("description").isNull()}),
            Check("codes_unique_weather_code", "weather_codes", lambda: check_unique(codes(), "weather_code")),
        ]

    # -- checks -----------------------------------------------------------
    def location_checks(self) -> list[Check | RowChecks]:
        """Checks around the staged city list: its raw rows, then its keys, states and regions."""
        return [*(c for c in self.source_checks() if c.relation == "weather_locations"),
                *(c for c in self.city_checks() if c.relation == "stg_weather_locations")]

    def source_checks(self) -> list[Check | RowChecks]:
        """Raw rows missing a city, an hour or a load date: one scan per source."""
        def null(c):
            return F.col(c).isNull()

        return [
            RowChecks("weather_hourly", self.bronze_hourly, lambda: {
                "source_not_null_weather_hourly_city": null("city"),
                "source_not_null_weather_hourly_observed_at": null("observed_at"),
                "source_not_null_weather_hourly_dt": null("dt")}),
            RowChecks("weather_locations", self.bronze_locations, lambda: {
                "source_not_null_locations_city": null("city"),
                "source_not_null_locations_dt": null("dt")}),
        ]

    def hourly_conditions(self) -> dict[str, Column]:
        """What makes an hourly row fail, by check name."""
        if self._known_codes is None:  # a reference list of some dozen codes
            self._known_codes = [r[0] for r in self.codes().select("weather_code").where("weather_code is not null").collect()]
        ranges = F.lit(False)
        for col, (low, high) in wc.WEATHER_BOUNDS.items():
            ranges = ranges | range_violation(col, low, high)
        return {
            "hourly_not_null_city": F.col("city").isNull(),
            "hourly_not_null_observed_at": F.col("observed_at").isNull(),
            "hourly_not_null_observed_date": F.col("observed_date").isNull(),
            "weather_ranges": ranges,
            "weather_code_known": F.col("weather_code").isNotNull() & ~F.col("weather_code").isin(self._known_codes),
        }

    def hourly_checks(self) -> list[Check | RowChecks]:
        """Checks after an hourly write: row-level ones, then keys and known cities.

        A whole write has counted the row-level failures itself; after an
        upsert they are counted in one scan of the table.
        """
        def h():
            return self.hourly_table()

        return [
            RowChecks("int_weather_hourly", h, self.hourly_conditions, counted=self._counted.get("hourly")),
            Check("one_row_per_city_hour", "int_weather_hourly", lambda: wc.one_row_per_city_hour(h())),
            Check("hourly_city_known", "int_weather_hourly",
                  lambda: wc.unknown_cities(h(), self.staged_locations(), "hourly_city")),
        ]

    def city_checks(self) -> list[Check]:
        s = self.staged_locations
        def d():
            return read_table(self.spark, self.tables.cities)

        return [
            Check("city_dimension_keys", "stg_weather_locations", lambda: wc.city_dimension_keys(s())),
            Check("dim_city_not_null_city", "dim_city", lambda: check_not_null(d(), "city")),
            Check("dim_city_unique_city", "dim_city", lambda: check_unique(d(), "city")),
            Check("city_region_values", "dim_city", lambda: wc.city_region_values(d())),
        ]

    def daily_checks(self) -> list[Check]:
        window = self.config.window

        def d():
            return self.daily_table()

        def c():
            return read_table(self.spark, self.tables.cities)

        def days():
            if window:
                return wc.days_complete(self.spark, d(), window[0], window[1])
            return wc.days_complete_latest(self.spark, d())

        return [
            Check("daily_not_null_city", "fct_weather_daily", lambda: d().where(F.col("city").isNull())),
            Check("daily_not_null_observed_date", "fct_weather_daily",
                  lambda: d().where(F.col("observed_date").isNull())),
            Check("daily_city_known", "fct_weather_daily", lambda: wc.unknown_cities(d(), c(), "daily_city")),
            Check("days_complete", "fct_weather_daily", days),
        ]

    def run_checks(self, checks: list[Check]) -> list[tuple]:
        rows = report_rows(count_failures(checks))
        self.reports.extend(rows)
        for r in rows:
            if r[4] != "pass":
                log.warning("check %s on %s: %s failing rows (%s)", r[0], r[1], r[3], r[4])
        return rows

    def skip_checks(self, checks: list) -> None:
        flat = [x for c in checks for x in (c.expand() if isinstance(c, RowChecks) else [c])]
        self.reports.extend((c.name, c.relation, c.severity, None, "skipped") for c in flat)

    def save_report(self) -> DataFrame:
        """Store the outcomes of all checks of this run beside its tables.

        ``run_failed`` is the same in every row: whether any check ended in error.
        """
        report = self.spark.createDataFrame(self.reports, REPORT_SCHEMA)
        return replace_table(report.coalesce(1).withColumn("run_failed", F.lit(build_failed(self.reports))), self.tables.report)

    # -- whole domain -----------------------------------------------------
    def build(self, stop_on_error: bool = True) -> list[tuple]:
        """Run the weather domain in order: code list, sources, hourly, cities, daily, with their checks.

        With ``stop_on_error`` an error in a check skips the tables that
        depend on the checked relation (the daily table reads only the hourly
        one, not the city list); warnings never stop anything. The
        per-check outcomes are returned, kept in ``reports`` and stored.
        """
        def failed(rows, relation=None):
            return stop_on_error and any(r[4] == "error" and r[2] == ERROR and (relation is None or r[1] == relation)
                                         for r in rows)

        self.codes_table_build()
        codes_ok = not failed(self.run_checks(self.reference_checks()))
        src = self.run_checks(self.source_checks())
        hourly_ok = codes_ok and not failed(src, "weather_hourly")
        cities_ok = not failed(src, "weather_locations")
        if hourly_ok:
            self.hourly_incremental()
            hourly_ok = not failed(self.run_checks(self.hourly_checks()))
        else:
            self.skip_checks(self.hourly_checks())
        if cities_ok:
            self.city_dimension_build()
            self.run_checks(self.city_checks())
        else:
            self.skip_checks(self.city_checks())
        if hourly_ok:
            self.daily_incremental()
        checks = self.daily_checks()
        against_cities = [c for c in checks if c.name == "daily_city_known"]
        ready = [c for c in checks if hourly_ok and (cities_ok or c not in against_cities)]
        self.run_checks(ready)
        self.skip_checks([c for c in checks if c not in ready])
        self.save_report()
        return list(self.reports)
