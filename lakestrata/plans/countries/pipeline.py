"""Country builds: stage three snapshot sources, reconcile, build dimension, fact and coverage.

Every country table is small relative to the weather feed and is rebuilt
whole on each run from the newest snapshots. Each stored table is written
once and read back, so later steps and checks read the stored rows instead
of recomputing the lineage; staged views are built once per pipeline.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.quality import ERROR, WARN, Check, RowChecks, count_failures, report_rows
from ...session import RunConfig
from ...sources.readers import LakeFolder
from ...sources.sinks import replace_table
from . import checks as cc
from .models import (COVERAGE_STATUSES, MATCH_STATUSES, country_dimension, country_indicators_yearly,
                     indicator_columns, indicator_coverage, latest_population_per_country, reconcile_countries,
                     stage_rest_countries, stage_world_bank_countries, stage_world_bank_indicators)

log = logging.getLogger(__name__)

#: Date that anchors the indicator reference window when none is configured.
DEFAULT_AS_OF = dt.date(2026, 6, 1)


@dataclass
class CountryTables:
    root: str

    def path(self, name: str) -> str:
        layer = "silver" if name in ("int_countries", "country_code_crosswalk", "indicator_catalog") else "gold"
        return f"{self.root}/{layer}/{name}"


@dataclass
class CountryPipeline:
    """Builds of the country domain over one lake and one set of stored tables."""

    spark: SparkSession
    lake: LakeFolder
    tables: CountryTables | None = None
    config: RunConfig = field(default_factory=lambda: RunConfig(as_of=DEFAULT_AS_OF))
    reports: list = field(default_factory=list)
    _cache: dict = field(default_factory=dict)

    # -- inputs -----------------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        return self.lake.bronze(self.spark, name)

    def crosswalk(self) -> DataFrame:
        return self.lake.seed(self.spark, "country_code_crosswalk")

    def catalog(self) -> DataFrame:
        return self.lake.seed(self.spark, "indicator_catalog")

    def catalog_columns(self) -> list[tuple[str, str]]:
        if "catalog" not in self._cache:
            self._cache["catalog"] = indicator_columns(self.catalog())
        return self._cache["catalog"]

    # -- staged views -----------------------------------------------------
    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def stg_rest_countries(self) -> DataFrame:
        """Staged views are built once per pipeline: each picks its newest snapshot with one small query."""
        return self._memo("stg_rc", lambda: stage_rest_countries(self.bronze("rest_countries")))

    def stg_world_bank_countries(self) -> DataFrame:
        return self._memo("stg_wb", lambda: stage_world_bank_countries(self.bronze("world_bank_countries")))

    def stg_world_bank_indicators(self) -> DataFrame:
        return self._memo("stg_ind", lambda: stage_world_bank_indicators(
            self.bronze("world_bank_indicators"), self.stg_world_bank_countries()))

    # -- models (computed, or stored when tables are configured) ----------
    def _store(self, name: str, build) -> DataFrame:
        """The model, built once per pipeline; stored and read back when tables are configured."""
        if name not in self._cache:
            df = build()
            self._cache[name] = df if self.tables is None else replace_table(df, self.tables.path(name))
        return self._cache[name]

    def reconciliation(self) -> DataFrame:
        return self._store("int_countries", lambda: reconcile_countries(
            self.stg_world_bank_countries(), self.stg_rest_countries(), self.crosswalk()))

    def dimension(self) -> DataFrame:
        return self._store("dim_country", lambda: country_dimension(self.reconciliation()))

    def yearly(self) -> DataFrame:
        return self._store("fct_country_indicators_yearly", lambda: country_indicators_yearly(
            self.reconciliation(), self.stg_world_bank_indicators(), self.catalog_columns()))

    def yearly_with(self, attribute: str) -> DataFrame:
        """The yearly fact with one attribute of each country's reconciled row."""
        return country_indicators_yearly(self.reconciliation(), self.stg_world_bank_indicators(), self.catalog_columns(), [attribute])

    def coverage(self) -> DataFrame:
        c = self.config
        return self._store("dq_indicator_coverage", lambda: indicator_coverage(
            self.yearly(), self.catalog(), self.catalog_columns(), c.reference_date(),
            c.publication_lag_years, c.coverage_window_years))

    def latest_population(self) -> DataFrame:
        return latest_population_per_country(self.yearly())

    def reference_lists_build(self) -> None:
        """Store the crosswalk and the indicator catalog as tables (declared types)."""
        if self.tables is not None:
            replace_table(self.crosswalk(), self.tables.path("country_code_crosswalk"))
            replace_table(self.catalog(), self.tables.path("indicator_catalog"))

    # -- checks -----------------------------------------------------------
    def reference_checks(self) -> list[Check]:
        cw, cat = self.crosswalk, self.catalog
        return [
            Check("crosswalk_key_not_null", "country_code_crosswalk", lambda: cw().where(F.col("world_bank_iso3").isNull())),
            Check("crosswalk_key_unique", "country_code_crosswalk",
                  lambda: cc.keys_unique({"country_code_crosswalk": (cw(), "world_bank_iso3")})),
            Check("crosswalk_reason_not_null", "country_code_crosswalk", lambda: cw().where(F.col("reason").isNull())),
            Check("catalog_not_null", "indicator_catalog",
                  lambda: cat().where(F.col("indicator_id").isNull() | F.col("column_name").isNull())),
            Check("catalog_keys_unique", "indicator_catalog", lambda: cc.keys_unique({
                "indicator_id": (cat(), "indicator_id"), "column_name": (cat(), "column_name")})),
        ]

    def source_checks(self) -> list[Check]:
        """Checks on the raw feeds; each names its source, so that a failure stops only what reads it."""
        b = self.bronze
        return [
            *(Check(f"country_source_not_null_{name}", name, lambda name=name: cc.source_not_null(b(name), name))
              for name in cc.REQUIRED_COLUMNS),
            Check("iso_status_values", "rest_countries", lambda: cc.iso_status_values(b("rest_countries"))),
            Check("indicator_catalogued", "world_bank_indicators",
                  lambda: cc.indicator_catalogued(b("world_bank_indicators"), self.catalog())),
        ]

    def staging_checks(self) -> list[Check]:
        """Keys and required columns of each staged view."""
        rc, wb, ind = self.stg_rest_countries, self.stg_world_bank_countries, self.stg_world_bank_indicators
        unique = {"stg_rest_countries": (rc, "alpha_3"), "stg_world_bank_countries": (wb, "iso3")}
        filled = {"stg_rest_countries": (rc, ["alpha_3", "name_common"]), "stg_world_bank_countries": (wb, ["iso3", "name"]),
                  "stg_world_bank_indicators": (ind, ["indicator_id", "country_iso3", "year"])}
        return [
            *(Check(f"staged_keys_unique_{name}", name, lambda name=name, rows=rows, key=key: cc.keys_unique({name: (rows(), key)}))
              for name, (rows, key) in unique.items()),
            *(Check(f"staged_not_null_{name}", name, lambda name=name, rows=rows, cols=cols: cc.model_not_null({name: (rows(), cols)}))
              for name, (rows, cols) in filled.items()),
        ]

    def staged_with_checks(self, source: str) -> DataFrame:
        """One staged view, with the checks on its source and on its own rows."""
        view = {"rest_countries": self.stg_rest_countries, "world_bank_countries": self.stg_world_bank_countries,
                "world_bank_indicators": self.stg_world_bank_indicators}[source]
        self.run_checks([c for c in self.source_checks() + self.staging_checks() if c.relation in (source, f"stg_{source}")])
        return view()

    def reconciliation_checks(self) -> list[Check]:
        r = self.reconciliation
        return [
            Check("reconciliation_keys_unique", "int_countries",
                  lambda: cc.keys_unique({"country_reconciliation": (r(), "country_key")})),
            Check("reconciliation_not_null", "int_countries", lambda: cc.model_not_null(
                {"country_reconciliation": (r(), ["country_key", "match_status", "country_name"])})),
            Check("reconciliation_status_values", "int_countries",
                  lambda: cc.status_values([("country_reconciliation", r(), "match_status", MATCH_STATUSES)])),
            Check("sources_matched", "int_countries", lambda: cc.sources_matched(r())),
        ]

    def dimension_checks(self) -> list[Check]:
        d = self.dimension
        return [
            Check("dimension_keys_unique", "dim_country",
                  lambda: cc.keys_unique({"country_dimension": (d(), "country_key")})),
            Check("dimension_not_null", "dim_country",
                  lambda: cc.model_not_null({"country_dimension": (d(), ["country_key", "country_name"])})),
            Check("dimension_status_values", "dim_country",
                  lambda: cc.status_values([("country_dimension", d(), "match_status", MATCH_STATUSES)])),
        ]

    def yearly_checks(self) -> list[Check]:
        f = self.yearly
        return [
            Check("yearly_not_null", "fct_country_indicators_yearly", lambda: cc.model_not_null(
                {"country_indicators_yearly": (f(), ["country_key", "year", "indicators_available"])})),
            Check("one_row_per_country_year", "fct_country_indicators_yearly", lambda: cc.one_row_per_country_year(f())),
            Check("indicator_ranges", "fct_country_indicators_yearly", lambda: cc.indicator_ranges(f())),
            Check("yearly_country_known", "fct_country_indicators_yearly", lambda: f().where(F.col("country_key").isNotNull())
                  .join(self.dimension().select("country_key").distinct(), "country_key", "left_anti")),
            self.population_check(),
        ]

    def population_check(self) -> Check:
        """Warns where the two sources disagree on a country's population; it needs the yearly table too."""
        return Check("population_consistent", "dim_country",
                     lambda: cc.population_consistent(self.dimension(), self.latest_population()), WARN)

    def coverage_checks(self) -> list[Check]:
        c = self.coverage
        return [
            Check("coverage_status_values", "dq_indicator_coverage",
                  lambda: cc.status_values([("indicator_coverage", c(), "status", COVERAGE_STATUSES)])),
            Check("coverage_minimum", "dq_indicator_coverage", lambda: cc.coverage_minimum(c())),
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

    def build(self, stop_on_error: bool = True) -> list[tuple]:
        """Run the country domain in order with its checks.

        With ``stop_on_error`` a check ending in error skips the models that
        depend on the checked relation: indicators and their catalog only
        matter to the yearly fact and the coverage, the other sources to all.
        The population warning never stops anything.
        """
        indicators = {"world_bank_indicators", "stg_world_bank_indicators", "indicator_catalog"}

        def failed(checks: list[Check]) -> set[str]:
            return {r[1] for r in self.run_checks(checks) if stop_on_error and r[4] == "error" and r[2] == ERROR}

        def step(ready: bool, build: Callable[[], DataFrame], checks: list[Check]) -> bool:
            if not ready:
                self.skip_checks(checks)
                return False
            build()
            return not failed(checks)

        self.reference_lists_build()
        bad = set()
        for checks in (self.reference_checks(), self.source_checks(), self.staging_checks()):
            if bad - indicators:
                self.skip_checks(checks)
            else:
                bad |= failed(checks)
        countries = step(not bad - indicators, self.reconciliation, self.reconciliation_checks())
        step(countries, self.dimension, self.dimension_checks())
        yearly = step(countries and not bad, self.yearly, self.yearly_checks())
        step(yearly, self.coverage, self.coverage_checks())
        return list(self.reports)
