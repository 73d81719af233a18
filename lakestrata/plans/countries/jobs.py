"""Country jobs: each takes a session and the folder holding the raw tables.

Model jobs store their table under a fresh folder in the shared checkpoint
folder and return it read back; check jobs compute from the models directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.quality import REPORT_SCHEMA
from ...operators.setops import union_all
from ...operators.snapshots import snapshot_changes
from ...session import RunConfig, new_run_folder
from ...sources.readers import LakeFolder
from . import analyses
from . import checks as cc
from .models import COVERAGE_STATUSES, MATCH_STATUSES, coverage_report as coverage_report_rows
from .models import latest_indicator_values as latest_indicator_rows
from .pipeline import DEFAULT_AS_OF, CountryPipeline, CountryTables


def pipeline(spark: SparkSession, lake_dir: str, label: str | None = None,
             as_of: dt.date = DEFAULT_AS_OF) -> CountryPipeline:
    """A country pipeline over ``lake_dir``; with ``label`` its tables are stored in a fresh folder."""
    tables = CountryTables(new_run_folder(spark, label)) if label else None
    return CountryPipeline(spark, LakeFolder(lake_dir), tables, RunConfig(as_of=as_of))


# -- staging ----------------------------------------------------------------

def stg_rest_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Territory profiles of the newest snapshot that have a three-letter code."""
    return pipeline(spark, lake_dir).staged_with_checks("rest_countries")


def stg_world_bank_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Registry countries of the newest snapshot, without aggregates."""
    return pipeline(spark, lake_dir).staged_with_checks("world_bank_countries")


def stg_world_bank_indicators(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Indicator values of the newest snapshot for registry countries."""
    return pipeline(spark, lake_dir).staged_with_checks("world_bank_indicators")


# -- stored models ----------------------------------------------------------

def country_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconciled country list, stored whole and read back, with its checks."""
    p = pipeline(spark, lake_dir, "int_countries")
    out = p.reconciliation()
    p.run_checks(p.reconciliation_checks())
    return out


def country_dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country dimension, stored whole and read back, with its checks."""
    p = pipeline(spark, lake_dir, "dim_country")
    out = p.dimension()
    p.run_checks([*p.dimension_checks(), p.population_check()])
    return out


def country_indicators_yearly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country-by-year indicator fact, stored whole and read back, with its checks."""
    p = pipeline(spark, lake_dir, "fct_country_indicators_yearly")
    out = p.yearly()
    p.run_checks(p.yearly_checks())
    return out


def indicator_coverage(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Indicator coverage per year, stored whole and read back, with its checks."""
    p = pipeline(spark, lake_dir, "dq_indicator_coverage", as_of)
    out = p.coverage()
    p.run_checks(p.coverage_checks())
    return out


def coverage_report(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Coverage listing by indicator and year."""
    return coverage_report_rows(pipeline(spark, lake_dir, as_of=as_of).coverage())


def latest_population_per_country(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each country's newest year with a population in the yearly fact, and that population."""
    return pipeline(spark, lake_dir).latest_population()


def latest_indicator_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per registry country and catalogued indicator, the newest year with a published value in the newest snapshot, and the value."""
    p = pipeline(spark, lake_dir)
    return latest_indicator_rows(p.stg_world_bank_indicators(), p.catalog())


# -- analyses ---------------------------------------------------------------

def income_level_indicators_yearly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Economic size, population, GDP per capita and life expectancy per income level and year, from countries."""
    return analyses.income_level_indicators(pipeline(spark, lake_dir).yearly_with("income_level"))


def indicator_coverage_by_region(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Indicator coverage per registry region and year, to see whether low coverage is concentrated in one region."""
    p = pipeline(spark, lake_dir, as_of=as_of)
    return analyses.coverage_by_region(p.yearly_with("world_bank_region"), p.coverage(), p.catalog_columns())


def country_indicators_filled(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Indicator series per country with the gaps between published years interpolated and marked."""
    p = pipeline(spark, lake_dir)
    return analyses.filled_series(p.stg_world_bank_indicators(), p.catalog())


# -- checks -----------------------------------------------------------------

def country_source_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Required raw country columns that are NULL over all snapshots (the territory code only for coded territories)."""
    p = pipeline(spark, lake_dir)
    return cc.country_source_not_null(p.bronze("rest_countries"), p.bronze("world_bank_countries"),
                                      p.bronze("world_bank_indicators"))


def check_iso_status_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Territory statuses outside the accepted list in the raw profile source."""
    return cc.iso_status_values(pipeline(spark, lake_dir).bronze("rest_countries"))


def check_indicator_catalogued(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw indicators with no catalog row, which would get no column in the yearly fact."""
    p = pipeline(spark, lake_dir)
    return cc.indicator_catalogued(p.bronze("world_bank_indicators"), p.catalog())


def check_country_keys_unique(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repeated keys in the staged sources, the reconciliation and the dimension."""
    p = pipeline(spark, lake_dir)
    recon = p.reconciliation()
    return cc.keys_unique({
        "stg_rest_countries": (p.stg_rest_countries(), "alpha_3"),
        "stg_world_bank_countries": (p.stg_world_bank_countries(), "iso3"),
        "country_reconciliation": (recon, "country_key"),
        "country_dimension": (p.dimension(), "country_key"),
    })


def check_country_model_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Required columns that are NULL in the staged sources and the reconciled, dimension and yearly tables."""
    p = pipeline(spark, lake_dir)
    return cc.model_not_null({
        "stg_rest_countries": (p.stg_rest_countries(), ["alpha_3", "name_common"]),
        "stg_world_bank_countries": (p.stg_world_bank_countries(), ["iso3", "name"]),
        "stg_world_bank_indicators": (p.stg_world_bank_indicators(), ["indicator_id", "country_iso3", "year"]),
        "country_reconciliation": (p.reconciliation(), ["country_key", "match_status", "country_name"]),
        "country_dimension": (p.dimension(), ["country_key", "country_name"]),
        "country_indicators_yearly": (p.yearly(), ["country_key", "year", "indicators_available"]),
    })


def check_status_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Status values outside their accepted lists in the reconciliation, dimension and coverage tables."""
    p = pipeline(spark, lake_dir)
    return cc.status_values([
        ("country_reconciliation", p.reconciliation(), "match_status", MATCH_STATUSES),
        ("country_dimension", p.dimension(), "match_status", MATCH_STATUSES),
        ("indicator_coverage", p.coverage(), "status", COVERAGE_STATUSES),
    ])


def check_one_row_per_country_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country-years that appear more than once in the yearly fact."""
    return cc.one_row_per_country_year(pipeline(spark, lake_dir).yearly())


def check_indicator_ranges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country-years with impossible indicator values (non-positive GDP or population, absurd life expectancy, poverty or deflation)."""
    return cc.indicator_ranges(pipeline(spark, lake_dir).yearly())


def check_coverage_minimum(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Indicator-years inside the reference window whose coverage is below the indicator's minimum."""
    return cc.coverage_minimum(pipeline(spark, lake_dir, as_of=as_of).coverage())


def check_sources_matched(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Registry countries that matched no territory profile and have no crosswalk rule explaining it."""
    return cc.sources_matched(pipeline(spark, lake_dir).reconciliation())


def check_population_consistent(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Countries whose current profile population and latest registry population differ by more than 25% (a warning)."""
    p = pipeline(spark, lake_dir)
    return cc.population_consistent(p.dimension(), p.latest_population())


def crosswalk_rule_usage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per crosswalk rule: whether its registry code and its target exist in the newest snapshots."""
    p = pipeline(spark, lake_dir)
    return cc.crosswalk_rule_usage(p.crosswalk(), p.stg_world_bank_countries(), p.stg_rest_countries())


def indicator_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Indicator values added, removed or revised between the two newest snapshots."""
    return cc.indicator_revisions(pipeline(spark, lake_dir).bronze("world_bank_indicators"))


# -- whole domain -----------------------------------------------------------

def countries_build(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole country domain, storing every table; returns one row per check.

    A check ending in error stops the models below it; the population
    warning does not.
    """
    p = pipeline(spark, lake_dir, "countries-build", as_of)
    return spark.createDataFrame(p.build(stop_on_error=True), REPORT_SCHEMA)


def countries_quality_report(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every country check with its failure count and outcome, over a full build of all tables."""
    p = pipeline(spark, lake_dir, "countries-quality", as_of)
    return spark.createDataFrame(p.build(stop_on_error=False), REPORT_SCHEMA)


def country_snapshot_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Countries added, removed or changed between the two newest snapshots of each country source."""
    p = pipeline(spark, lake_dir)
    return union_all(*[
        snapshot_changes(p.bronze(source), code).select(
            F.lit(source).alias("source_table"), F.col(code).alias("country_code"), "change", "changed_columns",
            F.col("previous").alias("previous_dt"), F.col("newest").alias("newest_dt"))
        for source, code in (("rest_countries", "alpha_3"), ("world_bank_countries", "iso3"))])
