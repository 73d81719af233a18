"""Country models: staged snapshots, reconciliation, dimension, yearly indicator fact, coverage.

Pure ``DataFrame -> DataFrame`` functions (the catalog-driven ones collect
the small indicator catalog to decide their columns).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.scalar import (cast_types, classify, coalesce_preferred, count_non_null_columns, in_reference_window,
                                 percent_of, safe_ratio)
from ...operators.aggregations import collect_catalog, column_coverage, distinct_values, pivot_by_catalog
from ...operators.joins import (apply_crosswalk, densify, entity_period_grid, inner_join,
                                reconcile_sources, restrict_to_members)
from ...operators.projections import exclude_flagged, latest_snapshot
from ...operators.windows import latest_by, latest_non_null

REST_COUNTRIES_COLUMNS = [
    "alpha_3", "alpha_2", "numeric_code", "name_common", "name_official", "region", "subregion", "population",
    "area_km2", "capital", "currencies", "languages", "timezones", "un_member", "sovereign", "disputed",
    "iso_status", "latitude", "longitude",
]

WORLD_BANK_COUNTRY_COLUMNS = [
    "iso3", "iso2", "name", "region", "income_level", "lending_type", "capital_city", "latitude", "longitude",
]

INDICATOR_COLUMNS = [
    "indicator_id", "indicator_name", "country_iso3", "country_name", "year", "value", "obs_status", "ingested_at",
]

RECONCILED_COLUMNS = [
    "country_key", "rest_countries_alpha_3", "world_bank_iso3", "match_status", "has_crosswalk_rule",
    "crosswalk_reason", "country_name", "name_official", "alpha_2", "numeric_code", "region", "subregion",
    "world_bank_region", "income_level", "lending_type", "population_current", "area_km2", "capital",
    "currencies", "languages", "timezones", "un_member", "sovereign", "latitude", "longitude",
]

DIMENSION_COLUMNS = [
    "country_key", "country_name", "name_official", "alpha_2", "numeric_code", "region", "subregion",
    "world_bank_region", "income_level", "population_current", "area_km2", "capital", "currencies", "languages",
    "timezones", "un_member", "sovereign", "latitude", "longitude", "match_status", "in_rest_countries",
    "in_world_bank",
]

COVERAGE_COLUMNS = [
    "indicator_id", "column_name", "description", "year", "countries_expected", "countries_with_value",
    "countries_missing", "coverage_pct", "min_coverage_pct", "in_reference_window", "status",
]

#: Match statuses of the reconciliation: in both sources, only in the
#: registry, only in the territory profiles.
BOTH, WORLD_BANK_ONLY, REST_COUNTRIES_ONLY = "ambas", "so_world_bank", "so_rest_countries"
MATCH_STATUSES = [BOTH, WORLD_BANK_ONLY, REST_COUNTRIES_ONLY]

#: Coverage statuses: fine, below the indicator's minimum, outside the reference window.
COVERAGE_OK, COVERAGE_BELOW, COVERAGE_OUTSIDE = "ok", "abaixo_do_minimo", "fora_da_janela"
COVERAGE_STATUSES = [COVERAGE_OK, COVERAGE_BELOW, COVERAGE_OUTSIDE]

#: Territory statuses accepted in the raw profile source.
ISO_STATUSES = ["official", "user_assigned", "unassigned"]


def stage_rest_countries(bronze: DataFrame) -> DataFrame:
    """Territory profiles of the newest snapshot that have a three-letter code."""
    newest = latest_snapshot(bronze, "dt")
    return newest.where(F.col("alpha_3").isNotNull()).select(*REST_COUNTRIES_COLUMNS)


def stage_world_bank_countries(bronze: DataFrame) -> DataFrame:
    """Registry countries of the newest snapshot; aggregates (and unknown flags) dropped."""
    return exclude_flagged(latest_snapshot(bronze, "dt"), "is_aggregate").select(*WORLD_BANK_COUNTRY_COLUMNS)


def stage_world_bank_indicators(bronze: DataFrame, staged_countries: DataFrame) -> DataFrame:
    """Indicator rows of the newest snapshot for registry countries, year as int; NULL values kept.

    A semi join keeps each row once even if a country code repeats.
    """
    newest = latest_snapshot(bronze, "dt")
    real = restrict_to_members(newest, staged_countries.select(F.col("iso3").alias("country_iso3")), "country_iso3")
    return real.select("indicator_id", "indicator_name", "country_iso3", "country_name",
                       cast_types("year", "int").alias("year"), "value", "obs_status", "ingested_at")


def reconcile_countries(world_bank: DataFrame, rest_countries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Both country lists joined on the territory code through the crosswalk.

    A registry code with a crosswalk rule matches the rule's target (spaces
    trimmed; a blank target matches nothing); without a rule it matches
    itself. Unmatched rows of either side appear once. Attributes prefer the
    territory profile, then the registry.
    """
    wb = apply_crosswalk(
        world_bank.select(*[F.col(c).alias(f"wb_{c}") for c in WORLD_BANK_COUNTRY_COLUMNS]),
        crosswalk, "wb_iso3", "world_bank_iso3", "rest_countries_alpha_3", "reason", out_key="wb_match_key")
    rc = rest_countries.select(*[F.col(c).alias(f"rc_{c}") for c in REST_COUNTRIES_COLUMNS])
    joined = reconcile_sources(wb, rc, "wb_match_key", "rc_alpha_3", (BOTH, WORLD_BANK_ONLY, REST_COUNTRIES_ONLY))
    return joined.select(
        coalesce_preferred("rc_alpha_3", "wb_iso3").alias("country_key"),
        F.col("rc_alpha_3").alias("rest_countries_alpha_3"),
        F.col("wb_iso3").alias("world_bank_iso3"),
        "match_status",
        F.coalesce(F.col("has_crosswalk_rule"), F.lit(False)).alias("has_crosswalk_rule"),
        F.col("crosswalk_reason"),
        coalesce_preferred("rc_name_common", "wb_name").alias("country_name"),
        F.col("rc_name_official").alias("name_official"),
        coalesce_preferred("rc_alpha_2", "wb_iso2").alias("alpha_2"),
        F.col("rc_numeric_code").alias("numeric_code"),
        F.col("rc_region").alias("region"),
        F.col("rc_subregion").alias("subregion"),
        F.col("wb_region").alias("world_bank_region"),
        F.col("wb_income_level").alias("income_level"),
        F.col("wb_lending_type").alias("lending_type"),
        F.col("rc_population").alias("population_current"),
        F.col("rc_area_km2").alias("area_km2"),
        coalesce_preferred("rc_capital", "wb_capital_city").alias("capital"),
        F.col("rc_currencies").alias("currencies"),
        F.col("rc_languages").alias("languages"),
        F.col("rc_timezones").alias("timezones"),
        F.col("rc_un_member").alias("un_member"),
        F.col("rc_sovereign").alias("sovereign"),
        coalesce_preferred("rc_latitude", "wb_latitude").alias("latitude"),
        coalesce_preferred("rc_longitude", "wb_longitude").alias("longitude"),
    )


def country_dimension(reconciled: DataFrame) -> DataFrame:
    """Public attributes of each reconciled country, with presence flags for both sources."""
    return reconciled.select(
        *[c for c in DIMENSION_COLUMNS if c not in ("in_rest_countries", "in_world_bank")],
        F.col("rest_countries_alpha_3").isNotNull().alias("in_rest_countries"),
        F.col("world_bank_iso3").isNotNull().alias("in_world_bank"),
    )


def indicator_columns(catalog: DataFrame) -> list[tuple[str, str]]:
    """``(indicator_id, column_name)`` of the catalog, ordered by column name."""
    return collect_catalog(catalog, "indicator_id", "column_name", order_by="column_name")


def country_indicators_yearly(reconciled: DataFrame, indicators: DataFrame,
                              catalog: Sequence[tuple[str, str]], attributes: Sequence[str] = ()) -> DataFrame:
    """Complete country-by-year grid with a column per catalogued indicator.

    Countries are reconciled rows with a registry code; years are those
    present in the indicator data. Values follow the registry code, so a
    remapped country shows them under its own key. Each cell is the greatest
    value among that indicator's rows for the country and year. ``attributes``
    are columns of ``reconciled`` to carry along.
    """
    countries = reconciled.where(F.col("world_bank_iso3").isNotNull()).select("country_key", "world_bank_iso3", *attributes)
    grid = entity_period_grid(countries, distinct_values(indicators, ["year"]), "year")
    wide = pivot_by_catalog(indicators, ["country_iso3", "year"], "indicator_id", "value", catalog)
    names = [name for _, name in catalog]
    fact = densify(grid, wide, (grid["world_bank_iso3"] == wide["country_iso3"]) & (grid["year"] == wide["year"]))
    gdp = F.col("gdp_usd") if "gdp_usd" in names else F.lit(None).cast("double")
    pop = F.col("population") if "population" in names else F.lit(None).cast("double")
    return fact.select(
        grid["country_key"], grid["year"].cast("int").alias("year"),
        *[F.col(n).cast("double").alias(n) for n in names],
        safe_ratio(gdp, pop).alias("gdp_per_capita_usd"),
        count_non_null_columns(names).cast("int").alias("indicators_available"),
        F.lit(len(names)).cast("int").alias("indicators_expected"),
        *[grid[a] for a in attributes],
    )


def indicator_coverage(fact: DataFrame, catalog_df: DataFrame, catalog: Sequence[tuple[str, str]],
                       as_of: dt.date, lag_years: int = 2, window_years: int = 5) -> DataFrame:
    """Share of fact rows with a value per catalogued indicator and year, with a status.

    All indicators are counted in one aggregation over the fact, then
    unpivoted. A year is in the reference window when it lies in the
    ``window_years`` years ending ``lag_years`` before ``as_of``'s year.
    """
    cov = column_coverage(fact, ["year"], {i: name for i, name in catalog}, label_col="indicator_id")
    meta = catalog_df.select("indicator_id", "column_name", "description", "min_coverage_pct")
    joined = inner_join(cov, meta, "indicator_id")
    pct = percent_of(F.col("present"), F.col("expected"))
    in_window = in_reference_window(F.col("year"), as_of.year, lag_years, window_years)
    out = joined.select(
        "indicator_id", "column_name", "description", F.col("year").cast("int").alias("year"),
        F.col("expected").cast("bigint").alias("countries_expected"),
        F.col("present").cast("bigint").alias("countries_with_value"),
        (F.col("expected") - F.col("present")).cast("bigint").alias("countries_missing"),
        pct.alias("coverage_pct"),
        F.col("min_coverage_pct").cast("double").alias("min_coverage_pct"),
        in_window.alias("in_reference_window"),
    )
    status = classify([(~F.col("in_reference_window"), COVERAGE_OUTSIDE),
                       (F.col("coverage_pct") < F.col("min_coverage_pct"), COVERAGE_BELOW)], COVERAGE_OK)
    return out.withColumn("status", status)


def coverage_report(coverage: DataFrame) -> DataFrame:
    """Coverage, minimum, missing count and status, by indicator and year."""
    return (coverage.select("indicator_id", "year", "coverage_pct", "min_coverage_pct", "countries_missing", "status")
            .orderBy(F.col("indicator_id").asc_nulls_first(), F.col("year").asc_nulls_first()))


def latest_population_per_country(fact: DataFrame) -> DataFrame:
    """Each country's newest year with a population, and that population."""
    return latest_non_null(fact, "country_key", "population", "year").select(
        "country_key", F.col("year").cast("int").alias("year"), "population")


def latest_indicator_values(indicators: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Per country and catalogued indicator, the newest year with a published value, and the value."""
    meta = catalog_df.select("indicator_id", "column_name").where(F.col("indicator_id").isNotNull())
    published = indicators.where(F.col("value").isNotNull()).join(meta.select("indicator_id"), "indicator_id", "left_semi")
    latest = latest_by(published.select("country_iso3", "indicator_id", "year", "value"),
                       ["country_iso3", "indicator_id"], ["year", "value"])
    return latest.join(meta, "indicator_id", "inner").select(
        "country_iso3", "indicator_id", "column_name", F.col("year").cast("int").alias("year"), "value")
