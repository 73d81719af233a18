"""Country quality checks and audits. Each check returns its violation rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.scalar import relative_difference
from ...operators.aggregations import repeated_keys
from ...operators.joins import inner_join
from ...operators.projections import filter_rows
from ...operators.quality import check_accepted_values, not_null_counts
from ...operators.setops import union_all
from .models import COVERAGE_BELOW, COVERAGE_STATUSES, ISO_STATUSES, MATCH_STATUSES, WORLD_BANK_ONLY

#: Bounds of plausible indicator values, both ends included; an open end is None.
INDICATOR_BOUNDS = {
    "gdp_usd": ("exclusive", 0.0, None),
    "population": ("exclusive", 0.0, None),
    "life_expectancy_years": ("inclusive", 10.0, 100.0),
    "poverty_pct": ("inclusive", 0.0, 100.0),
    "inflation_pct": ("inclusive", -100.0, None),
}

#: Greatest relative difference tolerated between the two population sources.
POPULATION_TOLERANCE = 0.25


#: Raw columns that each source must fill. A territory code is required only for coded territories.
REQUIRED_COLUMNS = {
    "rest_countries": ("alpha_3", "name_common", "dt"),
    "world_bank_countries": ("iso3", "is_aggregate", "dt"),
    "world_bank_indicators": ("indicator_id", "country_wb_code", "year", "dt"),
}


def source_not_null(source: DataFrame, name: str) -> DataFrame:
    """Required columns of one raw source that are NULL, over all snapshots, counted in one scan."""
    coded = F.col("iso_status").isNotNull() & (F.col("iso_status") != F.lit("unassigned"))
    return not_null_counts(source, {c: coded if c == "alpha_3" else None for c in REQUIRED_COLUMNS[name]},
                           {"source_table": name})


def country_source_not_null(rest_countries: DataFrame, world_bank_countries: DataFrame,
                            indicators: DataFrame) -> DataFrame:
    """Required raw columns that are NULL in any of the three sources; one row per failing check."""
    sources = (rest_countries, world_bank_countries, indicators)
    return union_all(*[source_not_null(df, name) for df, name in zip(sources, REQUIRED_COLUMNS, strict=True)])


def iso_status_values(rest_countries: DataFrame) -> DataFrame:
    """Territory statuses outside the accepted list, over all snapshots; NULL passes."""
    return check_accepted_values(rest_countries, "iso_status", ISO_STATUSES)


def indicator_catalogued(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw indicator ids with no catalog row, with row counts (all snapshots)."""
    counts = (indicators.where(F.col("indicator_id").isNotNull())
              .groupBy("indicator_id").agg(F.count(F.lit(1)).alias("rows_found")))
    known = catalog.select("indicator_id").where(F.col("indicator_id").isNotNull()).distinct()
    return counts.join(F.broadcast(known), "indicator_id", "left_anti")


def keys_unique(relations: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL key values on more than one row, per named relation."""
    parts = []
    for name, (df, key) in relations.items():
        parts.append(repeated_keys(df.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value")),
                                   ["key_value"])
                     .select(F.lit(name).alias("relation"), "key_value", "rows_found"))
    return union_all(*parts)


def model_not_null(checks: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Required columns that are NULL, per named relation; one scan per relation."""
    parts = [not_null_counts(df, {c: None for c in cols}, {"relation": name})
             for name, (df, cols) in checks.items()]
    return union_all(*parts)


def status_values(checks: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Status values outside their accepted lists: ``(relation, df, column, accepted)`` each."""
    parts = []
    for name, df, col, accepted in checks:
        bad = check_accepted_values(df, col, accepted)
        parts.append(bad.select(F.lit(name).alias("relation"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("value"), "rows_found"))
    return union_all(*parts)


def one_row_per_country_year(fact: DataFrame) -> DataFrame:
    return repeated_keys(fact, ["country_key", "year"])


def indicator_ranges(fact: DataFrame) -> DataFrame:
    """Country-years with an impossible indicator value; NULL passes."""
    conds: list[Column] = []
    for col, (kind, low, high) in INDICATOR_BOUNDS.items():
        if col not in fact.columns:
            continue
        c = F.col(col)
        if low is not None:
            conds.append(c <= F.lit(low) if kind == "exclusive" else c < F.lit(low))
        if high is not None:
            conds.append(c > F.lit(high))
    cond = F.lit(False)
    for c in conds:
        cond = cond | F.coalesce(c, F.lit(False))
    cols = ["gdp_usd", "population", "life_expectancy_years", "poverty_pct", "inflation_pct"]
    return fact.where(cond).select("country_key", "year",
                                   *[F.col(c) if c in fact.columns else F.lit(None).cast("double").alias(c) for c in cols])


def coverage_minimum(coverage: DataFrame) -> DataFrame:
    """Indicator-years of the reference window whose coverage is below the minimum."""
    return (coverage.where(F.col("status") == F.lit(COVERAGE_BELOW))
            .select("indicator_id", "year", "coverage_pct", "min_coverage_pct", "countries_missing"))


def sources_matched(reconciled: DataFrame) -> DataFrame:
    """Registry countries with no territory profile and no crosswalk rule explaining it."""
    unexplained = (F.col("match_status") == F.lit(WORLD_BANK_ONLY)) & ~F.col("has_crosswalk_rule")
    return filter_rows(reconciled, unexplained).select("world_bank_iso3", "country_name")


def population_consistent(dimension: DataFrame, latest_population: DataFrame,
                          tolerance: float = POPULATION_TOLERANCE) -> DataFrame:
    """Countries whose two population figures differ by more than ``tolerance`` (a warning).

    Countries without a positive current population are skipped; a latest
    registry population of 0 is always reported.
    """
    d = dimension.where(F.col("population_current") > F.lit(0)).select("country_key", "country_name",
                                                                        "population_current")
    diverges = (F.col("population") == F.lit(0.0)) | (
        relative_difference(F.col("population_current"), F.col("population")) > F.lit(tolerance))
    joined = inner_join(d, latest_population.withColumnRenamed("year", "world_bank_year"), "country_key", diverges)
    return joined.select(
        "country_key", "country_name", F.col("population_current").alias("population_rest_countries"),
        F.col("population").alias("population_world_bank"), F.col("world_bank_year").cast("int").alias("world_bank_year"))


def crosswalk_rule_usage(crosswalk: DataFrame, world_bank: DataFrame, rest_countries: DataFrame) -> DataFrame:
    """Per crosswalk rule: whether its registry code and its target exist in the newest snapshots.

    The rule list is small, so both large lists are first reduced to the
    codes the rules mention (a broadcast semi join) before the flags are
    joined back.
    """
    rules = crosswalk.select("world_bank_iso3", F.nullif(F.trim("rest_countries_alpha_3"), F.lit("")).alias("target"),
                             "reason")
    rule_codes = F.broadcast(rules.select(F.col("world_bank_iso3").alias("code")).where(F.col("code").isNotNull()).distinct())
    target_codes = F.broadcast(rules.select(F.col("target").alias("code")).where(F.col("code").isNotNull()).distinct())
    in_registry = (world_bank.select(F.col("iso3").alias("code")).join(rule_codes, "code", "left_semi").distinct()
                   .select(F.col("code").alias("world_bank_iso3"), F.lit(True).alias("in_registry")))
    in_profiles = (rest_countries.select(F.col("alpha_3").alias("code")).join(target_codes, "code", "left_semi").distinct()
                   .select(F.col("code").alias("target"), F.lit(True).alias("target_in_profiles")))
    return (rules.join(in_registry, "world_bank_iso3", "left").join(in_profiles, "target", "left")
            .select("world_bank_iso3", "target", "reason",
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    F.coalesce("target_in_profiles", F.lit(False)).alias("target_in_profiles")))


def indicator_revisions(indicators: DataFrame) -> DataFrame:
    """Indicator values that differ between the two newest snapshots.

    Per (indicator, country code, year) each snapshot's value is the greatest
    non-NULL value among its rows. Keys only in the newer snapshot are
    'added', only in the older 'removed'; keys in both whose values differ
    (NULL-safe) are 'revised'. One grouped aggregate over both snapshots:
    no join, partial aggregation before the shuffle.
    """
    newest = [r[0] for r in indicators.select("dt").where(F.col("dt").isNotNull()).distinct()
              .orderBy(F.col("dt").desc()).limit(2).collect()]
    if len(newest) < 2:
        return indicators.select("indicator_id", "country_iso3", F.col("year").cast("int"),
                                 F.lit(None).cast("double").alias("previous_value"),
                                 F.col("value").alias("current_value"),
                                 F.lit(None).cast("string").alias("status")).where(F.lit(False))
    new, old = newest
    rows = indicators.where(F.col("dt").isin(new, old) & F.col("country_iso3").isNotNull()
                            & F.col("indicator_id").isNotNull() & F.col("year").isNotNull())
    is_new, is_old = F.col("dt") == F.lit(new), F.col("dt") == F.lit(old)
    both = rows.groupBy("indicator_id", "country_iso3", "year").agg(
        F.max(F.when(is_old, F.col("value"))).alias("previous_value"),
        F.max(F.when(is_new, F.col("value"))).alias("current_value"),
        (F.count_if(is_old) > 0).alias("in_old"), (F.count_if(is_new) > 0).alias("in_new"))
    status = (F.when(~F.col("in_old"), F.lit("added")).when(~F.col("in_new"), F.lit("removed"))
              .when(~F.col("previous_value").eqNullSafe(F.col("current_value")), F.lit("revised")))
    return (both.select("indicator_id", "country_iso3", F.col("year").cast("int").alias("year"), "previous_value",
                        "current_value", status.alias("status"))
            .where(F.col("status").isNotNull()))


__all__ = ["indicator_revisions", "country_source_not_null", "iso_status_values", "indicator_catalogued", "keys_unique", "model_not_null",
           "status_values", "one_row_per_country_year", "indicator_ranges", "coverage_minimum", "sources_matched",
           "population_consistent", "crosswalk_rule_usage", "MATCH_STATUSES", "COVERAGE_STATUSES"]
