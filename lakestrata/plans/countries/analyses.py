"""Indicators per income level and region, and series without inner gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ...functions.scalar import percent_of, safe_ratio
from ...operators.aggregations import column_coverage


def income_level_indicators(fact: DataFrame) -> DataFrame:
    """Size, wealth and life expectancy per income level and year.

    ``fact`` is the yearly fact with each country's ``income_level``. A ratio of
    sums counts only countries that have both values, so a country without a
    published population doesn't make its level look richer.
    """
    gdp, people, life = F.col("gdp_usd"), F.col("population"), F.col("life_expectancy_years")
    both, weighed = F.col("gdp_per_capita_usd").isNotNull(), life.isNotNull() & people.isNotNull()
    return fact.groupBy("income_level", "year").agg(
        F.count("*").alias("countries"), F.count(gdp).alias("countries_with_gdp"),
        F.count(people).alias("countries_with_population"), F.sum(gdp).alias("gdp_usd"), F.sum(people).alias("population"),
        safe_ratio(F.sum(F.when(both, gdp)), F.sum(F.when(both, people))).alias("gdp_per_capita_usd"),
        safe_ratio(F.sum(F.when(weighed, life * people)), F.sum(F.when(weighed, people))).alias("life_expectancy_years"))


def coverage_by_region(fact: DataFrame, coverage: DataFrame, catalog: Sequence[tuple[str, str]]) -> DataFrame:
    """Share of countries with a value per indicator, region and year, beside the status over all regions.

    ``fact`` is the yearly fact with each country's ``world_bank_region``,
    ``coverage`` the indicator coverage made from it. NULL regions and years
    are groups of their own.
    """
    regions = column_coverage(fact.withColumnRenamed("world_bank_region", "region"), ["region", "year"], dict(catalog),
                              label_col="indicator_id")
    overall = coverage.select(F.col("indicator_id").alias("__id"), "column_name", F.col("year").alias("__year"),
                              F.col("status").alias("overall_status"))
    return (regions.join(overall, (F.col("indicator_id") == F.col("__id")) & F.col("year").eqNullSafe(F.col("__year")))
            .select("indicator_id", "column_name", "region", F.col("year").cast("int").alias("year"),
                    F.col("expected").cast("long").alias("countries_expected"),
                    F.col("present").cast("long").alias("countries_with_value"),
                    (F.col("expected") - F.col("present")).cast("long").alias("countries_missing"),
                    percent_of("present", "expected").alias("coverage_pct"), "overall_status"))


def filled_series(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each country's indicator series from its first to its last published year, gaps between them interpolated.

    A gap lies on the straight line between the published years around it,
    rounded to six decimals, and is marked. Repeated rows count as one, with
    their greatest value. Nothing is added outside the published years.
    """
    keys = ["country_iso3", "indicator_id"]
    names = catalog.select("indicator_id", "column_name")
    published = (indicators.where(F.col("value").isNotNull() & F.col("year").isNotNull())
                 .groupBy(*keys, F.col("year").alias("a")).agg(F.max("value").alias("v")).join(names, "indicator_id"))
    by_year = Window.partitionBy(*keys).orderBy("a")
    spans = published.withColumns({"b": F.lead("a").over(by_year), "w": F.lead("v").over(by_year)})
    years = spans.withColumn("year", F.explode(F.sequence("a", F.coalesce(F.col("b") - 1, F.col("a")))))
    between = F.round(F.col("v") + (F.col("w") - F.col("v")) * (F.col("year") - F.col("a")) / (F.col("b") - F.col("a")), 6)
    gap = F.col("year") > F.col("a")
    return years.select(*keys, "column_name", F.col("year").cast("int").alias("year"),
                        F.when(gap, between).otherwise(F.col("v")).alias("value"), gap.alias("is_interpolated"))
