"""Country semantics on small hand-built inputs: crosswalk states, grids, coverage, consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakestrata.plans.countries import checks as cc
from lakestrata.plans.countries.models import (country_dimension, country_indicators_yearly, indicator_coverage,
                                               latest_population_per_country, reconcile_countries,
                                               stage_rest_countries, stage_world_bank_countries,
                                               stage_world_bank_indicators)
from lakestrata.sources import schemas

D = dt.datetime
CATALOG = [("GDP", "gdp_usd"), ("INF", "inflation_pct"), ("LIFE", "life_expectancy_years"), ("POP", "population"),
           ("POV", "poverty_pct")]


def wb(spark, codes, dt_="2026-01-02", aggregate=False):
    rows = [(c, (c or "")[:2], f"name {c}", "R", "I", "L", "cap", 1.0, 2.0, aggregate, D(2026, 1, 2), dt_) for c in codes]
    return spark.createDataFrame(rows, schemas.WORLD_BANK_COUNTRIES)


def rc(spark, codes, population=2000, dt_="2026-01-02", status="official"):
    rows = [(c, (c or "")[:2], "001", f"common {c}" if c else "none", "official", "R", "S", population, 1.0, None, [], ["x"],
             [], True, True, False, status if c else "unassigned", 3.0, 4.0, D(2026, 1, 2), dt_) for c in codes]
    return spark.createDataFrame(rows, schemas.REST_COUNTRIES)


def crosswalk(spark, rules):
    return spark.createDataFrame(rules, schemas.COUNTRY_CODE_CROSSWALK)


def indicators(spark, rows, dt_="2026-01-02"):
    full = [(i, i, c, c, c, y, v, None, D(2026, 1, 2), dt_) for i, c, y, v in rows]
    return spark.createDataFrame(full, schemas.WORLD_BANK_INDICATORS)


def catalog_df(spark, entries=CATALOG, minimum=90.0):
    return spark.createDataFrame([(i, n, f"about {n}", "u", minimum) for i, n in entries], schemas.INDICATOR_CATALOG)


RULES = [("CHI", "  ", "no equivalent"), ("XKX", "UNK", "provisional code")]


def test_crosswalk_three_states(spark):
    recon = reconcile_countries(stage_world_bank_countries(wb(spark, ["BRA", "XKX", "CHI", "ZZZ"])),
                                stage_rest_countries(rc(spark, ["BRA", "UNK", "ATA"])), crosswalk(spark, RULES))
    got = {(r["country_key"], r["match_status"], r["has_crosswalk_rule"]) for r in recon.collect()}
    assert got == {("BRA", "ambas", False), ("UNK", "ambas", True), ("CHI", "so_world_bank", True),
                   ("ZZZ", "so_world_bank", False), ("ATA", "so_rest_countries", False)}
    assert [r["world_bank_iso3"] for r in cc.sources_matched(recon).collect()] == ["ZZZ"]
    dim = {r["country_key"]: (r["in_rest_countries"], r["in_world_bank"]) for r in country_dimension(recon).collect()}
    assert dim["ATA"] == (True, False) and dim["ZZZ"] == (False, True) and dim["UNK"] == (True, True)


def test_blank_target_matches_nothing_even_if_the_code_exists(spark):
    recon = reconcile_countries(stage_world_bank_countries(wb(spark, ["BRA", "CHI"])),
                                stage_rest_countries(rc(spark, ["BRA", "CHI"])), crosswalk(spark, RULES))
    keys = sorted(r["country_key"] for r in recon.collect())
    assert keys == ["BRA", "CHI", "CHI"]
    dups = cc.keys_unique({"country_reconciliation": (recon, "country_key")}).collect()
    assert [(r["key_value"], r["rows_found"]) for r in dups] == [("CHI", 2)]


def test_staging_takes_the_newest_snapshot_only(spark):
    older = rc(spark, ["BRA", "OLD"], dt_="2026-01-01")
    newer = rc(spark, ["BRA", None], dt_="2026-01-02")
    staged = stage_rest_countries(older.unionByName(newer))
    assert sorted(r["alpha_3"] for r in staged.collect()) == ["BRA"]
    registry = wb(spark, ["BRA", "WLD", "NUL"]).withColumn(
        "is_aggregate", F.when(F.col("iso3") == "NUL", None).otherwise(F.col("iso3") == "WLD"))
    assert [r["iso3"] for r in stage_world_bank_countries(registry).collect()] == ["BRA"]


def test_aggregate_indicator_rows_are_not_staged(spark):
    registry = stage_world_bank_countries(wb(spark, ["BRA"]))
    ind = indicators(spark, [("GDP", "BRA", 2020, 1.0), ("GDP", "WLD", 2020, 9.0), ("GDP", "", 2020, 9.0),
                             ("GDP", None, 2020, 9.0), ("GDP", "BRA", 2020, 1.0)])
    staged = stage_world_bank_indicators(ind, registry.unionByName(registry))
    assert [r["country_iso3"] for r in staged.collect()] == ["BRA", "BRA"]


def test_grid_has_every_country_and_observed_year(spark):
    recon = reconcile_countries(stage_world_bank_countries(wb(spark, ["BRA", "XKX", "CHI", "ZZZ"])),
                                stage_rest_countries(rc(spark, ["BRA", "UNK", "ATA"])), crosswalk(spark, RULES))
    ind = stage_world_bank_indicators(indicators(spark, [("GDP", "BRA", 2020, 5.0), ("POP", "XKX", 2022, 7.0),
                                                         ("OTHER", "BRA", 2022, 1.0)]),
                                      stage_world_bank_countries(wb(spark, ["BRA", "XKX", "CHI", "ZZZ"])))
    fact = country_indicators_yearly(recon, ind, CATALOG)
    rows = fact.collect()
    assert len(rows) == 8
    assert {r["year"] for r in rows} == {2020, 2022}
    assert "ATA" not in {r["country_key"] for r in rows}
    unk = [r for r in rows if r["country_key"] == "UNK" and r["year"] == 2022][0]
    assert unk["population"] == 7.0 and unk["indicators_available"] == 1 and unk["indicators_expected"] == 5
    assert fact.columns == ["country_key", "year", "gdp_usd", "inflation_pct", "life_expectancy_years",
                            "population", "poverty_pct", "gdp_per_capita_usd", "indicators_available",
                            "indicators_expected"]


def test_zero_population_gives_null_per_capita_and_a_range_violation(spark):
    recon = reconcile_countries(stage_world_bank_countries(wb(spark, ["BRA"])),
                                stage_rest_countries(rc(spark, ["BRA"])), crosswalk(spark, RULES))
    ind = stage_world_bank_indicators(indicators(spark, [("GDP", "BRA", 2020, 100.0), ("POP", "BRA", 2020, 0.0)]),
                                      stage_world_bank_countries(wb(spark, ["BRA"])))
    fact = country_indicators_yearly(recon, ind, CATALOG)
    row = fact.collect()[0]
    assert row["gdp_per_capita_usd"] is None and row["indicators_available"] == 2
    assert cc.indicator_ranges(fact).count() == 1


def test_new_catalog_row_adds_a_column(spark):
    recon = reconcile_countries(stage_world_bank_countries(wb(spark, ["BRA"])),
                                stage_rest_countries(rc(spark, ["BRA"])), crosswalk(spark, RULES))
    ind = stage_world_bank_indicators(indicators(spark, [("CO2", "BRA", 2020, 3.5)]),
                                      stage_world_bank_countries(wb(spark, ["BRA"])))
    fact = country_indicators_yearly(recon, ind, sorted(CATALOG + [("CO2", "co2_tonnes")], key=lambda p: p[1]))
    assert fact.columns[2] == "co2_tonnes" and fact.collect()[0]["co2_tonnes"] == 3.5
    assert fact.collect()[0]["indicators_expected"] == 6


def test_coverage_window_and_rounding_on_a_tie(spark):
    rows = [(f"C{i}", 2020, 1.0 if i < 1799 else None) for i in range(2000)]
    rows += [(f"C{i}", 2021, 1.0 if i < 1798 else None) for i in range(2000)]
    rows += [("C0", 2019, 1.0), ("C0", 2025, 1.0)]
    fact = spark.createDataFrame(rows, "country_key string, year int, gdp_usd double")
    cov = indicator_coverage(fact, catalog_df(spark, [("GDP", "gdp_usd")]), [("GDP", "gdp_usd")],
                             dt.date(2026, 9, 29))
    got = {r["year"]: (r["coverage_pct"], r["status"], r["in_reference_window"]) for r in cov.collect()}
    assert got[2020] == (90.0, "ok", True)
    assert got[2021] == (89.9, "abaixo_do_minimo", True)
    assert got[2019][1] == "fora_da_janela" and got[2025][1] == "fora_da_janela"
    assert [r["year"] for r in cc.coverage_minimum(cov).collect()] == [2021]


def test_population_consistency_is_strict_and_skips_missing_current_population(spark):
    dims = spark.createDataFrame([("A", "a", 125), ("B", "b", 126), ("C", "c", 74), ("D", "d", 0), ("E", "e", None),
                                  ("F", "f", 10)],
                                 "country_key string, country_name string, population_current bigint")
    pops = spark.createDataFrame([(k, 2020, 100.0) for k in "ABCDE"] + [("F", 2021, 0.0)],
                                 "country_key string, year int, population double")
    got = sorted(r["country_key"] for r in cc.population_consistent(dims, pops).collect())
    assert got == ["B", "C", "F"]


def test_latest_population_takes_newest_year_then_greatest_value(spark):
    fact = spark.createDataFrame([("A", 2020, 1.0), ("A", 2021, None), ("A", 2019, 9.0), ("B", 2020, 1.0),
                                  ("B", 2020, 2.0), ("C", 2020, None)],
                                 "country_key string, year int, population double")
    got = {r["country_key"]: (r["year"], r["population"]) for r in latest_population_per_country(fact).collect()}
    assert got == {"A": (2020, 1.0), "B": (2020, 2.0)}


def test_code_required_only_for_coded_territories(spark):
    rows = rc(spark, [None, None, None], status="x").collect()
    statuses = ["unassigned", "official", None]
    df = spark.createDataFrame([r.asDict() | {"iso_status": s} for r, s in zip(rows, statuses)], schemas.REST_COUNTRIES)
    out = cc.country_source_not_null(df, wb(spark, ["BRA"]), indicators(spark, [("GDP", "BRA", 2020, 1.0)])).collect()
    assert [(r["source_table"], r["column_name"], r["rows_failing"]) for r in out] == [
        ("rest_countries", "alpha_3", 1)]


def test_registry_row_without_a_code_belongs_to_the_registry(spark):
    recon = reconcile_countries(wb(spark, [None, "BRA"]).drop("is_aggregate", "ingested_at", "dt"),
                                stage_rest_countries(rc(spark, ["BRA", "ATA"])), crosswalk(spark, RULES))
    found = sorted(((r.country_key or "", r.match_status) for r in recon.collect()))
    assert found == [("", "so_world_bank"), ("ATA", "so_rest_countries"), ("BRA", "ambas")]


def test_shares_are_rounded_once(spark):
    from lakestrata.functions.scalar import percent_of
    rows = spark.createDataFrame([(179_899_999, 200_000_000), (1799, 2000), (1, 3), (0, 5), (1, 0), (None, 2)], "a long, b long")
    assert [r[0] for r in rows.select(percent_of("a", "b")).collect()] == [89.9, 90.0, 33.3, 0.0, None, None]
