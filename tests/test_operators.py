"""Generic operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions import scalar as fx
from lakestrata.operators import aggregations as agg
from lakestrata.operators import incremental as inc
from lakestrata.operators import joins as jn
from lakestrata.operators import projections as pr
from lakestrata.operators import quality as q
from lakestrata.operators import setops as so
from lakestrata.operators import windows as wn
from lakestrata.sources.readers import load_seed, publish_view, scan_source
from lakestrata.sources.schemas import COUNTRY_CODE_CROSSWALK, WEATHER_HOURLY
from lakestrata.sources.sinks import append_new_columns, read_table, replace_table, write_to_layer


def test_seed_csv_with_header_quotes_and_empty_fields(spark, tmp_path):
    path = tmp_path / "crosswalk.csv"
    # Made-up rules for the test.
    path.write_text('world_bank_iso3,rest_countries_alpha_3,reason\n'
                    'AAA,,"no equivalent, on purpose"\nBBB,CCC,renamed\nDDD,  ,blank target\n', encoding="utf-8")
    rows = load_seed(spark, str(path), COUNTRY_CODE_CROSSWALK, ["rest_countries_alpha_3"]).collect()
    assert [tuple(r) for r in rows] == [("AAA", None, "no equivalent, on purpose"), ("BBB", "CCC", "renamed"),
                                        ("DDD", None, "blank target")]


def test_view_and_layer_namespace(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    publish_view(df, "lakestrata_view_test")
    assert spark.sql("select v from lakestrata_view_test").first()[0] == "a"
    name = write_to_layer(spark, df, "gold", "layer_test", prefix="t_", location=str(tmp_path / "gold"))
    assert name == "`t_gold`.`layer_test`"
    assert spark.table("t_gold.layer_test").count() == 1


def test_scan_source_prunes_load_days_and_casts_declared_types(spark, tmp_path):
    rows = [("A", None, None, dt.datetime(2026, 1, d), None, None, None, None, 3, dt.datetime(2026, 1, d),
             f"2026-01-{d:02d}") for d in (1, 2, 3)]
    spark.createDataFrame(rows, WEATHER_HOURLY).withColumn("weather_code", F.col("weather_code").cast("int")) \
        .write.parquet(str(tmp_path / "raw"))
    df = scan_source(spark, str(tmp_path / "raw"), WEATHER_HOURLY, ("2026-01-02", "2026-01-02"))
    assert df.schema["weather_code"].dataType == T.LongType()
    assert [r["dt"] for r in df.collect()] == ["2026-01-02"]


def test_replace_and_append_new_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    grown = append_new_columns(read_table(spark, path), spark.createDataFrame([(2, "b", 1.5)], "k int, v string, x double"))
    assert sorted(map(tuple, grown.collect()), key=str) == [(1, "a", None), (2, "b", 1.5)]


def test_projections(spark):
    df = spark.createDataFrame([("1", True, "x"), (None, False, None), ("3", None, "z")], "a string, f boolean, c string")
    assert pr.standardize(df, [("a", "n", "int"), "c"]).dtypes == [("n", "int"), ("c", "string")]
    assert pr.drop_null_keys(df, ["a"]).count() == 2
    assert [r["a"] for r in pr.exclude_flagged(df, "f").collect()] == [None]
    assert pr.presence_flags(df, {"has_c": "c"}).where("has_c").count() == 2
    snap = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2), ("2026-01-02", 3)], "dt string, v int")
    assert sorted(r["v"] for r in pr.latest_snapshot(snap).collect()) == [2, 3]
    assert pr.latest_snapshot(snap.where("false")).count() == 0


def test_joins_keep_rows_and_null_keys(spark):
    facts = spark.createDataFrame([(1, "x"), (None, "y"), (9, "z")], "code int, v string")
    lookup = spark.createDataFrame([(1, "one")], "code int, name string")
    out = {r["v"]: r["name"] for r in jn.lookup_join(facts, lookup, "code").collect()}
    assert out == {"x": "one", "y": None, "z": None}
    assert [r["v"] for r in jn.restrict_to_members(facts, lookup, "code").collect()] == ["x"]
    left = spark.createDataFrame([("A", 1), (None, 2), ("B", 3)], "lk string, l int")
    right = spark.createDataFrame([("A", 10), ("C", 30)], "rk string, r int")
    rec = jn.reconcile_sources(left, right, "lk", "rk")
    got = sorted(((r["l"], r["r"], r["match_status"]) for r in rec.collect()), key=str)
    assert got == sorted([(None, 30, "right_only"), (1, 10, "both"), (2, None, "left_only"),
                          (3, None, "left_only")], key=str)
    assert jn.missing_keys(lookup, facts, "code").count() == 0


def test_crosswalk_three_states(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",)], "code string")
    rules = spark.createDataFrame([("B", " X ", "moved"), ("C", "", "none")], "wb string, target string, reason string")
    out = {r["code"]: (r["match_key"], r["has_crosswalk_rule"], r["crosswalk_reason"])
           for r in jn.apply_crosswalk(df, rules, "code", "wb", "target", "reason").collect()}
    assert out == {"A": ("A", False, None), "B": ("X", True, "moved"), "C": (None, True, "none")}


def test_period_grid_has_no_gaps_filled(spark):
    entities = spark.createDataFrame([("a",), ("b",)], "e string")
    periods = spark.createDataFrame([(2020,), (20250,), (20250,)], "year int")
    grid = jn.entity_period_grid(entities, periods, "year")
    assert sorted(map(tuple, grid.collect())) == [("a", 2020), ("a", 20250), ("b", 2020), ("b", 20250)]
    assert "CartesianProduct" not in grid._jdf.queryExecution().executedPlan().toString()
    assert jn.entity_period_grid(entities, periods.where("false"), "year").count() == 0
    with_null = periods.unionByName(spark.createDataFrame([(None,)], "year int"))
    assert sorted(map(tuple, jn.entity_period_grid(entities, with_null, "year").collect()), key=str) == sorted(
        [("a", 2020), ("a", 20250), ("a", None), ("b", 2020), ("b", 20250), ("b", None)], key=str)


def test_pivot_and_coverage(spark):
    long = spark.createDataFrame([("c1", 2020, "G.D", 1.0), ("c1", 2020, "G.D", 3.0), ("c1", 2020, "P", None),
                                  ("c2", 2020, "P", 5.0), ("c2", 2020, "X", 9.0)], "c string, y int, i string, v double")
    catalog = agg.collect_catalog(spark.createDataFrame([("P", "pop"), ("G.D", "gdp")], "i string, n string"), "i", "n")
    assert catalog == [("G.D", "gdp"), ("P", "pop")]
    wide = {r["c"]: (r["gdp"], r["pop"]) for r in agg.pivot_by_catalog(long, ["c", "y"], "i", "v", catalog).collect()}
    assert wide == {"c1": (3.0, None), "c2": (None, 5.0)}
    cov = agg.column_coverage(agg.pivot_by_catalog(long, ["c", "y"], "i", "v", catalog), ["y"],
                              {"G.D": "gdp", "P": "pop"}, "indicator")
    assert sorted(map(tuple, cov.collect())) == [(2020, "G.D", 2, 1), (2020, "P", 2, 1)]
    having = agg.group_having(long, ["c"], F.count("*"), "n", lambda c: c > 2)
    assert [r["c"] for r in having.collect()] == ["c1"]
    assert agg.high_water_value(long, "y") == 2020 and agg.high_water_value(long.where("false"), "y") is None


def test_latest_non_null_and_sorting_and_union(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, None), ("b", 1, 1.0), ("b", 1, 2.0)], "k string, p int, v double")
    assert sorted(map(tuple, wn.latest_non_null(df, "k", "v", "p").collect())) == [("a", 1, 5.0), ("b", 1, 2.0)]
    sorted_rows = so.sort_rows(spark.createDataFrame([(None,), ("b",), ("a",)], "x string"), [("x", "asc")]).collect()
    assert [r["x"] for r in sorted_rows] == [None, "a", "b"]
    desc_rows = so.sort_rows(spark.createDataFrame([(None,), ("b",), ("a",)], "x string"), [("x", "desc")]).collect()
    assert [r["x"] for r in desc_rows] == ["b", "a", None]
    u = so.union_all(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("x",)], "b string"))
    assert u.dtypes == [("a", "int"), ("b", "string")] and u.count() == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame([(10.0, 0.0, " x ", dt.date(2026, 1, 2), 2020)], "a double, z double, s string, d date, y int")
    r = df.select(
        fx.safe_ratio("a", "z").alias("ratio0"), fx.safe_ratio("a", F.lit(4.0)).alias("ratio"),
        fx.blank_to_null(F.lit("  ")).alias("blank"), fx.blank_to_null("s").alias("trimmed"),
        fx.percent_of(F.lit(1799), F.lit(2000)).alias("pct"), fx.percent_of(F.lit(1), F.lit(0)).alias("pct0"),
        fx.relative_difference(F.lit(126), F.lit(100)).alias("rel"),
        fx.count_non_null_columns(["a", F.lit(None)]).alias("n"), fx.shift_days("d", -3).alias("back"),
        fx.in_reference_window("y", 2026, 2, 5).alias("inside"), F.size(fx.date_spine("d", F.lit("2026-01-04"))).alias("span"),
        F.size(fx.date_spine(F.lit("2026-01-04"), "d")).alias("reversed"),
        fx.cast_types("d", "date_text").alias("iso"), fx.coalesce_preferred(F.lit(None), "s").alias("pref"),
        fx.classify([(F.col("a") > 100, "big"), (F.col("a") > 5, "mid")], "small").alias("cls"),
    ).first().asDict()
    assert r == {"ratio0": None, "ratio": 2.5, "blank": None, "trimmed": "x", "pct": 90.0, "pct0": None, "rel": 0.26,
                 "n": 1, "back": dt.date(2025, 12, 30), "inside": True, "span": 3, "reversed": 0, "iso": "2026-01-02",
                 "pref": " x ", "cls": "mid"}
    assert fx.reference_window(2026, 2, 5) == (2020, 2024)


def test_incremental_windows(spark):
    df = spark.createDataFrame([(f"2026-01-{d:02d}",) for d in range(1, 11)], "dt string")
    assert inc.backfill_window(df, "dt", "2026-01-03").count() == 1
    assert inc.backfill_window(df, "dt", "2026-01-03", "2026-01-05").count() == 3
    assert inc.lookback_window(df, "dt", dt.date(2026, 1, 10), 3, as_text=True).count() == 4
    assert inc.lookback_window(df, "dt", None, 3, as_text=True).count() == 10


def test_generic_checks_and_report(spark):
    child = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,)], "k int")
    assert q.check_not_null(child, "v").count() == 1
    assert q.check_not_null(child, "v", F.col("k") == 2).count() == 1
    assert [tuple(r) for r in q.check_unique(child, "k").collect()] == [(2, 2)]
    assert sorted(tuple(r) for r in q.check_accepted_values(child, "v", ["a"]).collect()) == [("b", 1), ("c", 1)]
    assert q.check_relationships(child, "k", parent, "k").count() == 2
    checks = [q.Check("nn", "child", lambda: q.check_not_null(child, "v")),
              q.Check("warned", "child", lambda: q.check_unique(child, "k"), q.WARN),
              q.RowChecks("child", lambda: child, lambda: {"k_null": F.col("k").isNull(), "k_big": F.col("k") > 5})]
    report = {r["check_name"]: (r["failures"], r["outcome"]) for r in q.quality_report(spark, checks).collect()}
    assert report == {"nn": (1, "error"), "warned": (1, "warn"), "k_null": (1, "error"), "k_big": (0, "pass")}
    assert q.build_failed([("x", "r", "error", 1, "error")]) and not q.build_failed([("x", "r", "warn", 1, "warn")])


def test_dedup_latest_is_a_map_side_combined_aggregate(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b")], "key string, version int, v string")
    out = wn.dedup_latest(df, ["key"], "version")
    assert [tuple(r) for r in out.collect()] == [("k", 2, "b")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
