"""Catalog layers: atomic replacement, lasting views, and the whole publication beside the jobs' own rows."""

from __future__ import annotations

import pytest
import support
from pyspark.sql import functions as F

from lakestrata.plans import publishing
from lakestrata.plans.countries import jobs as countries
from lakestrata.plans.weather import jobs as weather
from lakestrata.sources.layers import Layers
from lakestrata.sources.sinks import read_table, replace_table


def failing(df):
    return df.withColumn("v", F.when(F.col("k") > 5, F.raise_error("made-up failure").cast("string")).otherwise(F.col("v")))


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    layers, rows = Layers(spark, str(tmp_path), "atomic_"), spark.createDataFrame([(k, "a") for k in range(9)], "k int, v string")
    path = str(tmp_path / "by_path")
    layers.publish_table(rows, "gold", "t")
    replace_table(rows, path)
    for write in (lambda df: layers.publish_table(df, "gold", "t"), lambda df: replace_table(df, path)):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing(rows))
    assert layers.read("gold", "t").count() == 9 == read_table(spark, path).count()
    # A table can be replaced from its own rows, and can gain a column.
    layers.publish_table(layers.read("gold", "t").where("k < 3").withColumn("n", F.lit(1)), "gold", "t")
    replace_table(read_table(spark, path).where("k < 3"), path)
    assert sorted(map(tuple, layers.read("gold", "t").collect())) == [(k, "a", 1) for k in range(3)]
    assert read_table(spark, path).count() == 3
    with pytest.raises(ValueError, match="another type: k"):
        layers.publish_table(rows.withColumn("k", F.lit("x")), "gold", "t")


def test_partitioned_tables_follow_their_location(spark, tmp_path):
    layers = Layers(spark, str(tmp_path), "parts_")
    for last in (3, 2):
        layers.publish_table(spark.range(last).select(F.lit("x").alias("v"), F.col("id").alias("day")), "silver", "t", ["day"], ["v"])
        assert sorted(map(tuple, layers.read("silver", "t").collect())) == [("x", d) for d in range(last)]


def test_published_relations_hold_the_rows_of_their_jobs(spark, sf0001):
    first = publishing.publish_lakehouse_layers(spark, sf0001, "test_").collect()
    assert len(first) == 15 and {r.kind for r in first if r.relation.startswith("stg_")} == {"view"}
    assert sorted(publishing.publish_lakehouse_layers(spark, sf0001, "test_").collect()) == sorted(first)
    jobs = {"weather_hourly": weather.weather_hourly_first_build, "weather_daily": weather.weather_daily_first_build}
    for r in first:
        job = jobs.get(r.relation) or getattr(weather, r.relation, None) or getattr(countries, r.relation, None)
        if job:
            want = job(spark, sf0001)
            got, want = support.spark_rows(spark.table(f"{r.namespace}.{r.relation}").select(want.columns)), support.spark_rows(want)
            assert got == want and len(got) == r.row_count, r.relation


def test_one_failure_stops_only_what_is_built_on_it(spark, tmp_path):
    relation = publishing.Relation
    done = publishing.publish(Layers(spark, str(tmp_path), "stop_"), [
        relation("silver", "bad", lambda: "SELECT nothing FROM nowhere"), relation("gold", "above", lambda: spark.range(1), ("bad",)),
        relation("gold", "top", lambda: spark.range(1), ("above",)), relation("gold", "other", lambda: spark.range(4))])
    assert done == [("stop_gold", "other", "table", 4)]
