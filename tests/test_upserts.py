"""Keyed upserts: columns a table has gained, and keys that hold a NULL."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from lakestrata.sources.sinks import merge_upsert, replace_table

SCHEMA = (T.StructType().add("city", T.StringType()).add("hour", T.IntegerType()).add("warmth", T.DoubleType())
          .add("day", T.StringType()))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_gained_column_survives_ordinary_runs(spark):
    path = tempfile.mkdtemp(prefix="grown-") + "/t"
    replace_table(spark.createDataFrame([("A", 1, 1.0, "d1"), ("A", 2, 2.0, "d1")], SCHEMA), path, ["day"])
    grown = spark.createDataFrame([("A", 1, 1.5, "d1", 9.0), ("B", 1, 3.0, "d1", 8.0)], "city string, hour int, warmth double, day string, felt double")
    merge_upsert(spark, path, grown, ["city", "hour"], "day")
    plain = spark.createDataFrame([("A", 1, 1.7, "d1"), ("C", 1, 4.0, "d1")], SCHEMA)
    for _ in range(2):
        merge_upsert(spark, path, plain, ["city", "hour"], "day", columns=SCHEMA.names)
    got = merge_upsert(spark, path, plain, ["city", "hour"], "day").select("city", "hour", "warmth", "felt")
    assert _rows(got) == sorted([("A", 1, 1.7, 9.0), ("A", 2, 2.0, None), ("B", 1, 3.0, 8.0), ("C", 1, 4.0, None)], key=str)


def test_reruns_add_no_rows_for_missing_keys(spark):
    path = tempfile.mkdtemp(prefix="keyless-") + "/t"
    replace_table(spark.createDataFrame([(None, 1, 1.0, "d1"), ("A", 1, 2.0, "d1")], SCHEMA), path, ["day"])
    batch = spark.createDataFrame([(None, 1, 1.0, "d1"), (None, 2, 5.0, "d1"), ("A", 1, 3.0, "d1")], SCHEMA)
    runs = [_rows(merge_upsert(spark, path, batch, ["city", "hour"], "day", columns=SCHEMA.names)) for _ in range(3)]
    assert runs[0] == runs[1] == runs[2]
    assert runs[0] == sorted([(None, 1, 1.0, "d1"), (None, 1, 1.0, "d1"), (None, 2, 5.0, "d1"), ("A", 1, 3.0, "d1")], key=str)


def test_a_batch_with_several_versions_of_a_key_stores_the_latest(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    replace_table(spark.createDataFrame([("A", 1, 9.0, "d1"), ("A", 2, 2.0, "d1"), ("A", 1, 7.0, "d2")], SCHEMA), path, ["day"])
    batch = spark.createDataFrame([("A", 1, 1.0, "d1", 5), ("A", 1, 3.0, "d1", 4), (None, 1, 1.0, "d1", 1), (None, 1, 2.0, "d1", 2)],
                                  "city string, hour int, warmth double, day string, loaded int")
    for _ in range(2):
        got = merge_upsert(spark, path, batch, ["city", "hour"], "day", latest=["loaded", "warmth"], unstored=["loaded"])
    assert got.columns == SCHEMA.names
    assert _rows(got) == sorted([("A", 1, 1.0, "d1"), ("A", 2, 2.0, "d1"), ("A", 1, 7.0, "d2"), (None, 1, 2.0, "d1")], key=str)
