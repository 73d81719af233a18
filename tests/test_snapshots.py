"""Changes between snapshots, on made-up rows."""

from __future__ import annotations

from lakestrata.operators.snapshots import snapshot_changes


def test_snapshot_changes(spark):
    nan = float("nan")
    rows = [("gone", 1.0, ["x"], "1", "d2"), ("same", nan, None, "1", "d2"), ("same", nan, None, "1", "d2"), ("list", 1.0, ["x", "y"], "1", "d2"),
            ("both", None, [None], "1", "d2"), (None, 1.0, None, "1", "d2"), ("old", 1.0, None, "1", "d1"),
            ("same", nan, None, "2", "d3"), ("list", 1.0, ["y", "x"], "2", "d3"), ("both", 0.0, None, "2", "d3"), ("new", 1.0, None, "2", "d3")]
    df = spark.createDataFrame(rows, "code string, v double, l array<string>, ingested_at string, dt string")
    got = {r[0]: tuple(r)[1:] for r in snapshot_changes(df, "code").collect()}
    assert got == {"gone": ("removed", [], "d2", "d3"), "new": ("added", [], "d2", "d3"), "list": ("changed", ["l"], "d2", "d3"),
                   "both": ("changed", ["v", "l"], "d2", "d3")}
    assert snapshot_changes(df.where("dt = 'd1'"), "code").count() == 0 == snapshot_changes(df.where("false"), "code").count()
