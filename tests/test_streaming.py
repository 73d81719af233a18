"""Streaming maintenance: arrival order, batch sizes and restarts do not change the result."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from lakestrata.plans.weather.models import daily_rollup, hourly_from_staged, stage_weather_hourly
from lakestrata.sources import schemas
from lakestrata.streaming.weather_stream import (WeatherStreamTables, daily_stream_table, hourly_stream_table,
                                                 read_raw_stream, start_hourly_merge)

D = dt.datetime


def _rows():
    """Re-ingested readings of two cities (and a NULL city) over three days, some late, some tied."""
    rows = []
    for day in (1, 2, 3):
        for hour in (0, 5):
            for city in ("A", "B", None):
                for version, delay in enumerate((1, 30, 80)):
                    ingested = D(2026, 1, day, hour) + dt.timedelta(hours=delay)
                    rows.append((city, -1.0, -2.0, D(2026, 1, day, hour), 10.0 + day + version, 50.0, 0.0,
                                 float(version), 0 if version else 80, ingested, ingested.date().isoformat()))
    rows.append(("A", -1.0, -2.0, None, 1.0, 1.0, 1.0, 1.0, 0, D(2026, 1, 9), "2026-01-09"))
    return rows


def _write_files(spark, folder, rows, newest_first=True):
    """One Parquet file per load day, written newest day first so the stream sees late data last."""
    os.makedirs(folder, exist_ok=True)
    by_dt = {}
    for r in rows:
        by_dt.setdefault(r[-1], []).append(r)
    for d in sorted(by_dt, reverse=newest_first):
        spark.createDataFrame(by_dt[d], schemas.WEATHER_HOURLY).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/dt_{d}")
        time.sleep(0.05)
    return sorted(by_dt, reverse=newest_first)


def _codes(spark):
    return spark.createDataFrame([(0, "Clear"), (80, "Showers")], schemas.WEATHER_CODES)


def _expected(spark, rows):
    staged = stage_weather_hourly(spark.createDataFrame(rows, schemas.WEATHER_HOURLY))
    hourly = hourly_from_staged(staged, _codes(spark))
    return hourly, daily_rollup(hourly, _codes(spark))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _run(spark, folder, tables):
    raw = read_raw_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    start_hourly_merge(spark, raw, _codes(spark), tables, with_daily=True).awaitTermination()


def test_out_of_order_micro_batches_equal_the_batch_build(spark, tmp_path):
    rows = _rows()
    _write_files(spark, str(tmp_path / "raw"), rows)
    tables = WeatherStreamTables(str(tmp_path / "tables"))
    _run(spark, str(tmp_path / "raw"), tables)
    hourly, daily = _expected(spark, rows)
    assert _sorted(hourly_stream_table(spark, tables)) == _sorted(hourly)
    assert _sorted(daily_stream_table(spark, tables)) == _sorted(daily)


def test_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    rows = _rows()
    days = sorted({r[-1] for r in rows})
    first = [r for r in rows if r[-1] in days[::2]]
    rest = [r for r in rows if r[-1] not in days[::2]]
    raw_dir = str(tmp_path / "raw")
    tables = WeatherStreamTables(str(tmp_path / "tables"))
    _write_files(spark, raw_dir, first)
    _run(spark, raw_dir, tables)
    _write_files(spark, raw_dir, rest)
    _run(spark, raw_dir, tables)
    hourly, daily = _expected(spark, rows)
    assert _sorted(hourly_stream_table(spark, tables)) == _sorted(hourly)
    assert _sorted(daily_stream_table(spark, tables)) == _sorted(daily)
    # Nothing new: another run changes nothing.
    _run(spark, raw_dir, tables)
    assert _sorted(daily_stream_table(spark, tables)) == _sorted(daily)


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                out.setdefault(os.path.relpath(folder, root), set()).add(n)
    return out


def test_late_reading_rewrites_only_its_city_bucket_of_that_day(spark, tmp_path):
    rows = _rows()
    raw_dir = str(tmp_path / "raw")
    tables = WeatherStreamTables(str(tmp_path / "tables"), buckets=8)
    _write_files(spark, raw_dir, rows)
    _run(spark, raw_dir, tables)
    before = _files(tables.hourly)
    # A made-up late re-reading of city A for day 1, loaded days later.
    late = [("A", -1.0, -2.0, D(2026, 1, 1, 0), 42.0, 50.0, 0.0, 9.0, 0, D(2026, 1, 12, 6), "2026-01-12")]
    _write_files(spark, raw_dir, late)
    _run(spark, raw_dir, tables)
    after = _files(tables.hourly)
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit("A")), F.lit(8))).first()[0]
    assert changed == {f"observed_date=2026-01-01/city_bucket={bucket}"}
    hourly, daily = _expected(spark, rows + late)
    assert _sorted(hourly_stream_table(spark, tables)) == _sorted(hourly)
    assert _sorted(daily_stream_table(spark, tables)) == _sorted(daily)
