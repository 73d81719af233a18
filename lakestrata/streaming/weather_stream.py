"""Streaming maintenance of the hourly and daily weather tables.

Raw readings arrive as a stream of Parquet files in any order and any batch
sizes. Each micro-batch is reduced to one reading per city-hour and merged
into the stored hourly table by keeping, per key, the greater of the stored
and the arriving reading (newest ingestion, then the same tie rule as the
batch build). That merge is commutative and idempotent, so a late reading
never replaces a newer one, and a micro-batch replayed after a restart
changes nothing: the checkpointed stream neither loses nor repeats rows.

The daily summary cannot be updated by adding deltas (a superseded reading
must stop counting), so each micro-batch recomputes the city-days it
touched from the merged hourly table and overwrites their partitions.
State lives in the stored tables, not in the stream's state store, so it
does not grow in executor memory and no watermark has to drop late rows.

Both streamed tables are partitioned by day and by a hash bucket of the
city, so a micro-batch of late readings from a few cities rewrites only
those cities' buckets of the days it touches, not whole days.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.windows import latest_by
from ..plans.weather.models import (DAILY_COLUMNS, DAILY_SCHEMA, HOURLY_COLUMNS, HOURLY_KEYS, HOURLY_SCHEMA,
                                    HOURLY_VERSION_ORDER, daily_rollup, hourly_from_staged, stage_weather_hourly)
from ..sources.schemas import WEATHER_HOURLY
from ..sources.sinks import read_table, write_partitioned
from ..utils import path_exists

#: Stored columns of the streamed hourly table: the hourly columns plus the
#: load partition, which breaks ties between equal ingestion times.
STREAM_HOURLY_COLUMNS = HOURLY_COLUMNS + ["dt"]
BUCKET = "city_bucket"
PARTITIONS = ["observed_date", BUCKET]
STREAM_HOURLY_SCHEMA = T.StructType([f for f in HOURLY_SCHEMA.fields if f.name != "observed_date"]
                                    + [T.StructField("dt", T.StringType()), HOURLY_SCHEMA["observed_date"],
                                       T.StructField(BUCKET, T.IntegerType())])
STREAM_DAILY_SCHEMA = T.StructType(list(DAILY_SCHEMA.fields) + [T.StructField(BUCKET, T.IntegerType())])


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the city's hash bucket (NULL city has a bucket too)."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("city"), F.lit(buckets)).cast("int"))


def _touched(df: DataFrame) -> list[str]:
    """The (day, bucket) partitions a batch covers, as ``day|bucket`` labels (a small list)."""
    label = F.concat_ws("|", F.col("observed_date").cast("string"), F.col(BUCKET).cast("string"))
    return [r[0] for r in df.select(label).distinct().collect()]


def _in_partitions(labels: list[str]):
    """Filter on partition columns only, so the scan reads just those partitions."""
    return F.concat_ws("|", F.col("observed_date").cast("string"), F.col(BUCKET).cast("string")).isin(labels)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings as a stream from a folder of Parquet files (or one named file)."""
    reader = spark.readStream.schema(WEATHER_HOURLY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = "://" not in path or path.startswith("file:")
    plain = path[len("file:"):] if path.startswith("file:") else path
    if local and os.path.isfile(plain):
        folder, name = os.path.split(plain)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace the (day, bucket) partitions present in ``df``; others keep their files.

    ``df`` may read the partitions it replaces: the new files are staged and
    swapped in only when the write commits.
    """
    write_partitioned(df, path, PARTITIONS, ["city"], dynamic=True)


def merge_latest(spark: SparkSession, batch_rows: DataFrame, hourly_path: str, buckets: int) -> list[str]:
    """Keep, per city-hour, the greater of the stored and the arriving reading.

    Rewrites only the (day, bucket) partitions the batch touches and returns
    their labels. The micro-batch's rows are persisted while they serve the
    partition list, the merge and the write, so they are computed once.
    """
    batch = with_bucket(batch_rows.select(*STREAM_HOURLY_COLUMNS), buckets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = _touched(batch)
        if not touched:
            return []
        if path_exists(spark, hourly_path):
            stored = read_table(spark, hourly_path, schema=STREAM_HOURLY_SCHEMA).where(_in_partitions(touched))
            candidates = stored.select(*STREAM_HOURLY_COLUMNS, BUCKET).unionByName(batch)
            merged = latest_by(candidates, HOURLY_KEYS, HOURLY_VERSION_ORDER,
                               columns=STREAM_HOURLY_COLUMNS + [BUCKET])
        else:
            merged = batch  # already one row per city-hour
        _overwrite_partitions(merged, hourly_path)
        return touched
    finally:
        batch.unpersist()


def _hourly_batch_rows(raw: DataFrame, codes: DataFrame) -> DataFrame:
    staged = stage_weather_hourly(raw)
    return hourly_from_staged(staged, codes, extra_columns=["dt"])


@dataclass
class WeatherStreamTables:
    """Where the streamed tables and the stream's checkpoint live.

    ``buckets`` is the number of city buckets per day partition: more
    buckets make late data rewrite less, at the cost of more, smaller files.
    """

    root: str
    buckets: int = 8

    @property
    def hourly(self) -> str:
        return f"{self.root}/silver/int_weather_hourly_stream"

    @property
    def daily(self) -> str:
        return f"{self.root}/gold/fct_weather_daily_stream"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoint"


def start_hourly_merge(spark: SparkSession, raw: DataFrame, codes: DataFrame, tables: WeatherStreamTables,
                       with_daily: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the hourly (and optionally the daily) table current.

    ``available_now`` processes everything available in checkpointed
    micro-batches and stops, as a scheduled run would; otherwise the stream
    keeps running.
    """
    codes = codes.cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _hourly_batch_rows(batch, codes)
        touched = merge_latest(spark, rows, tables.hourly, tables.buckets)
        if with_daily and touched:
            # Each (day, bucket) partition holds whole city-days, so recomputing
            # the touched partitions replaces exactly the affected daily rows.
            hourly = read_table(spark, tables.hourly, schema=STREAM_HOURLY_SCHEMA).where(_in_partitions(touched))
            daily = with_bucket(daily_rollup(hourly.select(*HOURLY_COLUMNS), codes), tables.buckets)
            _overwrite_partitions(daily, tables.daily)

    writer = raw.writeStream.foreachBatch(apply).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_stream_table(spark: SparkSession, tables: WeatherStreamTables) -> DataFrame:
    return read_table(spark, tables.hourly, schema=STREAM_HOURLY_SCHEMA).select(*HOURLY_COLUMNS)


def daily_stream_table(spark: SparkSession, tables: WeatherStreamTables) -> DataFrame:
    return read_table(spark, tables.daily, schema=STREAM_DAILY_SCHEMA).select(*DAILY_COLUMNS)
