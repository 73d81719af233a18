"""What the folders of a stored table tell without opening its data files.

A table that is replaced whole gets a new version folder each time::

    <table>/version-<time>-<id>/observed_date=2026-05-01/part-….parquet
                               /_SUCCESS
                               /_columns.json

Spark writes ``_SUCCESS`` last, so readers take the newest version that has
one: until a write is complete, and if it fails, they see the old table.
Earlier versions stay for readers that still use them. Partition values come
from folder names and the columns from ``_columns.json``.
"""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION, _COLUMNS = "version-", "_columns.json"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``: works for every storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, path: str) -> list[str]:
    files, place = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def input_bytes(df: DataFrame) -> int:
    """Size of the files under ``df``, whole ones even if it reads only parts; 0 for rows from elsewhere."""
    jvm = df.sparkSession.sparkContext._jvm
    found = (_file_system(df.sparkSession, jvm.java.net.URI(f)) for f in df.inputFiles())
    return sum(files.getFileStatus(place).getLen() for files, place in found)


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table now; None if it was never written.

    A folder of plain Parquet files or partitions is a table of its own.
    """
    path, names = path.rstrip("/"), _names(spark, path)
    versions = sorted((n for n in names if n.startswith(_VERSION)), reverse=True)
    for version in versions:
        files, done = _file_system(spark, f"{path}/{version}/_SUCCESS")
        if files.exists(done):
            return f"{path}/{version}"
    return path if any(n[0] not in "._" for n in names if n not in versions) else None


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Sorted values of the first-level partition ``column``, as text; the NULL partition is left out."""
    start = f"{column}="
    found = (unquote(n[len(start):]) for n in _names(spark, folder) if n.startswith(start))
    return sorted(v for v in found if v != "__HIVE_DEFAULT_PARTITION__")


def save_columns(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Note a table's columns beside its data."""
    files, place = _file_system(spark, f"{folder}/{_COLUMNS}")
    out = files.create(place, True)
    try:
        out.write(bytearray(schema.json().encode()))
    finally:
        out.close()


def load_columns(spark: SparkSession, folder: str) -> T.StructType | None:
    """The columns noted by :func:`save_columns`, if any."""
    files, place = _file_system(spark, f"{folder}/{_COLUMNS}")
    if not files.exists(place):
        return None
    opened = files.open(place)
    try:
        return T.StructType.fromJson(json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")))
    finally:
        opened.close()
