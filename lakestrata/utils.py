"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources.table_folders import input_bytes


def all_not_null(cols: Iterable[str | Column]) -> Column:
    """True when every one of ``cols`` has a value."""
    conds = [(F.col(c) if isinstance(c, str) else c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored Parquet table exists at ``path``.

    A placeholder schema is given so the check only resolves the path; no
    file footer is read.
    """
    try:
        spark.read.schema("__probe INT").parquet(path)
        return True
    except AnalysisException:
        return False


#: Parquet bytes for one task of :func:`place_rows`: some 300,000 readings, so that even a merge of a few days keeps many cores busy.
TASK_BYTES = 4_000_000
#: With more partitions than this, Spark also sorts the rows before a shuffle, and spills them there.
MOST_UNSORTED = 200

#: Column that splits the rows of a partition into parts by their first key, so that a large one isn't left to one task.
SPREAD = "__spread"


def place_rows(df: DataFrame, partition_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` so that equal ``keys`` meet and each partition of a stored table lies in few tasks.

    What is grouped by ``partition_by``, ``keys`` and ``SPREAD`` afterwards,
    and then written by partition, needs no further shuffle. In this order it
    needs no second sort either, as the groups come out in the order of the files.

    There are enough tasks for each to sort its rows in memory, by the size of
    the files read, even if the session shuffles into fewer partitions. If it
    shuffles into more than :data:`MOST_UNSORTED`, larger tables keep to that number.
    """
    tasks, session = min(MOST_UNSORTED, input_bytes(df) // TASK_BYTES), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn(SPREAD, F.pmod(F.hash(keys[0]), F.lit(max(8, tasks // 8))))
    count = max(tasks, min(session, MOST_UNSORTED) if tasks >= 8 else session)
    # Spark joins small partitions only if their number is its own.
    return placed.repartition(*([count] if count != session else []), *partition_by, SPREAD)
