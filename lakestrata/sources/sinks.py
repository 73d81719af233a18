"""Writing model tables: whole replacement, day-partitioned layout and keyed upserts.

Tables are Parquet folders addressed by path (see :mod:`.table_folders`). A
whole replacement writes a new version beside the old one. Plain Parquet has no
MERGE, so a keyed upsert reads only the partitions that the batch touches,
lets one aggregate choose between the stored and the new row of each key, and
overwrites just those partitions. Others keep their files.

Reading and overwriting the same partitions in one job is safe: a dynamic
overwrite writes new files to a staging folder and swaps the partition
folders only when the job commits, so until then every task (and every
retry after a lost executor) reads the old files. A rerun after a failed job
gives the same result, because the merge of a batch into a table that
already holds it is the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import latest_by
from ..session import new_run_folder
from ..utils import SPREAD, all_not_null, place_rows
from .table_folders import current_folder, load_columns, new_version, save_columns


#: Marks stored rows that an upsert added although their key holds a NULL.
KEYLESS = "added_without_key"


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table back; rows written before a column was added hold NULL in it.

    The columns come from ``schema`` or from what the table has noted, so no
    file is opened to find them; a table without either is inferred.
    ``columns`` fixes the output order.
    """
    folder = current_folder(spark, path) or path
    schema = schema or load_columns(spark, folder)
    df = spark.read.schema(schema).parquet(folder) if schema else spark.read.option("mergeSchema", "true").parquet(folder)
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns],
                       *[c for c in df.columns if c not in columns])
    return df


def store_once(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared folder, as compressed Parquet, and read it back; Spark then knows its size."""
    path = f"{new_run_folder(df.sparkSession, 'batch')}/batch"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str] = (),
                      dynamic: bool = False, watch: Callable[[DataFrame], DataFrame] | None = None, placed: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, sorted by ``cluster_by`` within each file.

    Without clustering, every task of a hash-partitioned plan holds rows of
    every day and writes one small file per day: tasks x days files. Here the
    rows are rebalanced by the partition columns: one shuffle, after which
    adaptive execution splits large days and joins small ones by their size.
    ``dynamic`` replaces just the partitions present in ``df``. ``watch``
    takes the rows after that shuffle, to count them on their way. Rows that
    :func:`place_rows` has shuffled already are ``placed`` and stay where they are.
    """
    days = [F.col(c) for c in partition_by]
    if cluster_by and not placed:
        df = df.hint("rebalance", *days)
    if watch:
        df = watch(df)
    if cluster_by:
        df = df.sortWithinPartitions(*days, *cluster_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
                  watch: Callable[[DataFrame], DataFrame] | None = None, placed: bool = False) -> DataFrame:
    """Replace a whole table by ``df``, atomically, and read it back.

    The rows go to a new version folder, which readers take once it is
    complete; so ``df`` may read the table that it replaces, and a failed write
    changes nothing. With ``partition_by`` and ``cluster_by`` the rows are
    rebalanced by day before the write (see :func:`write_partitioned`, also for ``watch`` and ``placed``).
    """
    folder = new_version(path)
    write_partitioned(df, folder, partition_by, cluster_by if partition_by else (), watch=watch, placed=placed)
    save_columns(df.sparkSession, folder, T.StructType([T.StructField(f.name, f.dataType) for f in df.schema]))
    return read_table(df.sparkSession, path, columns=df.columns)


def write_day_partitioned(df: DataFrame, path: str, day_col: str = "observed_date",
                          cluster_by: Sequence[str] = (),
                          watch: Callable[[DataFrame], DataFrame] | None = None, placed: bool = False) -> DataFrame:
    """Replace a whole table laid out by day, one folder per ``day_col`` value."""
    return replace_table(df, path, partition_by=[day_col], cluster_by=cluster_by, watch=watch, placed=placed)


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch into a table shape: new batch columns join, NULL in old rows.

    No column of the target is dropped; a column only the target has is NULL
    in batch rows.
    """
    return target.unionByName(batch, allowMissingColumns=True)


def merge_upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_col: str, columns: Sequence[str] | None = None,
                 latest: Sequence[str] = (), unstored: Sequence[str] = ()) -> DataFrame:
    """Upsert ``batch`` into the day-partitioned table at ``path``.

    The batch holds each key once, or its row greatest on the columns
    ``latest`` counts; those also named in ``unstored`` only order the rows. Its
    days say which partitions to read and rewrite. A batch of single rows is
    computed once and stored in the shared folder. One with ``latest`` is read
    twice, for its days and for its rows, and is shuffled only with the stored
    rows, so it should be a plain scan. A stored row gives way to the batch
    row with its key, even to an older one; other batch rows are added; nothing
    is deleted. A NULL in a key equals nothing, so such rows are added; they
    are marked in the stored column ``KEYLESS``, and a later batch that brings
    the same key again replaces the marked rows, so a rerun changes nothing.
    The key must determine ``partition_col``. New batch columns are added to
    the table; columns that only the table has keep their values, also in
    replaced rows.

    Returns the stored table read back.
    """
    folder = current_folder(spark, path)
    if folder is None:
        if latest:
            batch = latest_by(batch, keys, latest).drop(*unstored)
        written = replace_table(batch, path, partition_by=[partition_col], cluster_by=keys)
        return written.select(*columns) if columns else written
    target, batch = read_table(spark, path), batch if latest else store_once(batch)
    days = [r[0] for r in batch.select(partition_col).distinct().collect() if r[0] is not None]
    visible = [c for c in target.columns if c not in (partition_col, KEYLESS)] + [partition_col]
    visible += [c for c in batch.columns if c not in visible and c not in unstored]
    if days:
        keyless, marked = ~all_not_null(keys), F.coalesce(F.col(KEYLESS), F.lit(False))
        old = target.where(F.col(partition_col).isin(days)).withColumn("__new", F.lit(False))
        new = batch.where(F.col(partition_col).isin(days) | F.col(partition_col).isNull()).withColumns({KEYLESS: F.when(keyless, F.lit(True)), "__new": F.lit(True)})
        rows = append_new_columns(old, new)
        # Stored rows with a NULL in their key form groups of their own and stay, unless an upsert added them.
        alone = F.when(~F.col("__new") & keyless & ~marked, F.monotonically_increasing_id())
        carried = [c for c in target.columns if c not in batch.columns and c != KEYLESS]
        groups = list(dict.fromkeys([partition_col, *keys, SPREAD]))
        same_key = Window.partitionBy(*groups, "__alone")
        newest_first = same_key.orderBy(*[F.desc(c) for c in ["__new", *latest]])
        kept = {c: F.first(c, ignorenulls=True).over(same_key) for c in carried}
        merged = (place_rows(rows.withColumn("__alone", alone), [partition_col], keys)
                  .withColumns(kept | {"__place": F.row_number().over(newest_first)})
                  .where("__place = 1").select(*visible, KEYLESS))
        write_partitioned(merged, folder, [partition_col], keys, dynamic=True, placed=True)
        if set(merged.columns) != set(target.columns):
            save_columns(spark, folder, merged.schema)
    return read_table(spark, path).select(*(columns or visible))


def write_to_layer(spark: SparkSession, df: DataFrame, layer: str | None, name: str,
                   prefix: str = "", location: str | None = None) -> str:
    """Save ``df`` as table ``name`` in namespace ``prefix + layer``.

    Without a layer the table goes to the session's current namespace. The
    namespace is created on first use, at ``location`` when given.
    """
    if layer:
        namespace = f"{prefix}{layer}"
        ddl = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
        if location:
            ddl += f" LOCATION '{location}'"
        spark.sql(ddl)
        full_name = f"`{namespace}`.`{name}`"
    else:
        full_name = f"`{name}`"
    df.write.mode("overwrite").saveAsTable(full_name)
    return full_name
