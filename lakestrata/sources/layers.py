"""Publishing tables and views in the catalog, layer by layer.

Each layer is a namespace, with a common prefix, at a location of its own. A
table is published by writing a new version folder and then pointing the
catalog to it: one change of metadata, before which readers see the old table
and after which they see the new one. Views store no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .sinks import write_partitioned
from .table_folders import new_version


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


@dataclass(frozen=True)
class Layers:
    """Namespaces ``prefix + layer``, each at ``<root>/<prefix><layer>``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def namespace(self, layer: str) -> str:
        """The layer's namespace, created on first use."""
        name = f"{self.prefix}{layer}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{self.root}/{name}'")
        return name

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{self.prefix}{layer}`.`{name}`")

    def publish_table(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = ()) -> None:
        """Replace table ``name`` of a layer by ``df``, atomically; ``df`` may read the old table.

        New columns are added to the table; a column that ``df`` lacks reads as
        NULL. A column can't change its type: publish it under another name.
        """
        namespace = self.namespace(layer)
        table, folder = f"`{namespace}`.`{name}`", new_version(f"{self.root}/{namespace}/{name}")
        known = self.spark.table(table).schema if self.spark.catalog.tableExists(table) else None
        added = [f for f in df.schema if known is not None and f.name not in known.names]
        if changed := [f.name for f in df.schema if known is not None and f not in added
                       and known[f.name].dataType.simpleString() != f.dataType.simpleString()]:
            raise ValueError(f"{table}: columns of another type: {', '.join(changed)}")
        write_partitioned(df, folder, partition_by, cluster_by)
        if known is None:
            # Partitions are found by listing folders, so a new location needs no list of them in the catalog.
            setting = "spark.sql.hive.manageFilesourcePartitions"
            before = self.spark.conf.get(setting)
            self.spark.conf.set(setting, "false")
            try:
                days = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
                self.spark.sql(f"CREATE TABLE {table} ({_columns(df.schema)}) USING parquet{days} LOCATION '{folder}'")
            finally:
                self.spark.conf.set(setting, before)
            return
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns(T.StructType(added))})")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(table)

    def publish_view(self, query: str, layer: str, name: str) -> None:
        """Create or replace a lasting view over ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace(layer)}`.`{name}` AS {query}")


def raw_files(path: str, schema: T.StructType) -> str:
    """A subquery over the Parquet files at ``path`` with the declared types, for use in a view."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    return f"(SELECT {columns} FROM parquet.`{path}`)"
