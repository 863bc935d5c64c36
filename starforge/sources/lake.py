"""Layered table storage: bronze, silver and gold tables as Parquet folders.

A ``Lake`` is a root folder on shared storage with one sub-folder per layer and
one table per name. Each write replaces the whole table (reruns never accumulate),
keeps stored columns the new rows lack (schema merge) and reports the row count.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .files import folder_names, path_exists

LOG = logging.getLogger("starforge.lake")


class SchemaConflictError(ValueError):
    """A column exists in the stored table and in the new rows with different types."""


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return configured.rstrip("/")


def merged_columns(stored: StructType | None, incoming: StructType) -> list[tuple[str, object]]:
    """Output columns of a schema-merging overwrite: stored ones first, then new ones.

    Raises ``SchemaConflictError`` when a shared column changes type.
    """
    if stored is None:
        return [(f.name, f.dataType) for f in incoming.fields]
    new = {f.name: f.dataType for f in incoming.fields}
    out = []
    for f in stored.fields:
        if f.name in new and new[f.name] != f.dataType:
            raise SchemaConflictError(
                f"column {f.name!r} is stored as {f.dataType.simpleString()} "
                f"but the new rows have {new[f.name].simpleString()}"
            )
        out.append((f.name, f.dataType))
    known = {f.name for f in stored.fields}
    out.extend((f.name, f.dataType) for f in incoming.fields if f.name not in known)
    return out


def align_to(df: DataFrame, columns: list[tuple[str, object]]) -> DataFrame:
    """Select ``columns`` from ``df``; the ones it lacks are typed nulls."""
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in columns])


class Lake:
    """Bronze, silver and gold tables under one root folder.

    A write puts the rows in a new folder of the table, which counts from the moment it is
    whole: readers see the old table or the new one, never a part, and a write that fails
    leaves the table as it was. The rows it replaces are then cleared from storage.

    With a ``database``, every table is also registered in the session's catalog, so that
    SQL can name it: ``SELECT ... FROM <database>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet", database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format
        self.database = database
        self.row_counts: dict[str, int] = {}
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/catalog'")

    @classmethod
    def in_work_dir(cls, spark: SparkSession, name: str | None = None, database: str | None = None) -> Lake:
        """A lake in the shared work folder; a fresh one per call unless ``name`` is given."""
        return cls(spark, f"{shared_work_dir(spark)}/starforge-lake/{name or uuid.uuid4().hex}", database=database)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        """Folders of the table's complete versions, the current one last."""
        folders = [f"{self.path(layer, table)}/{name}" for name in folder_names(self.spark, self.path(layer, table))]
        return [folder for folder in folders if path_exists(self.spark, f"{folder}/_SUCCESS")]

    def read(self, layer: str, table: str) -> DataFrame:
        """Scan a stored table of a layer."""
        stored = self.versions(layer, table)
        if not stored:
            raise FileNotFoundError(f"no table {table} in {self.root}/{layer}")
        return self.spark.read.format(self.table_format).load(stored[-1])

    def stored_schema(self, layer: str, table: str) -> StructType | None:
        """Schema of the stored table, or None if there is none yet."""
        return self.read(layer, table).schema if self.versions(layer, table) else None

    def overwrite(self, df: DataFrame, layer: str, table: str, merge_schema: bool = True,
                  partition_by: list[str] | None = None) -> int:
        """Replace every row of a table; return the number of rows written.

        With ``merge_schema`` the stored columns are kept, in stored order and null
        when the new rows lack them, and new columns are appended. The new rows may
        be computed from the table that they replace.
        """
        replaced = self.versions(layer, table)
        if merge_schema:
            df = align_to(df, merged_columns(self.stored_schema(layer, table), df.schema))
        names = folder_names(self.spark, self.path(layer, table))
        number = int(names[-1].split("-")[0][1:]) + 1 if names else 1
        folder = f"{self.path(layer, table)}/v{number:08}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.table_format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        if partition_by and not folder_names(self.spark, folder):
            # Without rows there is no partition, and no file that tells the columns.
            self.spark.createDataFrame([], df.schema).write.format(self.table_format).mode("append").save(folder)
        self._name(folder, table)
        for old in replaced:
            self._clear(old, df.schema)
        # Counting the stored table reads no column data, only file metadata. (An
        # Observation on the write would count for free, but it leaves the session
        # unserialisable for Spark ML models trained later in the same session.)
        rows = self.spark.read.format(self.table_format).load(folder).count()
        self.row_counts[f"{layer}.{table}"] = rows
        LOG.info("wrote %d rows to %s.%s", rows, layer, table)
        return rows

    def clear_replaced(self, layer: str, table: str) -> None:
        """Clear all stored rows but the current ones, also those that a write which was cut short left.

        Run it while nothing else writes to the table.
        """
        current = self.versions(layer, table)[-1]
        for name in folder_names(self.spark, self.path(layer, table)):
            if f"{self.path(layer, table)}/{name}" != current:
                self._clear(f"{self.path(layer, table)}/{name}", self.read(layer, table).schema)

    def _clear(self, folder: str, schema: StructType) -> None:
        """Leave a version without rows and without the mark of a complete one."""
        stored = self.spark.read.schema(schema).format(self.table_format).load(folder)
        if path_exists(self.spark, f"{folder}/_temporary") or not stored.isEmpty():
            empty = self.spark.createDataFrame([], schema).write.format(self.table_format).mode("overwrite")
            empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(folder)

    def _name(self, folder: str, table: str) -> None:
        """Let the table's name in the catalog stand for the version in ``folder``."""
        if self.database:
            self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{table}`")
            self.spark.catalog.createTable(f"`{self.database}`.`{table}`", folder, self.table_format)

    def sql(self, query: str) -> DataFrame:
        """Run SQL in which the lake's tables go by their names alone. Needs a ``database``."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def write_query(self, query: str, layer: str, table: str) -> int:
        """Create or replace a table, its columns included, from SQL over the lake's tables."""
        return self.overwrite(self.sql(query), layer, table, merge_schema=False)
