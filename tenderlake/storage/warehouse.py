"""The warehouse: a folder of Parquet tables, registered along with their views in the Spark catalog."""

import zlib

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.columns import quoted, sql_text
from tenderlake.storage.folders import Folder
from tenderlake.storage.monthly import PARTITION_COLUMNS, repartition_by_month
from tenderlake.storage.versions import VersionLayout, VersionedTable


class Warehouse:
    """Manages the tables under ``folder``.

    With a ``database``, tables and views are registered in that catalog database for dashboards and other
    sessions to query. Otherwise they are session-scoped temporary views. See ``Table`` for ``edition``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        edition: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder).uri()
        self.database = database
        self.edition = edition
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", self.edition)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        by_month_of: str | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Create or replace a table, optionally partitioned by a date column's year and month, and read it back.

        The previous version and its views stay readable until the new one commits, and remain if the write fails.
        """
        if by_month_of:
            self.table(name).write(
                repartition_by_month(df, by_month_of),
                partition_by=PARTITION_COLUMNS,
                notes=notes,
            )
        else:
            self.table(name).write(df, notes=notes)
        return self.register(name)

    def register(self, name: str) -> DataFrame:
        """Point a table's SQL name and dependent views at its last committed version, and return that version."""
        table_df = self.read(name)
        if not self.database:
            table_df.createOrReplaceTempView(name)
            return table_df
        # Spark's catalog can atomically replace a view but not a table, so expose the version through a view.
        layout = self.table(name).layout()
        version_table = f"{name}__{zlib.crc32(layout.folder.encode())}"
        self._enter_version(
            self._qualified(version_table), table_df.schema.toDDL(), layout
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(name)} AS TABLE {self._qualified(version_table)}"
        )
        for entry in self.spark.sql(
            f"SHOW TABLES IN {quoted(self.database)} LIKE '{name}__*'"
        ).collect():
            if (
                entry.tableName != version_table
                and entry.tableName.removeprefix(f"{name}__").isdigit()
            ):
                self.spark.sql(f"DROP TABLE {self._qualified(entry.tableName)}")
        return table_df

    def table_names(self) -> list[str]:
        """Return the names of the committed tables in the warehouse folder."""
        return [
            name
            for name in Folder(self.spark, self.folder).subfolders()
            if self.table(name).is_sealed()
        ]

    def create_view(self, name: str, table: str, query: str) -> DataFrame:
        """Create or replace a view and return it. ``{table}`` in the query is a placeholder for the source table."""
        self.register(table)
        view_type = "VIEW" if self.database else "TEMPORARY VIEW"
        definition = query.format(table=self._qualified(table))
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self._qualified(name)} AS {definition}"
        )
        return self.view(name)

    def view(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def view_names(self, prefix: str) -> list[str]:
        """Return the names of the catalog views that start with ``prefix``."""
        database_clause = f"IN {quoted(self.database)}" if self.database else ""
        views = self.spark.sql(
            f"SHOW VIEWS {database_clause} LIKE '{prefix}*'"
        ).collect()
        return sorted(
            view.viewName for view in views if view.isTemporary == (not self.database)
        )

    def _enter_version(
        self, table: str, schema_ddl: str, layout: VersionLayout
    ) -> None:
        """Register a version as an external table, which can be dropped without deleting its files."""
        partitioning = (
            f"PARTITIONED BY ({', '.join(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        location = f"LOCATION {sql_text(layout.folder)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {partitioning} {location}"
        )
        if layout.partition_by:
            self.spark.catalog.recoverPartitions(table)
        clauses = []
        for partition, folder in layout.inherited.items():
            partition_spec = (
                f"{name} = {'NULL' if value is None else value}"
                for name, value in zip(layout.partition_by, partition)
            )
            clauses.append(
                f"PARTITION ({', '.join(partition_spec)}) LOCATION {sql_text(folder)}"
            )
        if clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{name}" if self.database else name
