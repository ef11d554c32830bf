"""Fact tables partitioned by year and month, e.g. ``year=2024/month=06``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, month, year

from tenderlake.operators.frames import union_all
from tenderlake.storage.folders import Folder
from tenderlake.storage.versions import Partition, VersionedTable

PARTITION_COLUMNS = ("year", "month")


def with_month_columns(df: DataFrame, date_column: str) -> DataFrame:
    """Add ``year`` and ``month`` from ``date_column``. Both are null for null dates, which get their own partition."""
    return df.withColumns({"year": year(date_column), "month": month(date_column)})


def repartition_by_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add the partition columns and rebalance on them for writing.

    A small month produces a single file, while a large one is split across multiple tasks.
    """
    return with_month_columns(df, date_column).hint("rebalance", *PARTITION_COLUMNS)


def get_partitions(
    df: DataFrame, partition_by: tuple[str, ...] = PARTITION_COLUMNS
) -> set[Partition]:
    """Return the distinct partition values in ``df``."""
    return {tuple(row) for row in df.select(*partition_by).distinct().collect()}


def read_monthly_tree(spark: SparkSession, root: str) -> DataFrame:
    """Union all monthly tables under ``root``, adding a ``table`` column with the source table's name.

    Missing columns are filled with null, and filters on table, year or month benefit from partition pruning.
    """
    tables = Folder(spark, root).subfolders()
    return union_all(
        VersionedTable(spark, f"{root}/{name}").read().withColumn("table", lit(name))
        for name in tables
    )
