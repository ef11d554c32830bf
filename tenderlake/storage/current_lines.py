"""Current order lines, partitioned by month so that a delivery rewrites only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.deliveries import merge_delivery
from tenderlake.storage.monthly import (
    PARTITION_COLUMNS,
    repartition_by_month,
    get_partitions,
    with_month_columns,
)
from tenderlake.storage.scratch import materialize, scratch_scope
from tenderlake.storage.versions import Partition, VersionedTable


class CurrentLinesTable:
    """Fingerprinted order lines, partitioned by the month of ``date_column``.

    A narrow, append-only index tracks every month each order has appeared in. The index is written first and the
    lines are committed atomically, so a merge is idempotent: it can be interrupted at any point, and a retry
    rewrites the same partitions and produces the same table.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str) -> None:
        self.table = VersionedTable(spark, f"{path}/lines")
        self._index = f"{path}/months"
        self._date_column = date_column

    def merge(self, updates_df: DataFrame) -> set[Partition]:
        """Upsert orders, keeping the latest delivery of each, and return the partitions that may have changed."""
        with scratch_scope():
            updates_df = materialize(with_month_columns(updates_df, self._date_column))
            index_entries_df = updates_df.select(
                "document", *PARTITION_COLUMNS
            ).distinct()
            index_entries_df.write.parquet(self._index, mode="append")
            index_df = self.table.spark.read.schema(index_entries_df.schema).parquet(
                self._index
            )
            affected_partitions = get_partitions(
                index_df.join(index_entries_df, "document", "semi")
            )

            is_initial_load = not self.table.is_sealed()
            existing_df = (
                updates_df.limit(0)
                if is_initial_load
                else self.table.read_partitions(affected_partitions)
            )
            merged_df = repartition_by_month(
                merge_delivery(existing_df, updates_df), self._date_column
            )
            if is_initial_load:
                self.table.write(merged_df, partition_by=PARTITION_COLUMNS)
            else:
                self.table.replace_partitions(affected_partitions, merged_df)
        return affected_partitions
