"""End-to-end incremental pipeline from raw files through staging and silver to the star schema.

Every silver and gold row records its source file and load ID, and every table stores the ID of the last load
that changed it. An incremental update adds the rows of later loads, deletes those of removed or superseded files,
and rewrites only the affected partitions. A table that is missing, corrupt or was built with different
settings is fully rebuilt from the upstream layer.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import union_all
from tenderlake.operators.regions import build_chilean_region_map
from tenderlake.plans import gold, silver
from tenderlake.plans.calendar import build_calendar
from tenderlake.plans.ledger import IngestionLedger
from tenderlake.plans.raw_columns import (
    conform_columns,
    create_empty_conformed_df,
    get_raw_column_mapping,
)
from tenderlake.plans.staging import REGISTRY_DATASET
from tenderlake.plans.star_schema import CALENDAR
from tenderlake.plans.width_gate import TENDER_FILE_WIDTH
from tenderlake.session import run_concurrently
from tenderlake.sources import tables
from tenderlake.sources.raw_folder import list_files, restore_files
from tenderlake.sources.staged_parts import SOURCE_PATH
from tenderlake.storage.monthly import (
    PARTITION_COLUMNS,
    repartition_by_month,
    get_partitions,
    with_month_columns,
)
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.storage.table import TableState, Table
from tenderlake.storage.versions import Partition, VersionedTable

SOURCE_LOAD = "source_load"

# The raw dataset that feeds each silver source.
_DATASETS = {
    silver.ORDERS: tables.ORDERS,
    silver.TENDERS: tables.TENDERS,
    silver.BIDDERS: tables.BIDDERS,
    silver.COMPANIES: REGISTRY_DATASET,
}

# Large silver loads are sharded by source file, so removing one file rewrites only about _SHARD_BYTES.
_SILVER_PARTITIONS = (SOURCE_LOAD, "source_shard")
_SHARD_BYTES = 16 << 30


class Lake:
    """A data lake with staging, silver and gold layers under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        region_map: DataFrame | None = None,
        tender_width: int = TENDER_FILE_WIDTH,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.region_map = (
            build_chilean_region_map(spark) if region_map is None else region_map
        )
        self.tender_width = tender_width
        (region_map_hash,) = self.region_map.agg(bit_xor(xxhash64("*"))).first()
        self.ledger = IngestionLedger(spark, resolve_output_folder(spark, folder))
        self.silver = silver.open_silver(spark, folder, f"{tender_width}")
        self.warehouse = gold.open_warehouse(
            spark, folder, database, f"{tender_width}/{region_map_hash}"
        )

    def load(self, raw_folder: str) -> None:
        """Incrementally sync every layer with the raw folder.

        Unreadable files are listed in staging's ``rejects``, and tender files with an unexpected column count in
        silver's ``held_back``.
        """
        self.ledger.catch_up(list_files(self.spark, raw_folder))
        steps = [partial(self._update, table) for table in gold.GOLD_TABLES]
        run_concurrently(
            self.spark, lambda step: step(), [*steps, self._update_small_tables]
        )

    def rows_by_layer(self) -> DataFrame:
        """Return each gold table's row count per layer, distinct region count and measure total."""

        def summarize_table(table: gold.GoldTable) -> DataFrame:
            layer_dfs = [
                self.ledger.staged_files(_DATASETS[table.source]).select(
                    alias_columns(staged="n_rows")
                ),
                self.silver.read(table.source).select(alias_columns(silver=lit(1))),
                self._measured(table).select(
                    "region", "measure", *alias_columns(gold=lit(1))
                ),
            ]
            counts = [
                zeroifnull(F.sum(layer)).alias(f"{layer}_rows")
                for layer in ("staged", "silver", "gold")
            ]
            metrics = alias_columns(
                n_regions=count_distinct("region"), total=F.sum("measure")
            )
            return union_all(layer_dfs).agg(
                lit(table.name).alias("tabla"), *counts, *metrics
            )

        return union_all(
            run_concurrently(self.spark, summarize_table, gold.GOLD_TABLES)
        )

    def rows_by_month(self, since_load_id: int) -> DataFrame:
        """Return the row count, count added after ``since_load_id`` and measure total per gold table and month."""
        measures_df = union_all(
            self._measured(table).withColumn("tabla", lit(table.name))
            for table in gold.GOLD_TABLES
        )
        metrics = alias_columns(
            n_rows=count("*"),
            n_new=count_if(col(SOURCE_LOAD) > since_load_id),
            total=F.sum("measure"),
        )
        return measures_df.groupBy("tabla", *PARTITION_COLUMNS).agg(*metrics)

    def _measured(self, table: gold.GoldTable) -> DataFrame:
        measure = col(table.measure).cast("double").alias("measure")
        return self.warehouse.read(table.name).select(
            "region", measure, SOURCE_LOAD, *table.partition_by
        )

    def _update(self, table: gold.GoldTable) -> None:
        self._update_silver(table.source)
        self._update_gold(table)
        self.warehouse.register(table.name)

    def _update_silver(self, source: silver.Source) -> None:
        target_table = self.silver.table(source)
        dataset = _DATASETS[source]
        last_load_id = _get_last_load_id(target_table)
        new_files_df = self.ledger.staged_files(dataset).filter(
            col("load") > (last_load_id or 0)
        )
        load_sizes = new_files_df.groupBy("load").sum("staged_bytes").collect()
        removed_paths_df = self._withdrawn(dataset, last_load_id)
        if last_load_id is not None and not load_sizes and removed_paths_df is None:
            return

        column_mapping = get_raw_column_mapping(source)
        width = self.tender_width if source is silver.TENDERS else None

        def with_partition_columns(
            df: DataFrame, load_id: int, n_bytes: int
        ) -> DataFrame:
            shard = pmod(F.hash(SOURCE_PATH), lit(1 + n_bytes // _SHARD_BYTES))
            return df.withColumns(dict(zip(_SILVER_PARTITIONS, (lit(load_id), shard))))

        staged_dfs = [
            with_partition_columns(
                conform_columns(
                    self.ledger.staging(dataset, load_id),
                    dataset,
                    column_mapping,
                    width=width,
                ),
                load_id,
                n_bytes,
            )
            for load_id, n_bytes in load_sizes
        ]
        combined_df = union_all(
            staged_dfs
            or [
                with_partition_columns(
                    create_empty_conformed_df(self.spark, column_mapping), 0, 0
                )
            ]
        )
        typed_df = silver.apply_type_rules(combined_df, source, to_store=True)
        metadata = {"load": self.ledger.last_load()}
        if last_load_id is None:
            self.silver.write(
                source, typed_df, partition_by=_SILVER_PARTITIONS, notes=metadata
            )
        else:
            affected_partitions, retained_df = _get_partitions_to_rewrite(
                target_table, _SILVER_PARTITIONS, removed_paths_df, set()
            )
            target_table.replace_partitions(
                affected_partitions, typed_df.unionByName(retained_df), metadata
            )

    def _update_gold(self, table: gold.GoldTable) -> None:
        target_table = self.warehouse.table(table.name)
        silver_table = self.silver.table(table.source)
        last_load_id = _get_last_load_id(target_table)
        metadata = silver_table.notes()
        if last_load_id == metadata["load"]:
            return
        new_rows_df = silver_table.read().filter(col(SOURCE_LOAD) > (last_load_id or 0))
        gold_df = gold.transform_to_gold(
            new_rows_df, table, self.region_map, keep=[SOURCE_PATH, SOURCE_LOAD]
        )
        if last_load_id is None:
            self.warehouse.write(
                table.name, gold_df, by_month_of=table.by_month_of, notes=metadata
            )
            return
        gold_df = (
            with_month_columns(gold_df, table.by_month_of)
            if table.by_month_of
            else gold_df
        )
        removed_paths_df = self._withdrawn(_DATASETS[table.source], last_load_id)
        affected_partitions, retained_df = _get_partitions_to_rewrite(
            target_table,
            table.partition_by,
            removed_paths_df,
            get_partitions(gold_df, table.partition_by),
        )
        if affected_partitions:
            gold_df = gold_df.unionByName(retained_df)
            target_table.replace_partitions(
                affected_partitions,
                (
                    repartition_by_month(gold_df, table.by_month_of)
                    if table.by_month_of
                    else gold_df
                ),
                metadata,
            )

    def _withdrawn(self, dataset: str, since_load_id: int | None) -> DataFrame | None:
        """Return the ``source_path`` of the dataset's files removed from staging after ``since_load_id``, if any."""
        if since_load_id is None:
            return None
        paths_df = (
            self.ledger.withdrawn_since(since_load_id)
            .filter(col("dataset") == dataset)
            .select("path")
        )
        return None if paths_df.isEmpty() else paths_df.toDF(SOURCE_PATH)

    def _update_small_tables(self) -> None:
        for name, df in (
            (tables.REGION_MAP, self.region_map),
            (CALENDAR, build_calendar(self.spark)),
        ):
            if self.warehouse.table(name).state() == TableState.OK:
                self.warehouse.register(name)
            else:
                self.warehouse.write(name, df)
        fingerprint = f"{self.tender_width}/{self.ledger.last_load()}"
        quarantine_table = Table(
            self.spark, f"{self.silver.folder}/held_back", fingerprint
        )
        if not quarantine_table.is_sealed():
            mismatched_files_df = self.ledger.staged_files(tables.TENDERS).filter(
                col("n_columns") != self.tender_width
            )
            quarantine_table.write(
                mismatched_files_df.select("path", "n_columns", "n_rows")
            )


def raw_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
    database: str | None = None,
    tender_width: int = TENDER_FILE_WIDTH,
) -> DataFrame:
    """Load new raw files through staging and silver into the star schema, and return row counts per layer."""
    output = resolve_output_folder(spark, output)
    region_map = tables.read_region_map(spark, data_dir)
    lake = Lake(
        spark,
        output,
        region_map=region_map,
        tender_width=tender_width,
        database=database,
    )
    lake.load(
        raw_folder
        or restore_files(
            tables.read_table(spark, data_dir, tables.RAW_FILES), f"{output}/raw"
        )
    )
    return lake.rows_by_layer()


def _get_last_load_id(table: VersionedTable) -> int | None:
    """Return the ID of the last load that changed the table, or None if it needs a full rebuild."""
    return table.notes()["load"] if table.state() == TableState.OK else None


def _get_partitions_to_rewrite(
    table: VersionedTable,
    partition_by: tuple[str, ...],
    removed_paths_df: DataFrame | None,
    insert_partitions: set[Partition],
) -> tuple[set[Partition], DataFrame]:
    """Return the partitions affected by inserts or removed files, and the existing rows to retain in them."""
    if removed_paths_df is None:
        return insert_partitions, table.read_partitions(insert_partitions)
    affected_partitions = insert_partitions | get_partitions(
        table.read().join(removed_paths_df, SOURCE_PATH, "semi"), partition_by
    )
    return affected_partitions, table.read_partitions(affected_partitions).join(
        removed_paths_df, SOURCE_PATH, "anti"
    )
