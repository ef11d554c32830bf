"""Read-only audits of the data stored in a lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.paths import source_key
from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.gold import open_warehouse
from tenderlake.plans.silver import SOURCES, open_silver
from tenderlake.plans.staging import DROPS_FOLDER
from tenderlake.plans.staging_area import SOURCE_FILE, Staging
from tenderlake.plans.star_schema import STAR_TABLES
from tenderlake.session import run_concurrently, get_parallelism
from tenderlake.sources.file_tasks import map_files
from tenderlake.sources.inspection import filter_raw_csvs, mark_staged, plan_file_splits
from tenderlake.sources.raw_folder import list_files
from tenderlake.sources.records import count_records
from tenderlake.sources.staged_parts import verify_part
from tenderlake.storage.scratch import materialize, materialize_result
from tenderlake.storage.table import TableState
from tenderlake.storage.versions import VersionedTable


def compare_staging(raw_files: DataFrame, staging: Staging) -> DataFrame:
    """Return the staging status and counts for each listed raw file that should have staged rows.

    A file is ``FALTA`` if it has no staged rows, and ``ERROR`` if they are unreadable or their count differs from
    the source record count. The check uses only the stored data, never metadata recorded at write time.
    """
    source_files = mark_staged(plan_file_splits(filter_raw_csvs(raw_files))).filter(
        "is_staged"
    )
    expected = source_files.join(
        count_records(source_files).filter(col("n_records") > 0), "path"
    )

    part_files = staging.parts().repartition(get_parallelism(staging.spark))
    part_stats = materialize(
        map_files(part_files, verify_part, "n_rows bigint, n_values array<bigint>")
    )
    file_stats = part_stats.groupBy(SOURCE_FILE).agg(
        *alias_columns(n_rows=F.sum("n_rows"), is_damaged=F.max(isnull("n_rows")))
    )
    by_column = part_stats.select(SOURCE_FILE, posexplode("n_values")).groupBy(
        SOURCE_FILE, "pos"
    )
    column_counts = by_column.agg(F.sum("col").alias("n"))
    column_stats = column_counts.groupBy(SOURCE_FILE).agg(
        sort_array(collect_list(struct("pos", "n")))["n"].alias("n_values")
    )

    n_rows = zeroifnull("n_rows")
    is_complete = ~col("is_damaged") & (n_rows == col("n_records"))
    is_missing = (n_rows == 0) & ~col("is_damaged").eqNullSafe(True)
    state = (
        when(is_complete, TableState.OK.value)
        .when(is_missing, TableState.MISSING.value)
        .otherwise(TableState.DAMAGED.value)
    )
    measures = {
        "n_rows": n_rows,
        "n_columns": size("n_values"),
        "n_values": col("n_values"),
    }
    actual = file_stats.join(column_stats, SOURCE_FILE, "left")
    return expected.join(actual, source_key("path") == col(SOURCE_FILE), "left").select(
        "path",
        "dataset",
        *alias_columns(estado=state, n_expected="n_records"),
        *(when(is_complete, measure).alias(name) for name, measure in measures.items()),
    )


def validate_staging(
    spark: SparkSession, lake: str, *, raw_folder: str | None = None
) -> DataFrame:
    """Reconcile a lake's staged data with the raw folder, file by file, without restaging."""
    raw_files = list_files(spark, raw_folder or f"{lake}/raw")
    staging = Staging(spark, f"{lake}/{DROPS_FOLDER}")
    return materialize_result(spark, lambda: compare_staging(raw_files, staging))


def table_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """List the state and row count of each silver and gold table in a lake, with a total per layer."""

    def describe_table(table: VersionedTable) -> tuple[str, int | None]:
        state = table.state()
        return state.value, table.read().count() if state == TableState.OK else None

    tables = _get_lake_tables(spark, lake, STAR_TABLES)
    rows = [
        (*name, *stats)
        for name, stats in zip(
            tables, run_concurrently(spark, describe_table, tables.values())
        )
    ]
    for layer in ("silver", "gold"):
        rows.append(
            (layer, "TOTAL", None, sum(row[3] or 0 for row in rows if row[0] == layer))
        )
    return create_literal_df(
        spark, rows, "capa string, tabla string, estado string, filas bigint"
    )


def expired_versions(spark: SparkSession, lake: str) -> DataFrame:
    """List the folders that a lake's silver and gold tables no longer use, for a retention policy to remove."""
    tables = _get_lake_tables(spark, lake, open_warehouse(spark, lake).table_names())
    sealed_tables = {name: table for name, table in tables.items() if table.is_sealed()}
    rows = [
        (*name, folder)
        for name, table in sealed_tables.items()
        for folder in table.expired_folders()
    ]
    return create_literal_df(spark, rows, "capa string, tabla string, folder string")


def _get_lake_tables(
    spark: SparkSession, lake: str, gold_names: Sequence[str]
) -> dict[tuple[str, str], VersionedTable]:
    silver = open_silver(spark, lake)
    warehouse = open_warehouse(spark, lake)
    tables = {("silver", source.table): silver.table(source) for source in SOURCES}
    return tables | {("gold", name): warehouse.table(name) for name in gold_names}
