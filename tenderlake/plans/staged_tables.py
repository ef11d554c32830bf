"""Convert raw files into a data folder of staged tables, the input to audits, streams, reports and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc

from tenderlake.functions.columns import plain_name
from tenderlake.functions.paths import month_in_name
from tenderlake.operators.frames import union_all
from tenderlake.operators.joins import broadcast_if_small
from tenderlake.plans import silver
from tenderlake.plans.raw_columns import conform_columns, get_raw_column_mapping
from tenderlake.plans.staging import REGISTRY_DATASET, stage_all_files
from tenderlake.plans.staging_area import Staging
from tenderlake.session import run_concurrently
from tenderlake.sources.raw_folder import list_raw_files_with_original_mtime
from tenderlake.sources.staged_parts import SOURCE_PATH
from tenderlake.sources.tables import (
    BIDDERS,
    MASTER_SCHEMA,
    ORDERS,
    REGION_MAP,
    REGISTRY,
    TENDERS,
    read_region_map,
    read_table,
    table_path,
)
from tenderlake.storage.scratch import materialize, resolve_output_folder
from tenderlake.storage.table import store

# A file's path and month take about 200 bytes, so a lookup table for this many files is small enough to broadcast.
_MAX_BROADCAST_FILES = 1_000_000


def read_staged_table(
    staging: Staging, dataset: str, column_mapping: dict[str, str]
) -> DataFrame:
    """Read a staged dataset with its canonical column names, repairing packed bidder files.

    Orders and tenders get a ``periodo`` column: the month in the source file's name, falling back to the
    month the file was last modified.
    """
    df = conform_columns(staging, dataset, column_mapping)
    if dataset in (ORDERS, TENDERS):
        month = coalesce(
            month_in_name("path"), trunc(col("modified").cast("date"), "month")
        )
        file_months_df = (
            staging.files().select("path", month).toDF(SOURCE_PATH, "periodo")
        )
        df = df.join(
            broadcast_if_small(file_months_df, _MAX_BROADCAST_FILES), SOURCE_PATH
        )
    return df.drop(SOURCE_PATH)


def raw_to_staged_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert raw files into a data folder that reports can read, and return row counts per table and period."""
    output = resolve_output_folder(spark, output)
    drops, registry = stage_all_files(
        materialize(list_raw_files_with_original_mtime(spark, data_dir, raw_folder)),
        output,
    )
    lookups = {
        REGION_MAP: read_region_map(spark, data_dir),
        MASTER_SCHEMA: read_table(spark, data_dir, MASTER_SCHEMA),
    }
    if output != resolve_output_folder(spark, data_dir):
        run_concurrently(
            spark, lambda name: store(lookups[name], table_path(output, name)), lookups
        )
    # The master schema defines the output schemas. It has one row per column, so it is safe to collect.
    master_schema = lookups[MASTER_SCHEMA].orderBy("posicion").collect()

    def write_table(name: str) -> DataFrame:
        if name == REGISTRY:
            column_mapping = get_raw_column_mapping(silver.COMPANIES) | {
                "anno_comercial": "año_comercial"
            }
            df = read_staged_table(registry, REGISTRY_DATASET, column_mapping)
        else:
            expected_cols = [
                row.columna for row in master_schema if row.dataset == name
            ]
            df = read_staged_table(
                drops, name, {plain_name(column): column for column in expected_cols}
            )
        written_df = store(df, table_path(output, name))
        period = col("periodo") if name in (ORDERS, TENDERS) else lit(None).cast("date")
        return (
            written_df.groupBy(lit(name), period)
            .count()
            .toDF("table_name", "periodo", "n_rows")
        )

    return union_all(
        run_concurrently(spark, write_table, (ORDERS, TENDERS, BIDDERS, REGISTRY))
    )
