"""Schema validation between staging and silver: accept only tender files with the expected column count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, coalesce, col, collect_set, size

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.paths import dataset_of
from tenderlake.plans import silver
from tenderlake.plans.raw_columns import conform_columns, get_raw_column_mapping
from tenderlake.plans.staging import stage_drops
from tenderlake.plans.staging_area import Staging
from tenderlake.session import batched_reading
from tenderlake.sources.raw_folder import list_raw_files
from tenderlake.sources.tables import MASTER_SCHEMA, TENDERS, read_table
from tenderlake.storage.scratch import create_scratch_folder
from tenderlake.storage.table import store

TENDER_FILE_WIDTH = 105


def write_valid_tenders(
    staging: Staging, target: silver.Silver, width: int = TENDER_FILE_WIDTH
) -> DataFrame:
    """Load tender files with ``width`` columns into silver, and list the rejected files in ``held_back``.

    Returns the manifest of all staged tender files with ``n_columns``, ``n_rows`` and ``accepted``.
    """
    files_df = staging.files().filter(col("is_staged") & (col("dataset") == TENDERS))
    manifest_df = files_df.withColumns(
        {"n_columns": size("header"), "accepted": size("header") == width}
    )
    store(
        manifest_df.filter(~col("accepted")).select("path", "n_columns", "n_rows"),
        f"{target.folder}/held_back",
    )
    accepted_df = conform_columns(
        staging, TENDERS, get_raw_column_mapping(silver.TENDERS), width=width
    )
    # Batch small files: each task's parsing setup and output file cost more than processing a few small part files.
    with batched_reading(staging.spark):
        target.write(
            silver.TENDERS,
            silver.apply_type_rules(accepted_df, silver.TENDERS, to_store=True),
        )
    return manifest_df


def schema_width_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
    width: int = TENDER_FILE_WIDTH,
) -> DataFrame:
    """Load tender files with the expected column count into silver, and return each file's validation result.

    ``n_missing`` counts the master schema columns missing from a header, which reveals renamed columns
    even when the column count is correct.
    """
    staging = Staging(spark, create_scratch_folder(spark))
    stage_drops(
        list_raw_files(spark, data_dir, raw_folder).filter(
            dataset_of("path") == TENDERS
        ),
        staging,
    )
    target = silver.open_silver(spark, output)
    master_schema_df = read_table(spark, data_dir, MASTER_SCHEMA)
    expected_cols_df = master_schema_df.groupBy("dataset").agg(
        collect_set("columna").alias("names")
    )
    n_missing = size(array_except(coalesce("names", array()), "header"))
    manifest_df = write_valid_tenders(staging, target, width).join(
        expected_cols_df, "dataset", "left"
    )
    return manifest_df.select(
        "path", "n_columns", "accepted", "n_rows", *alias_columns(n_missing=n_missing)
    )
