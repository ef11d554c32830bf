"""Staging layer: load raw files into all-string Parquet, with no trimming, casting or type inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, when

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.headers import normalize_header
from tenderlake.functions.paths import dataset_of
from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.staging_area import Staging
from tenderlake.session import run_concurrently
from tenderlake.sources.encodings import profile_bytes
from tenderlake.sources.inspection import (
    READABLE,
    TEXT_SEPARATORS,
    UNREADABLE,
    filter_raw_csvs,
    mark_staged,
    plan_file_splits,
)
from tenderlake.sources.raw_folder import list_raw_files
from tenderlake.sources.records import BLOCK_BYTES
from tenderlake.sources.tables import BIDDERS, ORDERS, TENDERS
from tenderlake.storage.scratch import materialize, resolve_output_folder, scratch_scope

REGISTRY_DATASET = "sii"

# The two staging folders, relative to the data lake root.
DROPS_FOLDER = "staging/drops"
REGISTRY_FOLDER = "staging/registry"


def is_registry_file() -> Column:
    return (dataset_of("path") == REGISTRY_DATASET) & col("path").endswith(".txt")


@scratch_scope()
def stage_drops(
    files: DataFrame, staging: Staging, block_bytes: int = BLOCK_BYTES
) -> None:
    """Stage the CSV and ZIP files in a listing, preferring an extracted copy over its archive."""
    staging.write(mark_staged(plan_file_splits(filter_raw_csvs(files), block_bytes)))


@scratch_scope()
def stage_registry(
    files: DataFrame,
    staging: Staging,
    block_bytes: int = BLOCK_BYTES,
    *,
    keep_finished: bool = False,
) -> None:
    """Stage the registry's text files with normalised column names, and report row and column counts per file.

    The delimiter is detected per file. A file is read as Latin-1 unless it is entirely valid UTF-8.
    """
    registry_files_df = materialize(files.filter(is_registry_file()))
    byte_profile_df = profile_bytes(
        registry_files_df.withColumn("payload_bytes", col("n_bytes")), block_bytes
    )
    with_encoding_df = registry_files_df.join(byte_profile_df, "path", "left").select(
        *registry_files_df.columns,
        when(col("n_ill_formed") > 0, "latin1").otherwise("utf-8").alias("encoding"),
    )
    inspected_df = plan_file_splits(
        with_encoding_df, block_bytes, separators=TEXT_SEPARATORS
    ).withColumns(
        {"header": normalize_header("header"), "is_staged": col("status") == READABLE}
    )
    staging.write(inspected_df, registry_rules=True, keep_finished=keep_finished)
    report_df = (
        staging.files()
        .filter("is_staged")
        .select("path", "n_rows", size("header").alias("n_columns"))
    )
    staging.table("report").write(report_df)


def stage_all_files(files: DataFrame, output: str) -> tuple[Staging, Staging]:
    """Stage the CSV/ZIP drops and registry files in a listing under ``output``, and return both staging areas."""
    drops, registry = (
        Staging(files.sparkSession, f"{output}/{name}")
        for name in (DROPS_FOLDER, REGISTRY_FOLDER)
    )
    loaders = {drops: stage_drops, registry: stage_registry}
    run_concurrently(
        files.sparkSession, lambda staging: loaders[staging](files, staging), loaders
    )
    return drops, registry


def stage_csv_zip(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stage the raw CSV and ZIP files and return all staged records."""
    staging = Staging(spark, f"{resolve_output_folder(spark, output)}/{DROPS_FOLDER}")
    stage_drops(list_raw_files(spark, data_dir, raw_folder), staging)
    return staging.records().select(
        dataset_of("path").alias("dataset"), "path", "fields"
    )


def stage_registry_txt(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stage the tax registry's text files and return each record with its file's delimiter, encoding and header."""
    staging = Staging(
        spark, f"{resolve_output_folder(spark, output)}/{REGISTRY_FOLDER}"
    )
    stage_registry(list_raw_files(spark, data_dir, raw_folder), staging)
    return staging.records(["separator", "encoding", "header"]).withColumnRenamed(
        "header", "names"
    )


def staging_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stage the CSV and ZIP files and count staged files, rows and unreadable files per dataset."""
    staging = Staging(spark, f"{resolve_output_folder(spark, output)}/{DROPS_FOLDER}")
    stage_drops(list_raw_files(spark, data_dir, raw_folder), staging)
    aggregations = alias_columns(
        n_files=count_if("is_staged"),
        n_rows=F.sum("n_rows"),
        n_unreadable=count_if(col("status") == UNREADABLE),
    )
    datasets_df = create_literal_df(
        spark, [(TENDERS,), (ORDERS,), (BIDDERS,)], "dataset string"
    )
    return datasets_df.join(
        staging.file_counts().groupBy("dataset").agg(*aggregations), "dataset", "left"
    ).fillna(0)
