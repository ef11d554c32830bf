"""Audits of issues that staging would mask: truncated or padded records, and archives replaced by an edited copy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    sha2,
    size,
    to_json,
    unhex,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.paths import without_extension
from tenderlake.sources.inspection import (
    filter_raw_csvs,
    plan_file_splits,
    filter_readable,
)
from tenderlake.sources.raw_folder import list_raw_files
from tenderlake.sources.records import BLOCK_BYTES, read_records
from tenderlake.storage.scratch import materialize, resolve_output_folder
from tenderlake.storage.table import store


def find_ragged_records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the records in the listed raw CSVs whose field count differs from the header's, with all their ``fields``."""
    readable_files = filter_readable(
        plan_file_splits(filter_raw_csvs(files), block_bytes)
    ).withColumn("n_expected", size("header"))
    records = read_records(readable_files, ["path", "n_expected"])
    n_fields = size("fields")
    n_expected = col("n_expected")

    # Also keep the last record of each block, because its index gives the record number offset of the next block.
    ragged_or_last = materialize(
        records.filter((n_fields != n_expected) | col("ends_block"))
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offset = coalesce(F.sum(col("index") + 1).over(preceding_blocks), lit(0))
    offsets = ragged_or_last.filter("ends_block").select(
        "path", "start", record_offset.alias("n_earlier")
    )
    return (
        ragged_or_last.filter(n_fields != n_expected)
        .join(offsets, ["path", "start"])
        .select(
            "path",
            *alias_columns(
                record_number=col("n_earlier") + col("index") + 1,
                kind=when(n_fields > n_expected, "long").otherwise("short"),
                n_fields=n_fields,
                n_expected=n_expected,
                cut_fields=F.slice("fields", n_expected + 1, n_fields),
            ),
            "fields",
        )
    )


def compare_archives_to_extracted(
    files: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compare the header and records of each archive with its extracted CSV, treating the records as multisets."""

    def filter_paired(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("n", count("*").over(Window.partitionBy("stem")))
            .filter("n = 2")
            .drop("n")
        )

    is_zip = col("is_zip")
    source_files = filter_raw_csvs(files).withColumns(
        {"stem": without_extension("path"), "is_zip": col("path").endswith(".zip")}
    )
    paired_files = filter_paired(
        filter_readable(plan_file_splits(filter_paired(source_files), block_bytes))
    )
    record_counts = (
        read_records(paired_files, ["stem", "is_zip"])
        .groupBy("stem", unhex(sha2(to_json("fields"), 256)))
        .agg(*alias_columns(in_zip=count_if(is_zip), in_csv=count_if(~is_zip)))
    )
    n_matched = least("in_zip", "in_csv")
    differences = record_counts.groupBy("stem").agg(
        *alias_columns(
            zip_rows=F.sum("in_zip"),
            csv_rows=F.sum("in_csv"),
            only_in_zip=F.sum(col("in_zip") - n_matched),
            only_in_csv=F.sum(col("in_csv") - n_matched),
        )
    )
    header_checks = paired_files.groupBy("stem").agg(
        (F.min("header") == F.max("header")).alias("same_header")
    )
    return header_checks.join(differences, "stem", "left").fillna(0)


def ragged_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the records that staging would truncate or pad to a quarantine table, and list them."""
    ragged = find_ragged_records(list_raw_files(spark, data_dir, raw_folder))
    return store(ragged, f"{resolve_output_folder(spark, output)}/quarantine").drop(
        "fields"
    )


def twin_drop_audit(
    spark: SparkSession, data_dir: str, *, raw_folder: str | None = None
) -> DataFrame:
    """Check that each manually extracted CSV has the same records as its archive, since staging prefers the CSV."""
    return compare_archives_to_extracted(list_raw_files(spark, data_dir, raw_folder))
