"""Company history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from tenderlake.functions.columns import min_struct_nulls_last, alias_columns
from tenderlake.functions.numbers import parse_count
from tenderlake.functions.rut import plain_body
from tenderlake.functions.text import upper_text
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.operators.regions import standardize_region
from tenderlake.sources.tables import REGISTRY, read_region_map, read_table
from tenderlake.storage.scratch import materialize, resolve_output_folder
from tenderlake.storage.upserts import UpsertTable

TRACKED_ATTRIBUTES = ("nombre_empresa", "region", "tramo_ventas")


def get_yearly_filings(registry_df: DataFrame, region_map_df: DataFrame) -> DataFrame:
    """Return one filing per company and year (``valid_from``); on conflict, keep the first in sort order, nulls last."""
    parsed_df = registry_df.select(
        alias_columns(
            rut_cuerpo=plain_body("rut"),
            valid_from=parse_count("anno_comercial"),
            nombre_empresa=upper_text("razon_social"),
            region=upper_text("region"),
            tramo_ventas=parse_count("tramo_segun_ventas"),
        )
    )
    keys = ["rut_cuerpo", "valid_from"]
    filings_df = standardize_region(
        with_pushdown_barrier(parsed_df).dropna(subset=keys), region_map_df
    )
    deduplicated_df = filings_df.groupBy(keys).agg(
        min_struct_nulls_last(*TRACKED_ATTRIBUTES).alias("filing")
    )
    return deduplicated_df.select(
        *keys, *(f"filing.{name}" for name in TRACKED_ATTRIBUTES)
    )


def build_scd2_versions(filings_df: DataFrame) -> DataFrame:
    """Build a version for each year a company changed, valid until the next change. Each window has one row per year."""
    window = Window.partitionBy("rut_cuerpo").orderBy("valid_from")
    attributes = struct(*TRACKED_ATTRIBUTES)
    flagged_df = filings_df.withColumn(
        "is_change", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    valid_to = lead("valid_from").over(window)
    return flagged_df.filter("is_change").select(
        "rut_cuerpo",
        "valid_from",
        *alias_columns(valid_to=valid_to, is_current=valid_to.isNull()),
        *TRACKED_ATTRIBUTES,
    )


def merge_filings(path: str, filings_df: DataFrame) -> DataFrame:
    """Upsert yearly filings into the history table at ``path`` and return the updated history.

    Each company's history is replaced from its earliest year in ``filings_df`` onward, so a new year
    extends the history and a corrected year restates it. The merge is idempotent.
    """
    table = UpsertTable(
        filings_df.sparkSession,
        path,
        ["rut_cuerpo"],
        build_scd2_versions(filings_df).schema,
    )
    start_years_df = filings_df.groupBy("rut_cuerpo").agg(
        F.min("valid_from").alias("restated_from")
    )
    prior_df = (
        table.read()
        .join(start_years_df, "rut_cuerpo")
        .filter(col("valid_from") < col("restated_from"))
    )
    table.upsert(
        build_scd2_versions(
            prior_df.select(filings_df.columns).unionByName(filings_df)
        ),
        table.last_batch() + 1,
    )
    return table.read()


def company_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill company versions for prior years, merge the latest year, and return the history."""
    filings_df = materialize(
        get_yearly_filings(
            read_table(spark, data_dir, REGISTRY), read_region_map(spark, data_dir)
        )
    )
    (latest_year,) = filings_df.agg(F.max("valid_from")).first()
    path = f"{resolve_output_folder(spark, output)}/company_history"
    merge_filings(path, filings_df.filter(col("valid_from") < lit(latest_year)))
    return merge_filings(path, filings_df.filter(col("valid_from") == lit(latest_year)))
