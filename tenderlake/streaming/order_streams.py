"""Streaming jobs for order lines: silver ingestion, supplier upserts and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import parse_date, parse_day
from tenderlake.functions.numbers import is_outlier, parse_amount
from tenderlake.functions.rut import is_valid_rut, plain_body, rut_body, rut_digit
from tenderlake.functions.text import has_value, upper_text
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.plans import silver
from tenderlake.sources.tables import ORDERS, REGISTRY, read_table, stream_table
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.streaming.runs import append_to_table, upsert_into_table


def aggregate_supplier_activity(orders: DataFrame) -> DataFrame:
    """Return each supplier's latest non-null name and first and last order dates from batch or streaming orders."""
    parsed_columns = alias_columns(
        supplier=rut_body("RutSucursal"),
        name=upper_text("NombreProveedor"),
        at=parse_date("FechaCreacion"),
    )
    order_lines = with_pushdown_barrier(
        orders.filter(has_value("ID")).select("periodo", *parsed_columns)
    ).dropna(subset="supplier")
    name_sort_key = when(
        col("name").isNotNull(), struct((-unix_date("periodo")).alias("age"), "name")
    )
    return order_lines.groupBy("supplier").agg(
        *alias_columns(
            name=F.min(name_sort_key)["name"],
            first_order=F.min("at"),
            last_order=F.max("at"),
        )
    )


def aggregate_delivery_quality(orders: DataFrame) -> DataFrame:
    """Count rows and each type of data quality issue per delivery of batch or streaming orders."""
    parsed_columns = alias_columns(
        has_order=has_value("ID"),
        day=parse_day("FechaCreacion"),
        body=rut_body("RutSucursal"),
        digit=rut_digit("RutSucursal"),
        total=parse_amount("MontoTotalOC"),
    )
    quality_metrics = alias_columns(
        n_rows=count("*"),
        n_orphans=count("*") - count_if("has_order"),
        n_undated=count("*") - count("day"),
        n_late=count_if(col("day") < trunc("periodo", "month")),
        n_bad_supplier=count_if(~is_valid_rut("body", "digit")),
        n_outliers=count_if(is_outlier("total")),
    )
    return (
        with_pushdown_barrier(orders.select("periodo", *parsed_columns))
        .groupBy("periodo")
        .agg(*quality_metrics)
    )


def stream_silver_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append newly staged order lines to a silver table instead of rebuilding it, and return its main columns."""
    typed_df = silver.apply_type_rules(
        stream_table(spark, data_dir, ORDERS), silver.ORDERS, to_store=True
    )
    silver_df = append_to_table(
        typed_df,
        f"{resolve_output_folder(spark, output)}/streams/silver_orders",
        compression="snappy",
    )
    text_columns = ["ID", "IDItem", "Estado", "NombreProveedor"]
    date_columns = ["FechaCreacion", "FechaAceptacion"]
    amount_columns = ["MontoTotalOC", "cantidad", "totalLineaNeto"]
    supplier_columns = ["RutSucursal_cuerpo", "RutSucursal_dv"]
    return silver_df.select(
        *text_columns, *date_columns, *amount_columns, *supplier_columns, "periodo"
    )


def stream_supplier_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert one row per supplier from incoming orders, flagging whether it is in the registry."""
    registry_df = read_table(spark, data_dir, REGISTRY).select(
        alias_columns(supplier=plain_body("rut"), in_registry=lit(True))
    )
    activity_df = aggregate_supplier_activity(stream_table(spark, data_dir, ORDERS))
    suppliers = activity_df.join(registry_df.distinct(), "supplier", "left").fillna(
        {"in_registry": False}
    )
    return upsert_into_table(
        suppliers,
        f"{resolve_output_folder(spark, output)}/streams/suppliers",
        ["supplier"],
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert data quality metrics for each monthly order delivery as its rows arrive."""
    quality_df = aggregate_delivery_quality(stream_table(spark, data_dir, ORDERS))
    return upsert_into_table(
        quality_df,
        f"{resolve_output_folder(spark, output)}/streams/order_quality",
        ["periodo"],
    )
