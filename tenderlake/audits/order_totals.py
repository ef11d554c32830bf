"""Reconciliation of order header totals with order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.numbers import parse_amount
from tenderlake.operators.deliveries import deduplicate_rows, summarize_latest
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.sources.tables import ORDERS, read_table

_HEADER_AMOUNTS = {
    "net": "TotalNetoOC",
    "tax": "Impuestos",
    "discounts": "Descuentos",
    "charges": "Cargos",
    "tax_rate": "PorcentajeIva",
}


def order_totals_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Check each order's net total against its latest lines, and its tax against its rate, within ``tolerance`` pesos."""
    amounts = {"line_total": "totalLineaNeto", **_HEADER_AMOUNTS}
    order_lines = deduplicate_rows(
        read_table(spark, data_dir, ORDERS), "ID", amounts.values()
    ).select(
        col("document").alias("id_oc"),
        "periodo",
        *(parse_amount(raw).alias(name) for name, raw in amounts.items())
    )
    header_measures = {name: F.max(name) for name in _HEADER_AMOUNTS}
    orders = summarize_latest(
        with_pushdown_barrier(order_lines),
        "id_oc",
        n_lines=count("*"),
        lines_total=F.sum("line_total"),
        **header_measures
    )
    taxable_amount = col("net") - zeroifnull("discounts") + zeroifnull("charges")
    expected_tax = taxable_amount * col("tax_rate") / 100

    def is_within_tolerance(column: str, expected: Column) -> Column:
        # Round to three decimals so floating-point error cannot fail a difference exactly equal to the tolerance.
        return F.round(F.abs(col(column) - expected), 3) <= tolerance

    checks = alias_columns(
        expected_tax=expected_tax,
        net_ok=is_within_tolerance("net", col("lines_total")),
        tax_ok=is_within_tolerance("tax", expected_tax),
    )
    return orders.select("id_oc", "n_lines", "lines_total", "net", "tax", *checks)
