"""Supplier reports: rankings, market concentration, cohort retention and tender recommendations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    first,
    quarter,
    trunc,
    try_divide,
    year,
)

from tenderlake.analytics.facts import OPEN, read_spend_lines, read_tender_rows
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.numbers import parse_count
from tenderlake.functions.rut import plain_body
from tenderlake.functions.text import upper_text
from tenderlake.operators.deliveries import summarize_latest
from tenderlake.operators.frames import with_pushdown_barrier, top_per_group
from tenderlake.operators.joins import join_skewed
from tenderlake.sources.tables import REGISTRY, read_table
from tenderlake.storage.scratch import materialize


def get_latest_registered_names(registry: DataFrame) -> DataFrame:
    """Return the latest non-null ``name`` filed by each ``supplier``, breaking ties within a year alphabetically."""
    filings = registry.select(
        alias_columns(
            supplier=plain_body("rut"),
            name=upper_text("razon_social"),
            filed=parse_count("anno_comercial"),
        )
    )
    valid_filings = with_pushdown_barrier(filings).dropna(subset=["supplier", "name"])
    return top_per_group(
        valid_filings, ["supplier"], [desc_nulls_last("filed"), "name"], 1
    ).select("supplier", "name")


def top_suppliers_by_segment(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the top suppliers by spend per product segment and year, with their market share and registered name."""
    market_keys = ["year", "segment"]
    sales = _aggregate_positive_sales(spark, data_dir, "segment")
    return (
        top_per_group(sales, market_keys, [desc("spend"), "supplier"], top)
        .join(
            sales.groupBy(market_keys).agg(F.sum("spend").alias("total")), market_keys
        )
        .join(
            get_latest_registered_names(read_table(spark, data_dir, REGISTRY)),
            "supplier",
            "left",
        )
        .select(
            *market_keys,
            "rank",
            "supplier",
            "name",
            "spend",
            (col("spend") / col("total")).alias("share"),
        )
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and top-1 and top-4 market shares per product and year."""
    market_keys = ["year", "product"]
    sales = _aggregate_positive_sales(spark, data_dir, "product")
    spend = col("spend")
    market_stats = sales.groupBy(market_keys).agg(
        *alias_columns(
            n_suppliers=count("*"),
            spend=F.sum(spend),
            hhi=try_divide(F.sum(spend * spend), F.sum(spend) * F.sum(spend)) * 10_000,
            top1_share=F.max(spend) / F.sum(spend),
        )
    )
    top4_totals = (
        top_per_group(sales, market_keys, [desc("spend")], 4)
        .groupBy(market_keys)
        .agg(F.sum(spend).alias("top4"))
    )
    return (
        market_stats.join(top4_totals, market_keys)
        .withColumn("top4_share", col("top4") / spend)
        .drop("top4")
    )


def supplier_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly supplier retention, with cohorts defined by the quarter of the first sale."""
    lines = read_spend_lines(spark, data_dir, "supplier").dropna(subset="supplier")
    quarterly_sales = lines.groupBy(
        "supplier", trunc("day", "quarter").alias("quarter")
    ).agg(F.sum("spend").alias("spend"))
    cohort_age = (
        (year("quarter") - year("cohort")) * 4 + quarter("quarter") - quarter("cohort")
    )
    cohorts = (
        quarterly_sales.withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("supplier"))
        )
        .groupBy("cohort", cohort_age.alias("age"))
        .agg(*alias_columns(n_active=count("*"), spend=F.sum("spend")))
        .withColumn(
            "cohort_size",
            first("n_active").over(Window.partitionBy("cohort").orderBy("age")),
        )
    )
    retention = (col("n_active") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort", "age", "cohort_size", "n_active", retention, "spend"
    )


def supplier_opportunities(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Recommend open tenders to each supplier for products it already sells in the tender's region.

    All tenders for a product and region score the same for a supplier, so only the first ``top`` in tie-break
    order can be recommended. Pruning to those before the join gives exact results and keeps the join linear.
    """
    market_keys = ["product", "region"]
    tie_break_cols = [desc_nulls_last("closes_at"), "tender"]
    tender_rows = materialize(
        read_tender_rows(spark, data_dir, "estado", "region", "closes_at", "product")
    )
    headers = summarize_latest(
        tender_rows,
        "tender",
        **{name: F.max(name) for name in ("estado", "region", "closes_at")},
    )
    tender_products = tender_rows.select("tender", "periodo", "product").distinct()
    open_tender_products = join_skewed(
        tender_products, headers.filter(col("estado") == OPEN), ["tender", "periodo"]
    )

    lines = read_spend_lines(spark, data_dir, "supplier", *market_keys).dropna(
        subset=["supplier", *market_keys]
    )
    order_counts = lines.groupBy("supplier", *market_keys).agg(
        count_distinct("order").alias("n_orders")
    )
    scored_candidates = (
        join_skewed(
            order_counts,
            top_per_group(open_tender_products, market_keys, tie_break_cols, top),
            market_keys,
        )
        .groupBy("supplier", "tender", "closes_at")
        .agg(F.max("n_orders").alias("score"))
    )
    recommendations = top_per_group(
        scored_candidates, ["supplier"], [desc("score"), *tie_break_cols], top
    )
    return recommendations.select("supplier", "rank", "tender", "score", "closes_at")


def _aggregate_positive_sales(
    spark: SparkSession, data_dir: str, category_col: str
) -> DataFrame:
    """Return positive spend totals by year, supplier and product or segment, materialized as they are read twice."""
    lines = read_spend_lines(spark, data_dir, "supplier", category_col).dropna(
        subset=["supplier", category_col]
    )
    return materialize(
        lines.groupBy("year", category_col, "supplier")
        .agg(F.sum("spend").alias("spend"))
        .filter("spend > 0")
    )
