"""Public spend reports by month, region, product segment, buyer and supplier size."""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    trunc,
    try_divide,
    when,
    year,
)

from tenderlake.analytics.facts import read_spend_lines
from tenderlake.functions.columns import alias_columns, string_array_literal
from tenderlake.functions.numbers import parse_count, sum_or_zero
from tenderlake.functions.rut import plain_body
from tenderlake.functions.sketches import distinct_sketch
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.operators.median import exact_median
from tenderlake.plans.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    fill_missing_months,
)
from tenderlake.sources.tables import REGISTRY, read_table
from tenderlake.storage.scratch import materialize, resolve_output_folder
from tenderlake.storage.table import store

# Spend cube dimensions, each mapped to the letter used in level (grouping set) names.
_CUBE_DIMENSIONS = {"year": "Y", "region": "R", "segment": "S"}
_CUBE_LEVELS = list(
    map("".join, product(*((letter, "-") for letter in _CUBE_DIMENSIONS.values())))
)


def monthly_regional_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional spend for every calendar month, with per-working-day, year-to-date and prior-year values."""
    lines = read_spend_lines(spark, data_dir, "region")
    monthly_totals = lines.groupBy("region", trunc("day", "month").alias("month")).agg(
        *alias_columns(n_orders=count_distinct("order"), spend=F.sum("spend"))
    )
    months = build_calendar(spark).groupBy(trunc("fecha", "month").alias("month"))
    working_days = months.agg(F.sum("es_dia_laboral").alias("working_days"))
    trend_cols = alias_columns(
        spend_per_working_day=col("spend") / col("working_days"),
        spend_ytd=F.sum("spend").over(
            Window.partitionBy("region", year("month")).orderBy("month")
        ),
        spend_prior_year=lag("spend", 12).over(
            Window.partitionBy("region").orderBy("month")
        ),
    )
    filled_totals = fill_missing_months(monthly_totals, "region").join(
        working_days, "month"
    )
    return filled_totals.select("month", "region", "n_orders", "spend", *trend_cols)


def spend_cube(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export spend with exact distinct counts for every combination of year, region and product segment.

    Orders, buyers and suppliers are pre-aggregated to the finest grain of the cube, so even hot keys have few rows.
    Each member is counted in only one cell of every group it belongs to. This makes distinct counts additive,
    like spend, so only the cell totals are replicated across the eight levels.
    """
    lines = read_spend_lines(spark, data_dir, "region", "segment", "buyer", "supplier")
    member_kinds = ("order", "buyer", "supplier")
    exploded_members = posexplode(
        array([col(kind).cast("string") for kind in member_kinds])
    ).alias("kind", "member")
    is_kind = {
        kind: col("kind") == position for position, kind in enumerate(member_kinds)
    }
    # Each line appears once per member kind, so only buyer rows carry the totals to avoid overcounting.
    member_totals = (
        lines.select(*_CUBE_DIMENSIONS, "spend", exploded_members)
        .groupBy(*_CUBE_DIMENSIONS, "kind", "member")
        .agg(
            *alias_columns(
                n_lines=count_if(is_kind["buyer"]),
                spend=F.sum(when(is_kind["buyer"], col("spend"))),
            )
        )
    )
    sum_aggs = alias_columns(n_lines=F.sum("n_lines"), spend=F.sum("spend"))
    first_row_counts = [count_if(level).alias(level) for level in _CUBE_LEVELS]
    cell_totals = (
        _flag_first_member_rows(member_totals)
        .groupBy(*_CUBE_DIMENSIONS, "kind")
        .agg(*sum_aggs, *first_row_counts)
    )
    cells_by_level = cell_totals.unpivot(
        [*_CUBE_DIMENSIONS, "kind", "n_lines", "spend"],
        _CUBE_LEVELS,
        "level",
        "n_members",
    )
    level = col("level")
    grouping_cols = [
        when(level.contains(letter), col(name)).alias(name)
        for name, letter in _CUBE_DIMENSIONS.items()
    ]
    distinct_counts = [
        F.sum(when(is_kind[kind], col("n_members"))).alias(f"n_{kind}s")
        for kind in member_kinds
    ]
    cube = cells_by_level.groupBy("level", *grouping_cols).agg(
        *sum_aggs, *distinct_counts
    )
    return store(cube, f"{resolve_output_folder(spark, output)}/exports/spend_cube")


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's distinct suppliers and orders by month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    lines = read_spend_lines(spark, data_dir, "segment", "supplier").dropna(
        subset="segment"
    )
    monthly_sketches = lines.groupBy(
        "segment", trunc("day", "month").alias("month")
    ).agg(
        *alias_columns(
            n_lines=count("*"),
            suppliers=distinct_sketch("supplier"),
            orders=distinct_sketch("order"),
        )
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
        for name in ("suppliers", "orders")
    ]
    by_period = monthly_sketches.withColumn("period", explode(periods)).groupBy(
        "segment", "period"
    )
    return by_period.agg(F.sum("n_lines").alias("n_lines"), *estimates)


def regional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each buyer region's yearly spend by supplier region."""
    lines = read_spend_lines(spark, data_dir, "region", "supplier_region", "supplier")
    group_keys = ["year", "buyer_region", "supplier_region"]
    flows = (
        lines.withColumnRenamed("region", "buyer_region")
        .groupBy(group_keys)
        .agg(
            *alias_columns(n_suppliers=count_distinct("supplier"), spend=F.sum("spend"))
        )
    )
    is_local = coalesce(col("buyer_region") == col("supplier_region"), lit(False))
    share = try_divide(
        "spend", F.sum("spend").over(Window.partitionBy("year", "buyer_region"))
    )
    return flows.select(
        *group_keys,
        is_local.alias("is_local"),
        "n_suppliers",
        "spend",
        share.alias("share"),
    )


def spend_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly spend by the supplier's latest filed sales band as of that year.

    Each filing is exploded to all calendar years from its filing year onward, which turns the as-of join into an
    equi-join with one row per supplier and year on each side.
    """
    filings = read_table(spark, data_dir, REGISTRY).select(
        alias_columns(
            supplier=plain_body("rut"),
            filed=parse_count("anno_comercial"),
            band=parse_count("tramo_segun_ventas"),
        )
    )
    sales_bands = (
        with_pushdown_barrier(filings)
        .dropna()
        .withColumn("year", explode(sequence(lit(FIRST_DAY.year), lit(LAST_DAY.year))))
        .filter(col("filed") <= col("year"))
        .groupBy("supplier", "year")
        .agg(F.max(struct("filed", "band"))["band"].alias("sales_band"))
    )
    sales = (
        read_spend_lines(spark, data_dir, "supplier")
        .groupBy("supplier", "year")
        .agg(*alias_columns(n_lines=count("*"), spend=F.sum("spend")))
    )
    return (
        sales.join(sales_bands, ["supplier", "year"], "left")
        .groupBy("year", "sales_band")
        .agg(
            *alias_columns(
                n_lines=F.sum("n_lines"),
                n_suppliers=count("supplier"),
                spend=F.sum("spend"),
            )
        )
        .withColumn(
            "share",
            try_divide("spend", F.sum("spend").over(Window.partitionBy("year"))),
        )
    )


def buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer by year: volume, direct and quick purchase spend, median order value and top supplier."""
    lines = read_spend_lines(
        spark, data_dir, "buyer", "supplier", "is_direct", "is_quick"
    ).dropna(subset="buyer")
    group_keys = ["buyer", "year"]
    spend = col("spend")
    spend_aggs = {
        "spend": F.sum(spend),
        "direct_spend": sum_or_zero(when(col("is_direct"), spend)),
        "quick_spend": sum_or_zero(when(col("is_quick"), spend)),
    }
    purchases = materialize(
        lines.groupBy(*group_keys, "order", "supplier").agg(
            *alias_columns(**spend_aggs)
        )
    )

    sum_aggs = [F.sum(name).alias(name) for name in spend_aggs]
    sort_key = struct(spend, (-col("supplier")).alias("tie_break"), "supplier")
    top_supplier = F.max(when(col("supplier").isNotNull(), sort_key))
    supplier_totals = purchases.groupBy(*group_keys, "supplier").agg(*sum_aggs)
    profile = supplier_totals.groupBy(group_keys).agg(
        *sum_aggs, *alias_columns(n_suppliers=count("supplier"), top=top_supplier)
    )
    order_stats = exact_median(
        purchases.groupBy(*group_keys, "order").agg(F.sum(spend).alias("spend")),
        group_keys,
        "spend",
    )
    return profile.join(order_stats, group_keys).select(
        *group_keys,
        col("n_values").alias("n_orders"),
        "n_suppliers",
        *spend_aggs,
        *alias_columns(
            median_order="median",
            top_supplier="top.supplier",
            top_supplier_spend="top.spend",
        ),
    )


def _flag_first_member_rows(df: DataFrame) -> DataFrame:
    """Add a boolean column per cube level that flags the first row of each non-null ``member`` in each group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all eight levels.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    for offset in range(len(dimensions)):
        rotation = dimensions[offset:] + dimensions[:offset]
        first_row_flags = {}
        member_window = Window.partitionBy("member", "kind").orderBy(rotation)
        for level in _CUBE_LEVELS:
            level_dimensions = [
                name for name, letter in _CUBE_DIMENSIONS.items() if letter in level
            ]
            if level not in df.columns and set(level_dimensions) == set(
                rotation[: len(level_dimensions)]
            ):
                matches_previous = [
                    lag(name).over(member_window).eqNullSafe(col(name))
                    for name in ("member", *level_dimensions)
                ]
                first_row_flags[level] = col("member").isNotNull() & ~reduce(
                    and_, matches_previous
                )
        df = df.withColumns(first_row_flags)
    return df
