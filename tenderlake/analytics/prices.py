"""Unit price reports. Order prices are grouped by product and unit of measure so that they are comparable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tenderlake.analytics.facts import read_spend_lines, read_tender_rows
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.text import product_segment
from tenderlake.operators.deliveries import drop_superseded
from tenderlake.operators.joins import join_skewed
from tenderlake.operators.median import exact_median
from tenderlake.operators.ranking import with_rank
from tenderlake.storage.scratch import materialize

_PRODUCT_UNIT_KEYS = ["product", "unit"]
_PERCENTILES = (25, 50, 75, 95)
_Z_SCORE_95 = 1.96


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's year-over-year price index: the geometric mean of product/unit median price ratios."""
    lines = materialize(
        _read_priced_lines(spark, data_dir).select(*_PRODUCT_UNIT_KEYS, "year", "price")
    )
    prior_year_window = (
        Window.partitionBy(_PRODUCT_UNIT_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    price_changes = exact_median(
        lines, [*_PRODUCT_UNIT_KEYS, "year"], "price"
    ).withColumn(
        "log_ratio", log("median") - log(F.max("median").over(prior_year_window))
    )
    return (
        price_changes.dropna(subset="log_ratio")
        .groupBy(product_segment("product").alias("segment"), "year")
        .agg(*alias_columns(n_goods=count("*"), price_ratio=exp(avg("log_ratio"))))
    )


def unit_price_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = 5, min_peers: int = 10
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the median for their product and unit."""
    priced_lines = _read_priced_lines(spark, data_dir, "item")
    lines = materialize(
        priced_lines.select(
            *alias_columns(id_oc="order", id_item="item"), *_PRODUCT_UNIT_KEYS, "price"
        )
    )
    median_prices = exact_median(lines, _PRODUCT_UNIT_KEYS, "price").filter(
        col("n_values") >= min_peers
    )
    price, median = col("price"), col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    classified_lines = join_skewed(lines, median_prices, _PRODUCT_UNIT_KEYS).select(
        *lines.columns,
        *alias_columns(median_price=median, n_peers="n_values", direction=direction),
    )
    return classified_lines.dropna(subset="direction")


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate price percentiles per product and unit, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "price", [percent / 100 for percent in _PERCENTILES], accuracy
    )
    price_stats = (
        _read_priced_lines(spark, data_dir)
        .groupBy(_PRODUCT_UNIT_KEYS)
        .agg(*alias_columns(n_lines=count("*"), quantiles=quantiles))
    )
    percentile_cols = [
        col("quantiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(_PERCENTILES)
    ]
    return price_stats.select(*_PRODUCT_UNIT_KEYS, "n_lines", *percentile_cols)


def direct_purchase_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price premium of direct purchases per segment, with a 95% confidence interval.

    Log price is regressed on ``is_direct`` with a fixed effect for each (product, unit, year) group. This only
    needs within-group sums of squares, so the lines are aggregated once and no model is trained.
    """
    lines = _read_priced_lines(spark, data_dir, "is_direct").dropna(subset="is_direct")
    y = log("price")
    x = col("is_direct").cast("double")
    aggs = {"n_lines": count("*"), "n_direct": count_if("is_direct")}
    aggs |= {"xx": regr_sxx(y, x), "xy": regr_sxy(y, x), "yy": regr_syy(y, x)}
    group_stats = (
        lines.groupBy(*_PRODUCT_UNIT_KEYS, "year")
        .agg(*alias_columns(**aggs))
        .filter(col("n_direct").between(1, col("n_lines") - 1))
    )
    segment_stats = group_stats.groupBy(
        product_segment("product").alias("segment")
    ).agg(*alias_columns(n_cells=count("*"), **{name: F.sum(name) for name in aggs}))
    slope = col("xy") / col("xx")
    residual_sum_squares = greatest(col("yy") - slope * col("xy"), lit(0.0))
    slope_variance = try_divide(
        residual_sum_squares, col("n_lines") - col("n_cells") - 1
    ) / col("xx")
    margin = _Z_SCORE_95 * sqrt(slope_variance)
    ratio_cols = alias_columns(
        price_ratio=exp(slope),
        ratio_low=exp(slope - margin),
        ratio_high=exp(slope + margin),
    )
    return segment_stats.select(
        "segment", "n_cells", "n_lines", "n_direct", *ratio_cols
    )


def offer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tender item's offers by price, compare them to the winning price and flag cheaper losing offers."""
    item_keys = ["tender", "item"]
    price = col("price")
    tender_rows = materialize(
        read_tender_rows(
            spark, data_dir, "item", "bidder", "offered_price", "awarded_quantity"
        )
    )
    priced_rows = drop_superseded(
        tender_rows.dropna(subset=["item", "bidder"]).filter("offered_price > 0"),
        tender_rows,
        "tender",
    )
    offer_aggs = alias_columns(
        price=F.min("offered_price"), won=count_if(col("awarded_quantity") > 0) > 0
    )
    offers = materialize(
        priced_rows.groupBy(*item_keys, col("bidder").alias("supplier")).agg(
            *offer_aggs
        )
    )
    item_stats = offers.groupBy(item_keys).agg(
        *alias_columns(
            n_offers=count("*"), winning_price=F.min(when(col("won"), price))
        )
    )
    comparison_cols = alias_columns(
        price_ratio=price / col("winning_price"),
        passed_over=price < col("winning_price"),
    )
    ranked_offers = join_skewed(
        with_rank(offers, item_keys, "price", "price_rank"), item_stats, item_keys
    )
    return ranked_offers.select(
        *offers.columns, "n_offers", "price_rank", "winning_price", *comparison_cols
    )


def _read_priced_lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return (
        read_spend_lines(spark, data_dir, *_PRODUCT_UNIT_KEYS, "price", *fields)
        .dropna(subset=_PRODUCT_UNIT_KEYS)
        .filter("price > 0")
    )
