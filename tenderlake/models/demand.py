"""A year-ahead forecast of each product segment's monthly orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    log,
    month,
    nullif,
    regr_slope,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tenderlake.analytics.facts import read_spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.plans.calendar import FIRST_DAY, fill_missing_months

# A segment's own seasonality outweighs the market's above this many orders.
_SEASON_PRIOR_ORDERS = 10_000

# The weight of each year relative to the next, and the fraction of historical growth expected to continue.
_YEAR_WEIGHT = 0.5
_GROWTH_DAMPING = 0.7

# Cap on annual log growth. Larger changes are assumed to reflect data coverage rather than demand.
_MAX_GROWTH = 0.3


def forecast_year(demand: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` from the ``actual`` demand per ``segment`` and ``month`` in earlier years.

    The forecast is the segment's annual level times the month's seasonal share. Per-segment counts are
    noisy, so growth is estimated market-wide and monthly shares are shrunk toward the market's. There are
    at most 100 segments, which bounds the size of every window partition.
    """
    is_past = F.year("month") < year
    years_ago = year - F.year("month")
    segment_window = Window.partitionBy("segment")
    series = (
        fill_missing_months(demand, "segment", FIRST_DAY, date(year, 12, 31))
        .withColumn("past", when(is_past, col("actual")))
        .withColumns(
            {
                "market_year": F.sum("past").over(Window.partitionBy(F.year("month"))),
                "market_season": F.sum("past").over(Window.partitionBy(month("month"))),
            }
        )
    )
    trend = regr_slope(log(nullif("market_year", lit(0))), F.year("month")).over(
        segment_window
    )
    market_month_share = try_divide(
        "market_season",
        F.sum(when(~is_past, col("market_season"))).over(segment_window),
    )
    segment_month_total = F.sum("past").over(
        Window.partitionBy("segment", month("month"))
    )
    fitted = series.withColumn(
        "n_past", F.sum("past").over(segment_window)
    ).withColumns(
        {
            "growth": greatest(
                least(zeroifnull(trend), lit(_MAX_GROWTH)), lit(-_MAX_GROWTH)
            ),
            "share": (segment_month_total + market_month_share * _SEASON_PRIOR_ORDERS)
            / (col("n_past") + _SEASON_PRIOR_ORDERS),
        }
    )

    weight = when(col("market_year") > 0, F.pow(lit(_YEAR_WEIGHT), years_ago))
    trend_adjusted = col("past") * exp(
        col("growth") * (years_ago - 1 + _GROWTH_DAMPING)
    )
    level = (
        try_divide(
            F.sum(trend_adjusted * weight).over(segment_window),
            F.sum(weight).over(segment_window),
        )
        * 12
    )
    predictions = alias_columns(
        baseline=avg(when(years_ago == 1, col("past"))).over(segment_window),
        forecast=level * col("share"),
    )
    forecast = fitted.select("segment", "month", "actual", *predictions, "n_past")
    return forecast.filter(~is_past & (col("n_past") > 0)).drop("n_past")


def demand_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Forecast each segment's monthly orders a year ahead, with actuals and the prior year's mean as a baseline."""
    lines = read_spend_lines(spark, data_dir, "segment").dropna(subset="segment")
    by_segment_month = lines.groupBy("segment", trunc("day", "month").alias("month"))
    return forecast_year(
        by_segment_month.agg(count_distinct("order").alias("actual")), year
    )
