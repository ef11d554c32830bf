"""Daily purchasing activity report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tenderlake.analytics.facts import read_spend_lines, read_tenders
from tenderlake.functions.columns import alias_columns
from tenderlake.plans.calendar import build_calendar


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with each day's order count, spend and published tender count.

    Days without activity are zero-filled, which exposes gaps in the source deliveries and year-end spikes.
    """
    daily_orders = (
        read_spend_lines(spark, data_dir)
        .groupBy(alias_columns(fecha="day"))
        .agg(*alias_columns(n_orders=count_distinct("order"), spend=F.sum("spend")))
    )
    daily_tenders = (
        read_tenders(spark, data_dir, "published_at")
        .groupBy(alias_columns(fecha=col("published_at").cast("date")))
        .agg(count("*").alias("n_tenders"))
    )
    return (
        build_calendar(spark)
        .join(daily_orders, "fecha", "left")
        .join(daily_tenders, "fecha", "left")
        .fillna(0)
    )
