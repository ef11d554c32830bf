"""Risk indicators that flag purchases for review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, datediff, lag, when

from tenderlake.analytics.facts import read_spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import parse_day
from tenderlake.functions.rut import plain_body
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.operators.joins import join_skewed
from tenderlake.sources.tables import REGISTRY, read_table
from tenderlake.storage.scratch import materialize


def direct_purchase_bursts(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 7, min_orders: int = 3
) -> DataFrame:
    """Detect possible order splitting by sessionizing each buyer/supplier pair's direct purchases into bursts.

    The window runs over distinct days, so partition size is bounded by the calendar regardless of order volume.
    """
    pair_keys = ["buyer", "supplier"]
    lines = (
        read_spend_lines(spark, data_dir, *pair_keys, "is_direct")
        .filter("is_direct")
        .dropna(subset=pair_keys)
    )
    orders = materialize(
        lines.groupBy(*pair_keys, "day", "order").agg(F.sum("spend").alias("spend"))
    )

    pair_window = Window.partitionBy(pair_keys).orderBy("day")
    is_same_burst = datediff("day", lag("day").over(pair_window)) <= max_gap_days
    burst_days = (
        orders.select(*pair_keys, "day")
        .distinct()
        .withColumn("run_start", when(is_same_burst, None).otherwise(col("day")))
        .withColumn("first_day", F.max("run_start").over(pair_window))
    )
    return (
        join_skewed(orders, burst_days, [*pair_keys, "day"])
        .groupBy(*pair_keys, "first_day")
        .agg(
            *alias_columns(
                last_day=F.max("day"),
                n_orders=count_distinct("order"),
                spend=F.sum("spend"),
            )
        )
        .filter(col("n_orders") >= min_orders)
    )


def find_closed_companies(registry: DataFrame) -> DataFrame:
    """Return each ``supplier`` that the registry shows as closed and not reopened, with its ``closed_on`` date."""
    filings = registry.select(
        alias_columns(
            supplier=plain_body("rut"),
            closed_on=parse_day("fecha_termino_de_giro"),
            started_on=parse_day("fecha_inicio_de_actividades_vige"),
        )
    )
    latest_date_aggs = [F.max(name).alias(name) for name in ("closed_on", "started_on")]
    companies = (
        with_pushdown_barrier(filings).groupBy("supplier").agg(*latest_date_aggs)
    )
    return companies.filter(
        col("closed_on") >= coalesce("started_on", "closed_on")
    ).drop("started_on")


def orders_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that received orders after their registered closure date."""
    measures = alias_columns(
        n_orders=count_distinct("order"),
        n_buyers=count_distinct("buyer"),
        spend=F.sum("spend"),
        last_order=F.max("day"),
    )
    lines = read_spend_lines(spark, data_dir, "supplier", "buyer")
    return (
        join_skewed(
            lines,
            find_closed_companies(read_table(spark, data_dir, REGISTRY)),
            ["supplier"],
        )
        .filter(col("day") > col("closed_on"))
        .groupBy("supplier", "closed_on")
        .agg(*measures)
    )
