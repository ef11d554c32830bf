"""Daily spend per region, corrected for late, redelivered and cancelled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, month, year

from tenderlake.analytics.facts import parse_order_lines, staged_line_columns
from tenderlake.functions.columns import alias_columns
from tenderlake.operators.deliveries import fingerprint_rows
from tenderlake.operators.frames import create_literal_df
from tenderlake.operators.regions import standardize_region
from tenderlake.sources.tables import ORDERS, read_region_map, stream_table
from tenderlake.storage.current_lines import CurrentLinesTable
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.storage.versions import VersionedTable
from tenderlake.streaming.runs import for_each_batch

_TOTALS_SCHEMA = (
    "day date, region string, n_lines bigint, n_orders bigint, spend double"
)


def track_daily_spend(
    orders: DataFrame, region_map: DataFrame, folder: str
) -> DataFrame:
    """Apply a stream of staged order rows to the tables in ``folder``, and return the daily totals.

    Each micro-batch is merged into a table of current lines. The affected months are then fully recomputed,
    so retracting spend does not accumulate floating-point error. No other month's lines are read.
    """
    order_lines = parse_order_lines(
        fingerprint_rows(orders, "ID", staged_line_columns("region")), "region"
    )

    def get_totals_table(spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{folder}/table")

    def read_totals(spark: SparkSession) -> DataFrame:
        return (
            get_totals_table(spark).read()
            if get_totals_table(spark).is_sealed()
            else create_literal_df(spark, [], _TOTALS_SCHEMA)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        current_lines = CurrentLinesTable(spark, folder, "day")
        affected_months = current_lines.merge(batch_df)
        aggregations = alias_columns(
            n_lines=count("*"),
            n_orders=count_distinct("document"),
            spend=F.sum("spend"),
        )
        recomputed_df = (
            current_lines.table.read_partitions(affected_months)
            .filter("is_spend")
            .groupBy("day", "region")
            .agg(*aggregations)
        )
        affected_months_df = create_literal_df(
            spark, affected_months, "year int, month int"
        )
        join_condition = (year("day") == col("year")) & (month("day") == col("month"))
        get_totals_table(spark).write(
            read_totals(spark)
            .join(affected_months_df, join_condition, "anti")
            .unionByName(recomputed_df)
        )

    for_each_batch(standardize_region(order_lines, region_map), folder, process_batch)
    return read_totals(orders.sparkSession)


def stream_daily_spend(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update daily spend per region. A newer delivery of an order supersedes earlier ones."""
    folder = f"{resolve_output_folder(spark, output)}/streams/daily_spend"
    return track_daily_spend(
        stream_table(spark, data_dir, ORDERS), read_region_map(spark, data_dir), folder
    )
