"""Streaming jobs for tenders and bidder extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct

from tenderlake.analytics.facts import parse_bid_rows, parse_tender_rows
from tenderlake.functions.columns import alias_columns
from tenderlake.plans.silver import BIDDERS, union_inputs, get_input_names
from tenderlake.sources.tables import TENDERS, stream_table
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.streaming.runs import append_to_table, upsert_into_table

_STATUS_FIELDS = ("estado", "awarded_at", "awarded_amount")


def aggregate_tender_status(tenders: DataFrame) -> DataFrame:
    """Return each tender's delivery statistics and latest status and award from batch or streaming input.

    Values are ranked by delivery period first, so out-of-order and duplicate rows do not affect the result.
    """
    delivery_stats = alias_columns(
        first_periodo=F.min("periodo"),
        last_periodo=F.max("periodo"),
        n_deliveries=size(collect_set("periodo")),
    )
    latest_values = [
        F.max(struct("periodo", name))[name].alias(name) for name in _STATUS_FIELDS
    ]
    status_df = (
        parse_tender_rows(tenders, *_STATUS_FIELDS)
        .groupBy("tender")
        .agg(*delivery_stats, *latest_values)
    )
    return status_df.withColumn("n_deliveries", col("n_deliveries").cast("bigint"))


def stream_tender_status(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each tender's latest status from monthly deliveries, which may arrive out of order."""
    status_df = aggregate_tender_status(stream_table(spark, data_dir, TENDERS))
    return upsert_into_table(
        status_df,
        f"{resolve_output_folder(spark, output)}/streams/tender_status",
        ["tender"],
    )


def stream_bid_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate bid outcomes across all bidder extracts and append them to a table."""
    extracts = union_inputs(
        [
            stream_table(spark, data_dir, name)
            for name in get_input_names(spark, data_dir, BIDDERS)
        ]
    )
    return append_to_table(
        parse_bid_rows(extracts).dropDuplicates(),
        f"{resolve_output_folder(spark, output)}/streams/bid_outcomes",
    )
