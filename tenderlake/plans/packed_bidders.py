"""Parse and sample the bidder extract whose comma-separated records were staged into a single column."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.sampling import exact_sample
from tenderlake.operators.unpacking import unpack
from tenderlake.sources.tables import BIDDERS, PACKED_BIDDERS, read_table


def packed_bidders_repair(
    spark: SparkSession, data_dir: str, *, header: list[str] | None = None
) -> DataFrame:
    """Split the packed bidder records into columns and add each record's field count.

    The header defaults to the columns of the complete bidder table.
    """
    header = header or read_table(spark, data_dir, BIDDERS).columns
    return unpack(
        read_table(spark, data_dir, PACKED_BIDDERS), header, count_as="n_fields"
    )


def packed_bidders_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return a reproducible, exact-size sample of the packed bidder table, split into columns for inspection."""
    sample_df = exact_sample(
        read_table(spark, data_dir, PACKED_BIDDERS), fraction, seed
    )
    return unpack(sample_df, read_table(spark, data_dir, BIDDERS).columns)
