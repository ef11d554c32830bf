"""Ranking within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tenderlake.operators.joins import join_skewed

_BANDS_PER_DOUBLING = 64


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a lower ``value_col``, which must be positive.

    A window over a whole group would run in one task. Instead, one window covers the group's few log-scale bands
    and another covers the distinct values in each band. ``df`` is read twice, so materialize it first.
    """
    counts_df = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("band", floor(log2(value_col) * _BANDS_PER_DOUBLING))
    )
    bands_df = counts_df.groupBy(*keys, "band").agg(F.sum("count").alias("count"))

    def count_lower(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("count")

    band_offsets_df = bands_df.select(
        *keys, "band", count_lower(keys, "band").alias("in_lower_bands")
    )
    offsets_df = counts_df.withColumn(
        "in_own_band", count_lower([*keys, "band"], value_col)
    ).join(band_offsets_df, [*keys, "band"])
    ranks_df = offsets_df.select(
        *keys,
        value_col,
        (col("in_lower_bands") + col("in_own_band") + 1).alias(rank_col)
    )
    return join_skewed(df, ranks_df, [*keys, value_col])
