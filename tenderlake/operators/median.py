"""Exact medians that, unlike Spark's ``median``, never buffer a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.joins import join_null_safe


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Return ``keys``, ``n_values`` and the exact ``median`` of the non-null values in each group.

    The first pass bounds the median with approximate percentiles. The second counts the values on either side
    of the bounds and ranks only the distinct values between them, at most ``6 / accuracy`` of the group.
    ``accuracy`` affects performance only. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    values_df = df.select(*keys, col(value_col).alias("_value")).filter(
        col("_value").isNotNull()
    )
    margin = min(2 / accuracy, 0.5)
    bounds_df = values_df.groupBy(*keys).agg(
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    value = col("_value")
    lower_bound = col("_bracket")[0]
    upper_bound = col("_bracket")[1]
    side = when(value < lower_bound, -1).when(value > upper_bound, 1).otherwise(0)
    histogram_df = (
        join_null_safe(values_df, bounds_df, keys)
        .groupBy(*keys, *alias_columns(_side=side, _inside=when(side == 0, value)))
        .agg(*alias_columns(_n=count("*"), _least=F.min(value), _greatest=F.max(value)))
    )

    # In a small group, a middle value can fall just outside the bounds; it is then the nearest value on that side.
    group_window = Window.partitionBy(*keys)
    ranked_df = histogram_df.withColumns(
        {
            "_value": when(col("_side") < 0, col("_greatest")).otherwise(col("_least")),
            "_up_to": F.sum("_n").over(group_window.orderBy("_side", "_inside")),
            "n_values": F.sum("_n").over(group_window),
        }
    )
    twice_rank = col("_up_to") * 2
    lower_median = F.min(when(twice_rank >= col("n_values"), value))
    upper_median = F.min(when(twice_rank > col("n_values"), value))
    return ranked_df.groupBy(*keys, "n_values").agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )
