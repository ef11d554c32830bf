"""Partition the pairwise comparisons within a group into task-sized blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.joins import join_skewed
from tenderlake.storage.scratch import materialize


def assign_blocks(
    df: DataFrame, group_col: str, id_col: str, is_query: Column, row_weight: Column
) -> DataFrame:
    """Add a ``block`` column so that each query-candidate pair within a group shares exactly one block.

    Rows where ``is_query`` is false are the candidates. Each side is hash-partitioned into slices whose
    ``row_weight`` sums to about 1. Rows are replicated only when the other side has multiple slices.
    """

    def count_slices(side: Column) -> Column:
        return greatest(ceil(F.sum(when(side, row_weight))), lit(1))

    slice_counts = df.groupBy(group_col).agg(
        *alias_columns(
            of_seekers=count_slices(is_query), of_others=count_slices(~is_query)
        )
    )
    large_groups = materialize(
        slice_counts.filter(col("of_seekers") * col("of_others") > 1)
    )
    n_query_slices, n_candidate_slices = (
        coalesce(name, lit(1)) for name in ("of_seekers", "of_others")
    )

    slice_id = pmod(
        xxhash64(id_col), when(is_query, n_query_slices).otherwise(n_candidate_slices)
    )
    query_blocks = sequence(
        slice_id * n_candidate_slices, (slice_id + 1) * n_candidate_slices - 1
    )
    candidate_blocks = sequence(
        slice_id, n_query_slices * n_candidate_slices - 1, n_candidate_slices
    )
    block = explode(when(is_query, query_blocks).otherwise(candidate_blocks))
    return join_skewed(df, large_groups, [group_col], "left").select(
        *df.columns, block.alias("block")
    )
