"""Deterministic sampling with an exact sample size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tenderlake.functions.columns import quoted
from tenderlake.session import get_parallelism
from tenderlake.storage.scratch import materialize

_COPIES_PER_RUN = 100_000


def exact_sample(
    df: DataFrame, fraction: float, seed: int, *, max_sorted: int = 10_000
) -> DataFrame:
    """Sample ``max(1, floor(fraction * N))`` of the N rows uniformly without replacement.

    Each row's sampling key is a hash of its content, its duplicate index and the seed. The rows with the lowest
    keys are selected, so the sample is independent of row order and partitioning. Histograms of the keys'
    leading bytes narrow down the cutoff until at most ``max_sorted`` candidates remain to be sorted.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    candidates_df = keyed_df = materialize(_with_sampling_keys(df, seed))
    n_candidates = keyed_df.count()
    n_needed = max(1, math.floor(Fraction(str(fraction)) * n_candidates))
    is_below_cutoff = lit(False)
    for shift in range(56, -1, -8):
        if n_candidates <= max_sorted:
            break
        bucket = shiftright("_ticket", shift)
        for cutoff, n_candidates in sorted(
            candidates_df.groupBy(bucket).count().collect()
        ):
            if n_needed <= n_candidates:
                break
            n_needed -= n_candidates
        is_below_cutoff = bucket < cutoff
        candidates_df = keyed_df.filter(bucket == cutoff)
    return (
        keyed_df.filter(is_below_cutoff)
        .unionByName(candidates_df.orderBy("_ticket").limit(n_needed))
        .drop("_ticket")
    )


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add the sampling key ``_ticket``. Duplicate rows are numbered in chunks spread across tasks to avoid skew."""
    columns = [quoted(name) for name in df.columns]
    chunk_starts = sequence(lit(1), "_copies", lit(_COPIES_PER_RUN))
    chunk_end = least("_copies", col("_first") + (_COPIES_PER_RUN - 1))
    return (
        df.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(chunk_starts))
        .repartition(get_parallelism(df.sparkSession), *columns, "_first")
        .withColumn("_copy", explode(sequence("_first", chunk_end)))
        .select(
            *columns,
            xxhash64(lit(seed), to_json(struct(columns)), "_copy").alias("_ticket"),
        )
    )
