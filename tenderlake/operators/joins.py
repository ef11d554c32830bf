"""Join helpers for skewed keys and lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


def broadcast_if_small(lookup: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint to a narrow lookup with at most ``max_rows`` rows; return a larger one unchanged.

    This avoids shuffling a wide table when Spark overestimates the lookup's size or automatic
    broadcasting is disabled.
    """
    return (
        broadcast(lookup)
        if len(lookup.select().take(max_rows + 1)) <= max_rows
        else lookup
    )


def hint_large_lookup(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow lookup that grows with the wide table, avoiding a broadcast or sort."""
    return lookup.hint("shuffle_hash")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same name on both sides."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that lets adaptive query execution (AQE) split hot keys.

    AQE handles skew only if the join reads directly from two shuffles and its partitioning is not reused. A
    plain join to an aggregate on the same keys does not qualify, so a hot key goes to a single task.
    Null-safe keys are hashed differently from grouping keys, which forces separate shuffles for the join.
    """
    return join_null_safe(rows, lookup.dropna(subset=list(keys)), keys, how)
