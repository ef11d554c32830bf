"""Deterministic range partitioning on a sort key, for globally ordered data too large for a single task.

Spark's built-in range partitioning resamples in every job, so two jobs over the same rows get different boundaries.
Here the boundaries are computed once, so per-range totals from one job can serve as starting offsets in the next.
"""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, get, lit, struct, when, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tenderlake.llm.expressions import nested_literal

MAX_RANGES = 200_000


@dataclass(frozen=True)
class KeyRanges:
    """Range ``i`` covers the keys in ``(bounds[i - 1], bounds[i]]``; the last range has no upper bound."""

    key: StructType
    bounds: list[dict[str, Any]]

    @classmethod
    def of(cls, df: DataFrame, key_cols: list[str], n_ranges: int) -> "KeyRanges":
        """Build about ``n_ranges`` ranges, using a uniform, deterministic sample of the keys as bounds."""
        keys = df.select(key_cols)
        rows_per_range = 1 + keys.count() // min(n_ranges, MAX_RANGES)
        sample = (
            keys.filter(xxhash64(*key_cols) % rows_per_range == 0)
            .distinct()
            .orderBy(key_cols)
            .limit(2 * MAX_RANGES)
        )
        return cls(keys.schema, [row.asDict() for row in sample.collect()])

    def upper_bounds(self) -> Column:
        return nested_literal(self.bounds, ArrayType(self.key))

    def index(self) -> Column:
        """Return each row's range index: the number of bounds below its key, found by binary search."""
        key = struct(self.key.names)
        bounds = self.upper_bounds()
        n_steps = math.ceil(math.log2(len(self.bounds) + 2))
        steps = array([lit(1 << power) for power in reversed(range(n_steps))])
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get(bounds, acc + step - 1) < key, acc + step
            ).otherwise(acc),
        )
