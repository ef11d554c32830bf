"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

from tenderlake.functions.columns import ColumnOrName

# 2**14 registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)
