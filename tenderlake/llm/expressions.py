"""Helpers for building column expressions over arrays."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it on every use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def let_no_copy(value: Column, body: Callable[[Column], Column]) -> Column:
    """Like ``let``, for inner loops: uses an empty aggregate's finish step to avoid allocating an array or copying."""
    return aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Pass a nested value of any size to the JVM in one call, as JSON that Spark constant-folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(array, lambda _, index: index)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def runs_from_starts(starts: Column, n_elements: Column) -> Column:
    """Convert ascending ``starts`` into runs (``first``, ``count``) over an array of length ``n_elements``."""

    def build_runs(offsets: Column) -> Column:
        def build_run(start: Column, index: Column) -> Column:
            end = coalesce(get(offsets, index + 1), n_elements)
            return struct(start.alias("first"), (end - start).alias("count"))

        return transform(offsets, build_run)

    return let(starts, build_runs)


def run_positions(run: Column) -> Column:
    """Return the indices covered by a run from ``runs_from_starts``."""
    return sequence(run["first"], run["first"] + run["count"] - 1)


def run_elements(array: Column, run: Column) -> Column:
    """Return the elements in a run from ``runs_from_starts``. ``array`` should be materialized or bound by ``let``.

    This avoids ``slice``, which inside a lambda would copy the whole array for every run.
    """
    return transform(run_positions(run), lambda index: array[index])
