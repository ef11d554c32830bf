"""Functions for file headers represented as arrays of column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    lower,
    size,
    split,
    transform,
    translate,
    when,
)

from tenderlake.functions.columns import ColumnOrName, as_column
from tenderlake.functions.text import trim_white_space


def normalize_header(header: ColumnOrName) -> Column:
    """Trim and lowercase each name and replace spaces with ``_``, preserving accents."""
    return transform(
        header, lambda name: translate(lower(trim_white_space(name)), " ", "_")
    )


def unpack_header(header: ColumnOrName) -> Column:
    """Split a comma-separated header that was read as a single column. Multi-column headers are unchanged."""
    header = as_column(header)
    return when(size(header) == 1, split(header[0], ",")).otherwise(header)


def header_position(header: ColumnOrName, name: Column) -> Column:
    """Return the zero-based index of the first exact match, else of the unique case-insensitive match, else null."""
    lowercased = _lowercase_header(header)
    exact_pos = array_position(header, name)
    n_matches = size(lowercased) - size(array_remove(lowercased, lower(name)))
    return (
        when(exact_pos > 0, exact_pos).when(
            n_matches == 1, array_position(lowercased, lower(name))
        )
        - 1
    ).cast("int")


def _lowercase_header(header: ColumnOrName) -> Column:
    return transform(header, lambda name: lower(name))
