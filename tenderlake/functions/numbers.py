"""Parsing of amounts and counts with decimal commas, thousands separators, currency symbols or exponents."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from tenderlake.functions.columns import ColumnOrName, as_column
from tenderlake.functions.text import SPACE

# Amounts above ten billion pesos are treated as data entry errors.
OUTLIER_LIMIT = 10_000_000_000

_NUMBER_PATTERNS = (
    r"\d{1,3}(?:\.\d{3})++,\d+",
    r"\d{1,3}(?:\.\d{3}){2,}+",
    r"\d{1,3}(?:,\d{3})++\.\d+",
    r"\d{1,3}(?:,\d{3}){2,}+",
    r"\d*+,\d+",
    r"(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?",
)
_NUMBER_IN_TEXT = rf"^[^\d+\-.,]*+([+-]?(?:{'|'.join(_NUMBER_PATTERNS)}))(?<=\d)\D*+\z"

# Fast path: nearly all amounts match this pattern and can skip the more expensive steps.
_BARE_NUMBER = r"^\d{1,18}+[.,]?+\d{0,18}+\z"

# In a well-formed number, a thousands separator is followed by another separator or preceded by the same one.
_THOUSANDS_SEPARATOR = r"[.,](?=\d{3}[.,])|(?<=\.\d{3})\.|(?<=,\d{3}),"

_MAX_BIGINT = 2**63 - 1


def parse_amount(text: ColumnOrName, *, compat: bool = False) -> Column:
    """Parse an amount as a finite double, returning null on failure.

    ``$ 1.234,50``, ``1,234.5`` and ``1234,5`` are the same amount. A single separator is always decimal, so
    ``1.234`` and ``1,234`` both mean 1.234. ``compat`` enables legacy parsing, which keeps only digits,
    dots and minus signs and therefore parses ``17,5`` as 175.
    """
    text = as_column(text)
    # Failed casts are slow, so skip the cast for null tokens, which can fill an entire column.
    has_digit = text.rlike(r"\d")
    if compat:
        return when(has_digit, _to_finite_double(regexp_replace(text, r"[^\d.\-]", "")))
    number = regexp_extract(regexp_replace(text, SPACE, ""), _NUMBER_IN_TEXT, 1)
    normalized = _normalize_decimal_separator(
        regexp_replace(number, _THOUSANDS_SEPARATOR, "")
    )
    fast_path = when(
        text.rlike(_BARE_NUMBER), _normalize_decimal_separator(text).cast("double")
    )
    return fast_path.when(has_digit, _to_finite_double(normalized))


def parse_count(text: ColumnOrName, *, compat: bool = False) -> Column:
    """Parse a count as an amount truncated toward zero, returning null on bigint overflow.

    ``compat`` enables legacy parsing, which keeps only digits and therefore parses ``7.0`` as 70.
    """
    if compat:
        return digits_to_bigint(regexp_replace(text, r"\D", ""))
    # The cast clamps 2**63 to the maximum bigint. No double represents that value exactly, so it signals overflow.
    return nullif(parse_amount(text).try_cast("bigint"), lit(_MAX_BIGINT))


def digits_to_bigint(digits: Column) -> Column:
    """Cast a string of digits to bigint, returning null if it is empty or overflows."""
    return nullif(digits, lit("")).try_cast("bigint")


def is_outlier(amount: ColumnOrName, limit: float = OUTLIER_LIMIT) -> Column:
    """Return whether the amount exceeds the limit, or false if it is null."""
    return coalesce(as_column(amount) > limit, lit(False))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round half to even to two places, using decimals to avoid floating-point error."""
    decimal_type = "decimal(19,0)"
    ratio = try_divide(
        as_column(numerator).cast(decimal_type),
        as_column(denominator).cast(decimal_type),
    )
    return bround(ratio, 2).cast("double")


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts in each group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def _normalize_decimal_separator(number: Column) -> Column:
    return replace(number, lit(","), lit("."))


def _to_finite_double(number: Column) -> Column:
    # Filter a single-element array to check for infinity without duplicating the underlying expression.
    value_array = array(number.try_cast("double"))
    return get(array_remove(array_remove(value_array, math.inf), -math.inf), 0)
