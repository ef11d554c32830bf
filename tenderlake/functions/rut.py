"""Parse and validate tax IDs (RUT): a numeric body followed by a modulo-11 check digit."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    substring,
    substring_index,
    upper,
    when,
)

from tenderlake.functions.columns import ColumnOrName, as_column
from tenderlake.functions.numbers import digits_to_bigint
from tenderlake.functions.text import SPACE

# Minimum length for a key to be a usable identifier.
MIN_KEY_LENGTH = 3

# Cyclic modulo-11 weights, and the check digit for each remainder from 0 to 10.
_WEIGHTS = (2, 3, 4, 5, 6, 7)
_DIGIT_BY_REMAINDER = "0K987654321"

# Only digits and K are significant; the last one is the check digit. The standard format has a fast path.
_CHECK_DIGIT = r"([\dKk])[^\dKk]*+\z"
_STANDARD_RUT_PATTERN = r"^\d[\d.]*+-[\dK]\z"

_BIGINT_DIGITS = 19
_LEGACY_DIGITS = 12
_MIN_BODY_WIDTH = 5


def rut_body(text: ColumnOrName) -> Column:
    """The body of a RUT in any spelling: ``76.063.553-7`` and ``760635537`` both give 76063553."""
    text = as_column(text)
    digits = when(text.rlike(_STANDARD_RUT_PATTERN), rut_key(text)).when(
        text.rlike(rf"^[^\dKk]*+\d[^Kk]*{_CHECK_DIGIT}"),
        regexp_replace(text, rf"{_CHECK_DIGIT}|\D", ""),
    )
    return digits.try_cast("bigint")


def rut_digit(text: ColumnOrName) -> Column:
    """Extract the check digit without validating it. Return null if the body contains a K."""
    text = as_column(text)
    return when(text.rlike(_STANDARD_RUT_PATTERN), substring(text, -1, 1)).when(
        text.rlike(f"^[^Kk]*{_CHECK_DIGIT}"),
        upper(regexp_extract(text, _CHECK_DIGIT, 1)),
    )


def plain_body(text: ColumnOrName) -> Column:
    """Parse a body stored without its check digit (the tax registry format). Return null unless it is all digits."""
    return digits_to_bigint(regexp_extract(text, rf"^{SPACE}*+(\d++){SPACE}*+\z", 1))


def rut_key(text: ColumnOrName) -> Column:
    """Return the text before the first hyphen, without dots, so that unparseable RUTs keep distinct keys."""
    return replace(substring_index(text, "-", 1), lit("."))


def format_rut(body: ColumnOrName, digit: ColumnOrName) -> Column:
    """Format a RUT in the canonical ``body-digit`` form, zero-padding the body to at least five digits."""
    digits = as_column(body).cast("string")
    return concat(
        lpad(digits, greatest(length(digits), lit(_MIN_BODY_WIDTH)), "0"),
        lit("-"),
        digit,
    )


def check_digit(body: ColumnOrName, *, compat: bool = False) -> Column:
    """Compute the expected check digit for a RUT body.

    Weights are applied from the right. ``compat`` selects the legacy rule, which applies them from the left to
    at most twelve digits and therefore rejects most valid RUTs. ``body`` is evaluated once per digit, so pass a
    materialized column rather than an expensive expression.
    """
    body = as_column(body)
    if compat:
        body = reverse(substring(body.cast("string"), 1, _LEGACY_DIGITS)).cast("bigint")
    weighted_sum = sum(
        call_function("div", body, lit(10**position))
        % 10
        * _WEIGHTS[position % len(_WEIGHTS)]
        for position in range(_LEGACY_DIGITS if compat else _BIGINT_DIGITS)
    )
    return substring(lit(_DIGIT_BY_REMAINDER), (weighted_sum % 11 + 1).cast("int"), 1)


def is_valid_rut(
    body: ColumnOrName, digit: ColumnOrName, *, compat: bool = False
) -> Column:
    """Check whether ``digit`` is the correct check digit for ``body``. Return false if either is null."""
    return coalesce(check_digit(body, compat=compat) == upper(digit), lit(False))
