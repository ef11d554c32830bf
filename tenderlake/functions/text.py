"""Column functions for cleaning free text and parsing boolean flags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    map_from_arrays,
    rlike,
    substring,
    try_element_at,
    upper,
    when,
)

from tenderlake.functions.columns import ColumnOrName, as_column

# Every character with the Unicode property White_Space, and the same set as a regular expression.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Tokens treated as null, ignoring case and surrounding whitespace.
NULL_TOKENS = ("NULL", "NONE", "NA", "N/A", "-")

# The narrower list used by registry staging, matched case-sensitively and without trimming.
EXACT_NULL_TOKENS = ("NA", "N/A", "null", "")

BOOLEAN_TOKENS = {
    "1": True,
    "TRUE": True,
    "SI": True,
    "SÍ": True,
    "0": False,
    "FALSE": False,
    "NO": False,
}

_HAS_VALUE = rf"^(?!{SPACE}*+(?i:{'|'.join(NULL_TOKENS)})?{SPACE}*+\z)"


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_value(text: ColumnOrName) -> Column:
    """Check that the text is neither blank nor a null token. Return null for null input."""
    text = as_column(text)
    return _starts_with_digit(text) | text.rlike(_HAS_VALUE)


def clean_text(text: ColumnOrName) -> Column:
    """Trim the text and replace empty strings and null tokens with null."""
    text = as_column(text)
    return when(_is_trivially_clean(text), text).when(
        text.rlike(_HAS_VALUE), trim_white_space(text)
    )


def upper_text(text: ColumnOrName) -> Column:
    """Clean and uppercase the text, preserving accents and internal whitespace."""
    return upper(clean_text(text))


def nullify_exact_tokens(text: ColumnOrName) -> Column:
    """Replace values in ``EXACT_NULL_TOKENS`` with null and leave all others unchanged."""
    text = as_column(text)
    return when(~text.isin(*EXACT_NULL_TOKENS), text)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean using ``BOOLEAN_TOKENS``. Return null for unrecognized values."""
    token_map = map_from_arrays(
        lit(list(BOOLEAN_TOKENS)), lit(list(BOOLEAN_TOKENS.values()))
    )
    return try_element_at(token_map, upper(trim_white_space(text)))


def product_code(text: ColumnOrName) -> Column:
    """Return the trimmed product code if it is exactly eight digits, otherwise null."""
    return when(
        rlike(text, lit(rf"^{SPACE}*+\d{{8}}{SPACE}*+\z")), trim_white_space(text)
    )


def product_segment(text: ColumnOrName) -> Column:
    """Return the first two digits of a well-formed product code."""
    return substring(product_code(text), 1, 2)


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < ":")


def _is_trivially_clean(text: Column) -> Column:
    """Check whether the text starts and ends with visible ASCII and cannot be a null token.

    Most values take this fast path, which compares a few bytes and is much cheaper than regex matching and trimming.
    The comparisons share one binary copy of the value; string comparisons would each re-read the column.
    """
    raw_bytes = text.cast("binary")
    last_byte = substring(raw_bytes, -1, 1)
    is_not_null_token = (
        (length(raw_bytes) > max(map(len, NULL_TOKENS)))
        | (raw_bytes < b"N")
        | raw_bytes.between(b"O", b"m")
    )
    return (
        (raw_bytes >= b".")
        & (raw_bytes < b"~")
        & is_not_null_token
        & (last_byte > b" ")
        & (last_byte < b"~")
    )
