"""Date parsing for the six supported formats. Values have no time zone, so session settings cannot shift them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    least,
    lit,
    regexp_replace,
    weekday,
    when,
)

from tenderlake.functions.columns import ColumnOrName, as_column
from tenderlake.functions.text import SPACE, trim_white_space

_YEAR = r"(?!0000)\d{4}"
_PART = r"\d\d?"
_TIME = rf"T{_PART}:{_PART}:{_PART}"
_FRACTION = r"\.\d{1,6}"

# Regex patterns for the supported formats, keyed by format name.
DATE_FORMATS = {
    "Y-m-d": rf"{_YEAR}-{_PART}-{_PART}",
    "Y-m-dTH:M:S": rf"{_YEAR}-{_PART}-{_PART}{_TIME}",
    "Y-m-dTH:M:S.f": rf"{_YEAR}-{_PART}-{_PART}{_TIME}{_FRACTION}",
    "d-m-Y": rf"{_PART}-{_PART}-{_YEAR}",
    "d/m/Y": rf"{_PART}/{_PART}/{_YEAR}",
    "Y/m/d": rf"{_YEAR}/{_PART}/{_PART}",
}

_ISO = rf"^{_YEAR}-{_PART}-{_PART}(?:{_TIME}(?:{_FRACTION})?)?\z"
_ANY_FORMAT = rf"^{SPACE}*+(?:{'|'.join(DATE_FORMATS.values())}){SPACE}*+\z"
_DAY_FIRST_OR_SLASHED = (
    rf"^({_PART})[-/]({_PART})[-/](\d{{4}})|^(\d{{4}})/({_PART})/({_PART})"
)

_REFERENCE_MONDAY = date(2001, 1, 1)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null for unsupported formats and invalid dates or times."""
    text = as_column(text)
    iso_text = regexp_replace(
        trim_white_space(text), _DAY_FIRST_OR_SLASHED, "$3$4-$2$5-$1$6"
    )
    return (
        when(text.rlike(_ISO), text)
        .when(text.rlike(_ANY_FORMAT), iso_text)
        .try_cast("timestamp_ntz")
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date string and drop the time component."""
    return parse_date(text).cast("date")


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the name of the format that the text matches, without checking that the date is valid."""
    text = as_column(text)
    return coalesce(
        *(
            when(text.rlike(rf"^{SPACE}*+{pattern}{SPACE}*+\z"), name)
            for name, pattern in DATE_FORMATS.items()
        )
    )


def working_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the weekdays from ``start`` (exclusive) to ``end`` (inclusive). Holidays are not excluded."""
    return (_working_day_number(end) - _working_day_number(start)).cast("int")


def _working_day_number(day: ColumnOrName) -> Column:
    weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + least(weekday(day), lit(4))
