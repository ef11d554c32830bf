"""Parsing of comma-separated records stored in a single text column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from tenderlake.functions.columns import ColumnOrName

_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_packed(record: ColumnOrName) -> Column:
    """Split a record into untrimmed fields, with empty fields as null. A null or empty record yields an empty array.

    Quoted fields may contain commas, line breaks and doubled quotes. ``from_csv`` is not used because it
    does not expose the field count, and a single byte order mark causes it to misparse subsequent rows.
    """
    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))
    return when(octet_length(record) > 0, transform(fields, _unquote_field)).otherwise(
        array()
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
