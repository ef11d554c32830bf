"""Repair of comma-separated files that were staged as a single column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, size

from tenderlake.functions.columns import quoted
from tenderlake.functions.packed import split_packed


def unpack(
    packed_df: DataFrame, header: Sequence[str], *, count_as: str | None = None
) -> DataFrame:
    """Split the single column of ``packed_df`` into the string columns in ``header``, preserving the row count.

    Extra fields are dropped and missing fields are null. If set, ``count_as`` names an additional column
    containing each record's original field count.
    """
    (column,) = packed_df.columns
    fields_df = packed_df.select(split_packed(quoted(column)).alias("_fields"))
    columns = [
        get("_fields", position).alias(name) for position, name in enumerate(header)
    ]
    if count_as:
        columns.append(size("_fields").alias(count_as))
    return fields_df.select(columns)


def repair_packed(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Unpack the single-column DataFrames from one source and return the others unchanged.

    The header comes from the column name if it is a comma-separated list, otherwise from the widest DataFrame.
    """
    widest_header = max((df.columns for df in dfs), key=len)

    def unpack_if_needed(df: DataFrame) -> DataFrame:
        if len(df.columns) > 1:
            return df
        header = df.columns[0].split(",") if "," in df.columns[0] else widest_header
        return unpack(df, header) if len(header) > 1 else df

    return [unpack_if_needed(df) for df in dfs]
