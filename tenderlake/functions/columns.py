"""Helpers for referencing columns and building column expressions."""

import unicodedata
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, struct

type ColumnOrName = Column | str
type Reader = Callable[[ColumnOrName], Column]


def as_column(column: ColumnOrName) -> Column:
    """Return a Column from a column or its name, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name from a file header, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Return a SQL string literal, escaped to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column by its keyword, for use in ``select``, ``groupBy`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, passed to Spark in a single call regardless of its length."""
    return expr(f"array({', '.join(map(sql_text, values))})").cast("array<string>")


def columns_to_array(names: Iterable[str]) -> Column:
    """Combine the named text columns into a single array column."""
    return array(*map(quoted, names)).cast("array<string>")


def min_struct_nulls_last(*names: str) -> Column:
    """Return the minimum struct of the given columns in each group, ordering nulls last."""
    sort_keys = [
        field
        for name in names
        for field in (isnull(name).alias(f"{name}_is_null"), name)
    ]
    return F.min(struct(sort_keys))


def plain_name(name: str) -> str:
    """Normalize a header name for tables: replace spaces with ``_`` and ``ñ`` with ``nn``, and strip accents."""
    decomposed = unicodedata.normalize(
        "NFD", name.replace(" ", "_").replace("ñ", "nn").replace("Ñ", "NN")
    )
    return "".join(
        character for character in decomposed if not unicodedata.combining(character)
    )


def find_column(columns: Sequence[str], name: str) -> str | None:
    """Return the column called ``name``, else the unique case-insensitive match after normalization, else None."""
    if name in columns:
        return name
    matches = [
        column for column in columns if plain_name(column).lower() == name.lower()
    ]
    return matches[0] if len(matches) == 1 else None
