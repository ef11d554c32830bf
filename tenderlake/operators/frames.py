"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    exists,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tenderlake.functions.columns import (
    Reader,
    columns_to_array,
    alias_columns,
    quoted,
    sql_text,
    string_array_literal,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so Spark knows its size and starts no Python workers."""

    def to_sql_literal(value: object) -> str:
        return "NULL" if value is None else sql_text(str(value))

    structs = (f"struct({', '.join(map(to_sql_literal, row))})" for row in rows)
    typed_array = expr(f"array({', '.join(structs)})").cast(
        f"array<{StructType.fromDDL(schema).simpleString()}>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_array))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a barrier that blocks predicate pushdown, leaving the rows unchanged.

    Spark pushes a filter below a projection by inlining its expressions, which parses each value twice
    without reducing I/O. Apply filters on parsed columns after this barrier. It does not shuffle.
    """
    return df.select(inline(array(struct("*"))))


def select_parsed(
    df: DataFrame,
    columns: Mapping[str, tuple[Reader, str] | Column],
    *,
    to_store: bool = False,
) -> DataFrame:
    """Select a wide projection in which each column is a (parser, staged column) pair or an expression.

    Whole-stage codegen would produce a single method too large for the JVM to compile, so the projection is
    excluded from it and Spark generates many small methods instead. Like ``with_pushdown_barrier``, it blocks
    predicate pushdown on parsed columns. It also blocks column pruning, so request only the columns you need.

    The barrier copies every row. Set ``to_store`` to skip it when the result is written as is.
    """
    passthrough_cols, parsed_cols = {}, {}
    for index, definition in enumerate(columns.values()):
        if isinstance(definition, Column):
            passthrough_cols[f"_{index}"] = definition
        else:
            parser, source_col = definition
            parsed_cols[f"_{index}"] = parser(col(quoted(source_col)).cast("string"))

    # A higher-order function excludes its projection from whole-stage codegen.
    codegen_barrier = exists(array(), isnull)
    if to_store:
        wrapped_cols = {
            name: when(~codegen_barrier, column)
            for name, column in islice(parsed_cols.items(), 1)
        }
        projected_df = df.select(
            alias_columns(**passthrough_cols, **(parsed_cols | wrapped_cols))
        )
    else:
        parsed_df = df.select(
            alias_columns(**passthrough_cols, **parsed_cols, _unfused=codegen_barrier)
        )
        projected_df = parsed_df.select(
            *passthrough_cols, inline(array(struct(*parsed_cols, "_unfused")))
        )
    return projected_df.select(
        [col(f"_{index}").alias(name) for index, name in enumerate(columns)]
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def unpivot_text_columns(
    tables: Mapping[str, DataFrame],
    column_filter: Callable[[str], bool] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the selected string columns into ``table_name``, ``column_name`` and ``raw``, including nulls.

    Each table is scanned once, and a single short expression can then process all its columns.
    """

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        columns = list(filter(column_filter, text_columns(df)))
        exploded_df = df.select(
            *keep, posexplode(columns_to_array(columns)).alias("_position", "raw")
        )
        name_cols = alias_columns(
            table_name=lit(table_name),
            column_name=get(string_array_literal(columns), "_position"),
        )
        return exploded_df.select(*name_cols, "raw", *keep)

    return union_all(unpivot_table(table_name, df) for table_name, df in tables.items())


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values as ``item`` and ``n``, breaking ties by ascending value, nulls last."""
    counts_df = df.groupBy(col(column).alias("item")).agg(count("*").alias("n"))
    return counts_df.orderBy(desc("n"), asc_nulls_last("item")).limit(k)


def report_section(name: str, df: DataFrame) -> DataFrame:
    """Prepend a ``section`` column containing ``name`` to the report rows."""
    return df.select(lit(name).alias("section"), "*")
