"""Audits of how staged text is parsed into dates, amounts and counts, and which values fail to parse.

These audits group by distinct value before parsing, so a frequent value is parsed only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, struct, when

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import detect_date_format, parse_date
from tenderlake.functions.numbers import parse_amount, parse_count
from tenderlake.functions.rut import rut_body
from tenderlake.functions.text import clean_text, has_value, parse_flag
from tenderlake.operators.frames import (
    with_pushdown_barrier,
    create_literal_df,
    unpivot_text_columns,
    text_columns,
)
from tenderlake.plans import silver
from tenderlake.sources.tables import BIDDERS, ORDERS, REGISTRY, TENDERS, read_tables

# The main amount columns of orders, tenders and bids.
POOLED_AMOUNT_COLUMNS = (
    "MontoTotalOC",
    "precioNeto",
    "totalLineaNeto",
    "cantidad",
    "MontoEstimado",
    "Valor_Total_Ofertado",
    "monto_contrato",
)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats found in each date column and the number of missing or unparseable values."""
    tables = read_tables(spark, data_dir, (ORDERS, TENDERS, BIDDERS, REGISTRY))
    unpivoted = unpivot_text_columns(
        tables, lambda column: column.startswith(("Fecha", "fecha"))
    )
    value_counts = (
        unpivoted.groupBy("table_name", "column_name", "raw")
        .count()
        .withColumn("date", parse_date("raw"))
    )
    format_label = when(col("date").isNotNull(), detect_date_format("raw")).when(
        has_value("raw"), "unreadable"
    )
    return value_counts.groupBy(
        "table_name", "column_name", format_label.otherwise("missing").alias("format")
    ).agg(
        *alias_columns(
            n_rows=F.sum("count"), earliest=F.min("date"), latest=F.max("date")
        )
    )


def amount_parse_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct amount with the current parser and the legacy one, which drops decimal commas and exponents."""
    tables = read_tables(spark, data_dir, (ORDERS, TENDERS, BIDDERS))
    unpivoted = unpivot_text_columns(
        tables, lambda column: column in POOLED_AMOUNT_COLUMNS
    )
    value_counts = (
        unpivoted.dropna(subset="raw").groupBy("raw").agg(count("*").alias("n_values"))
    )
    return value_counts.withColumns(
        {
            "amount": parse_amount("raw"),
            "amount_compat": parse_amount("raw", compat=True),
        }
    )


def count_parse_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct registry employee count and sales band with the current and legacy digits-only parsers."""
    count_columns = silver.COMPANIES.counts.values()
    unpivoted = unpivot_text_columns(
        read_tables(spark, data_dir, [REGISTRY]), lambda column: column in count_columns
    )
    value_counts = (
        unpivoted.dropna(subset="raw")
        .groupBy("column_name", "raw")
        .agg(count("*").alias("n_rows"))
    )
    return value_counts.withColumns(
        {"value": parse_count("raw"), "value_compat": parse_count("raw", compat=True)}
    )


def typing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-missing dates, RUTs and amounts in orders and tenders that become null when parsed."""
    amount_columns = {*silver.ORDERS.amounts, *silver.TENDERS.amounts}

    def is_typed(column: str) -> bool:
        return column.startswith(("Fecha", "Rut", "Monto")) or column in amount_columns

    def build_measures(
        n_rows: Column, first_period: str, last_period: str
    ) -> list[Column]:
        return alias_columns(
            n_rows=n_rows,
            first_periodo=F.min(first_period),
            last_periodo=F.max(last_period),
        )

    unpivoted = unpivot_text_columns(
        read_tables(spark, data_dir, (ORDERS, TENDERS)), is_typed, keep=["periodo"]
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "raw").agg(
        *build_measures(count("*"), "periodo", "periodo")
    )
    is_date = col("column_name").startswith("Fecha")
    is_rut = col("column_name").startswith("Rut")
    is_unparseable = (
        when(is_date, parse_date("raw").isNull())
        .when(is_rut, rut_body("raw").isNull())
        .otherwise(parse_amount("raw").isNull())
    )
    value_type = when(is_date, "date").when(is_rut, "rut").otherwise("amount")
    return (
        with_pushdown_barrier(value_counts)
        .filter(has_value("raw") & is_unparseable)
        .groupBy(
            "table_name",
            "column_name",
            *alias_columns(value=clean_text("raw"), kind=value_type)
        )
        .agg(*build_measures(F.sum("n_rows"), "first_periodo", "last_periodo"))
    )


def column_type_profile(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.95
) -> DataFrame:
    """Infer a type for each staged column from all its values, and count the values that do not match it.

    Schema inference from the first rows of a file misses anomalies in later rows. A type is suggested if at
    least ``min_share`` of the values parse as that type; alphanumeric values such as ``T1`` are not numeric.
    Columns with no values default to text.
    """
    tables = read_tables(spark, data_dir, (ORDERS, TENDERS, BIDDERS, REGISTRY))
    keys = ["table_name", "column_name"]
    value_counts = with_pushdown_barrier(
        unpivot_text_columns(tables).groupBy(*keys, "raw").count()
    ).filter(has_value("raw"))
    number = col("number")
    type_checks = {
        "flag": parse_flag("raw").isNotNull(),
        "date": parse_date("raw").isNotNull(),
        "integer": number == rint(number),
        "decimal": number.isNotNull(),
    }
    match_counts = {
        dtype: F.sum(when(check, col("count")).otherwise(0))
        for dtype, check in type_checks.items()
    }
    profile = (
        value_counts.withColumn(
            "number",
            when(~col("raw").rlike(r"[\p{L}&&[^eE]]|(?<!\d)[eE]"), parse_amount("raw")),
        )
        .groupBy(keys)
        .agg(*alias_columns(n_values=F.sum("count"), **match_counts))
    )
    n_values = col("n_values")
    candidates = [
        when(
            n >= n_values * min_share,
            struct(alias_columns(suggested_type=lit(dtype), n_misfits=n_values - n)),
        )
        for dtype, n in {
            **{dtype: col(dtype) for dtype in type_checks},
            "text": n_values,
        }.items()
    ]
    inferred = profile.withColumn("best", coalesce(*candidates)).select(
        *keys, "n_values", "best.*"
    )
    columns = [
        (table, name) for table, df in tables.items() for name in text_columns(df)
    ]
    all_columns = create_literal_df(
        spark, columns, "table_name string, column_name string"
    )
    return all_columns.join(inferred, keys, "left").fillna(
        {"n_values": 0, "suggested_type": "text", "n_misfits": 0}
    )
