"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    date_add,
    dayofmonth,
    element_at,
    explode,
    format_string,
    get,
    lit,
    map_from_entries,
    month,
    quarter,
    sequence,
    struct,
    transform,
    try_element_at,
    weekday,
    year,
    zeroifnull,
)

from tenderlake.functions.columns import alias_columns, string_array_literal

# Date range covered by the warehouse.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2026, 12, 31)

# Dashboard labels, in Spanish and without accents.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()
WEEKDAY_NAMES = "Lunes Martes Miercoles Jueves Viernes Sabado Domingo".split()


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day with date parts and labels. Monday to Friday are business days."""
    days_df = spark.range(0, (end_date - start_date).days + 1, 1, 1)
    return days_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("fecha")
    ).select(
        "fecha",
        *alias_columns(
            anno=year("fecha"),
            mes=month("fecha"),
            dia=dayofmonth("fecha"),
            nombre_mes=element_at(string_array_literal(MONTH_NAMES), month("fecha")),
            trimestre=format_string("Q%d", quarter("fecha")),
            dia_semana=get(string_array_literal(WEEKDAY_NAMES), weekday("fecha")),
            es_dia_laboral=(weekday("fecha") < 5).cast("int"),
        ),
    )


def fill_missing_months(
    totals_df: DataFrame,
    key: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return a row for each ``key`` and ``month`` in the date range, filling missing months with zeros.

    ``totals_df`` has one row per key and month, so the values collected per key are bounded by the month count.
    """
    measures = [name for name in totals_df.columns if name not in (key, "month")]
    totals_by_month = map_from_entries(collect_list(struct("month", struct(measures))))
    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    first_month = lit(start_date.replace(day=1))
    months = transform(
        sequence(lit(0), lit(n_months - 1)),
        lambda offset: add_months(first_month, offset),
    )
    dense_df = (
        totals_df.groupBy(key)
        .agg(totals_by_month.alias("known"))
        .withColumn("month", explode(months))
    )
    month_totals = try_element_at("known", "month")
    return dense_df.select(
        key, "month", *(zeroifnull(month_totals[name]).alias(name) for name in measures)
    )
