"""The table of current order lines, maintained by upserting monthly deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import parse_date
from tenderlake.functions.numbers import parse_amount
from tenderlake.functions.rut import rut_body
from tenderlake.functions.text import clean_text, upper_text
from tenderlake.operators.deliveries import FINGERPRINT_COLUMNS, fingerprint_rows
from tenderlake.sources.tables import ORDERS, read_table
from tenderlake.storage.current_lines import CurrentLinesTable
from tenderlake.storage.scratch import resolve_output_folder

# Maps each target column to its parser and staged source column.
_COLUMNS = {
    "id_item": (clean_text, "IDItem"),
    "estado": (upper_text, "Estado"),
    "created": (parse_date, "FechaCreacion"),
    "supplier": (rut_body, "RutSucursal"),
    "line_total": (parse_amount, "totalLineaNeto"),
}


def merge_load(path: str, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch of staged order rows into the table at ``path`` and return the updated table.

    New orders are inserted, and a later delivery replaces all earlier lines of its order. Batches may arrive out
    of order, overlap or be replayed. Only the affected creation-month partitions are read and written.
    """
    staged_df = fingerprint_rows(
        batch_df, "ID", [source_col for _, source_col in _COLUMNS.values()]
    )
    parsed_cols = [
        parser(source_col).alias(name)
        for name, (parser, source_col) in _COLUMNS.items()
    ]
    target = CurrentLinesTable(batch_df.sparkSession, path, "created")
    target.merge(
        staged_df.select("document", "periodo", *FINGERPRINT_COLUMNS, *parsed_cols)
    )
    return target.table.read().select(
        *alias_columns(id_oc="document"),
        "id_item",
        "periodo",
        "estado",
        "created",
        "supplier",
        "line_total",
    )


def orders_monthly_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the staged deliveries into the table of current order lines, in batches of whole months."""
    orders_df = read_table(spark, data_dir, ORDERS)
    path = f"{resolve_output_folder(spark, output)}/current_orders"
    # Safe to collect: there is one period per month regardless of the row count.
    periods = sorted(
        row.periodo for row in orders_df.select("periodo").distinct().collect()
    )
    batches = [
        orders_df.filter(col("periodo").between(*bounds))
        for bounds in _split_periods(periods, n_loads)
    ]
    for batch_df in batches or [orders_df]:
        current_df = merge_load(path, batch_df)
    return current_df


def _split_periods(periods: list[date], n_loads: int) -> list[tuple[date, date]]:
    """Split ``periods`` evenly into up to ``n_loads`` batches and return the first and last period of each."""
    boundaries = sorted(
        {len(periods) * index // n_loads for index in range(n_loads + 1)}
    )
    return [
        (periods[start], periods[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]
