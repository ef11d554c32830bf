"""Build the full star schema, resume an interrupted build, and report on the result."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import (
    create_literal_df,
    most_frequent,
    report_section,
    union_all,
)
from tenderlake.plans.calendar import build_calendar
from tenderlake.plans.gold import (
    BIDDER_DIMENSION,
    COMPANY_DIMENSION,
    GOLD_TABLES,
    ORDER_FACTS,
    TENDER_FACTS,
    build_gold_from_staging,
    transform_to_gold,
    open_warehouse,
    write_gold,
)
from tenderlake.plans.silver import Source, open_silver, read_typed_source
from tenderlake.session import run_concurrently
from tenderlake.sources.tables import ORDERS, REGION_MAP, TENDERS, read_region_map
from tenderlake.storage.monthly import (
    PARTITION_COLUMNS,
    repartition_by_month,
    read_monthly_tree,
)
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.storage.table import TableState
from tenderlake.storage.versions import VersionedTable
from tenderlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CALENDAR = "dim_calendario"
STAR_TABLES = (CALENDAR, *(table.name for table in GOLD_TABLES))
TOP_ITEMS = 5

_GOLD_BY_NAME = {table.name: table for table in GOLD_TABLES}


def build_star_schema(
    warehouse: Warehouse,
    load_silver: Callable[[Source], DataFrame],
    region_map: DataFrame,
    *,
    tables: Sequence[str] = STAR_TABLES,
    keep_if_finished: Sequence[str] = (),
) -> dict[str, str]:
    """Write the region map, build ``tables`` concurrently, and return whether each was built or skipped.

    Tables in ``keep_if_finished`` are skipped if they already exist in the warehouse and are intact.
    """
    stored_region_map = warehouse.write(REGION_MAP, region_map)

    def build_table(name: str) -> str:
        if name in keep_if_finished and warehouse.table(name).state() == TableState.OK:
            warehouse.register(name)
            return "skipped"
        if name == CALENDAR:
            warehouse.write(name, build_calendar(warehouse.spark))
        else:
            table = _GOLD_BY_NAME[name]
            write_gold(
                warehouse,
                table,
                transform_to_gold(load_silver(table.source), table, stored_region_map),
            )
        return "built"

    actions = dict(zip(tables, run_concurrently(warehouse.spark, build_table, tables)))
    log.info("Tables in %s: %s", warehouse.folder, ", ".join(warehouse.table_names()))
    return actions


def count_table_rows(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return each table's name (``item``) and row count (``n``). Counts come from Parquet footers, not a data scan."""
    return union_all(
        warehouse.read(name).select(alias_columns(item=lit(name), n=count("*")))
        for name in names
    )


def build_quality_report(warehouse: Warehouse) -> DataFrame:
    """Report row counts, the most frequent regions and tender states, and counts of dimension rows with no tax ID."""
    companies_df = warehouse.read(COMPANY_DIMENSION.name)
    tenders_df = warehouse.read(TENDER_FACTS.name)
    missing_rut_counts_df = union_all(
        warehouse.read(table.name).select(
            alias_columns(
                item=lit(table.name), n=count_if(coalesce(table.key, lit("")) == "")
            )
        )
        for table in (COMPANY_DIMENSION, BIDDER_DIMENSION)
    )
    return union_all(
        [
            report_section("count", count_table_rows(warehouse, STAR_TABLES)),
            report_section(
                "top_region",
                most_frequent(
                    companies_df.dropna(subset="region"), "region", TOP_ITEMS
                ),
            ),
            report_section("top_state", most_frequent(tenders_df, "estado", TOP_ITEMS)),
            report_section("null_rut", missing_rut_counts_df),
        ]
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the silver tables, build the full star schema from them, and return its quality report."""
    output = resolve_output_folder(spark, output)
    silver = open_silver(spark, output)
    warehouse = open_warehouse(spark, output, database)
    build_star_schema(
        warehouse,
        lambda source: silver.rebuild(source, data_dir),
        read_region_map(spark, data_dir),
    )
    return build_quality_report(warehouse)


def resume_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    tables: list[str] | None = None,
) -> DataFrame:
    """Resume an interrupted warehouse build and report the action taken and row count for each table.

    The order fact table changes with every delivery, so it is always rebuilt. ``tables`` limits the run
    to a subset of the tables.
    """
    output = resolve_output_folder(spark, output)
    silver = open_silver(spark, output)
    warehouse = open_warehouse(spark, output, database)
    tables = tables or STAR_TABLES

    def load_silver(source: Source) -> DataFrame:
        if silver.stands_for(source, data_dir):
            return silver.read(source)
        required_cols = [
            column
            for table in GOLD_TABLES
            if table.source is source
            for column in table.origins
        ]
        return read_typed_source(spark, data_dir, source, only=required_cols)

    actions = build_star_schema(
        warehouse,
        load_silver,
        read_region_map(spark, data_dir),
        tables=tables,
        keep_if_finished=[name for name in tables if name != ORDER_FACTS.name],
    )
    report_rows = [
        (name, actions[name], n_rows)
        for name, n_rows in count_table_rows(warehouse, tables).collect()
    ]
    return create_literal_df(
        spark, report_rows, "tabla string, accion string, filas bigint"
    )


def partitioned_warehouse_scan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write both fact tables under one root, partitioned by year and month, and summarise each partition."""
    root_path = f"{resolve_output_folder(spark, output)}/facts_by_month"
    facts = {ORDERS: ORDER_FACTS, TENDERS: TENDER_FACTS}

    def write_fact_table(name: str) -> None:
        df = repartition_by_month(
            build_gold_from_staging(spark, data_dir, facts[name]),
            facts[name].by_month_of,
        )
        VersionedTable(spark, f"{root_path}/{name}").write(
            df, partition_by=PARTITION_COLUMNS
        )

    run_concurrently(spark, write_fact_table, facts)
    return (
        read_monthly_tree(spark, root_path)
        .groupBy(col("table").alias("tabla"), "year", "month")
        .agg(
            *alias_columns(
                n_rows=count("*"),
                n_documents=count_distinct(coalesce("id_oc", "codigo_externo")),
                total=F.sum(coalesce("monto_linea", "monto_ofertado")),
            )
        )
    )
