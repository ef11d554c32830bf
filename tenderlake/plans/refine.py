"""Dashboard views that filter outliers and label missing dates, plus a data quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.numbers import OUTLIER_LIMIT, is_outlier, parse_amount
from tenderlake.functions.text import clean_text
from tenderlake.operators.frames import (
    create_literal_df,
    most_frequent,
    report_section,
    union_all,
)
from tenderlake.operators.joins import join_skewed
from tenderlake.plans.gold import (
    COMPANY_DIMENSION,
    ORDER_FACTS,
    TENDER_FACTS,
    GoldTable,
    build_gold_from_lake,
    open_warehouse,
    write_gold,
)
from tenderlake.plans.star_schema import TOP_ITEMS
from tenderlake.plans.supplier_dimension import (
    SOURCE_ORDERS,
    SOURCE_TENDERS,
    count_supplier_variants,
    write_supplier_dimension,
)
from tenderlake.session import run_concurrently
from tenderlake.sources.tables import ORDERS, TENDERS, read_table
from tenderlake.storage.scratch import materialize, resolve_output_folder
from tenderlake.storage.table import TableState
from tenderlake.storage.warehouse import Warehouse

VIEW_PREFIX = "v_"
UNDATED_LABEL = "Sin Fecha (No Adjudicada)"

# For each fact table, the amount column checked for outliers and its alias in the clean view.
_OUTLIER_AMOUNT_COLUMNS = {
    TENDER_FACTS: ("MontoEstimado", "monto_estimado_limpio"),
    ORDER_FACTS: ("monto_total", "monto_total_limpio"),
}


def create_clean_view(
    warehouse: Warehouse, fact_table: GoldTable, limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Create or replace a view of a fact table that excludes rows whose amount exceeds ``limit``."""
    amount_column, alias = _OUTLIER_AMOUNT_COLUMNS[fact_table]
    predicate = (
        f"{amount_column} IS NULL OR {amount_column} <= double('{float(limit)}')"
    )
    query = f"SELECT *, {amount_column} AS {alias} FROM {{table}} WHERE {predicate}"
    return warehouse.create_view(
        f"{VIEW_PREFIX}{fact_table.name}_clean", fact_table.name, query
    )


def create_dated_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace a view of the tender facts that adds the creation date as a non-null string."""
    query = f"SELECT *, coalesce(string(FechaCreacion), '{UNDATED_LABEL}') AS fecha_creacion_gestionada FROM {{table}}"
    return warehouse.create_view(
        f"{VIEW_PREFIX}{TENDER_FACTS.name}_dated", TENDER_FACTS.name, query
    )


def create_views(warehouse: Warehouse, limit: float = OUTLIER_LIMIT) -> None:
    """Create or replace the three dashboard views. They stay current when their base tables are replaced."""
    for fact_table in _OUTLIER_AMOUNT_COLUMNS:
        create_clean_view(warehouse, fact_table, limit)
    create_dated_view(warehouse)


def get_dashboard_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current row count, distinct document count and measure total of each fact table and view."""
    view_names = warehouse.view_names(VIEW_PREFIX)

    def compute_totals(name: str, fact_table: GoldTable) -> DataFrame:
        metrics = alias_columns(
            n_rows=count("*"),
            n_documents=count_distinct(fact_table.key),
            total=F.sum(fact_table.measure),
        )
        return warehouse.view(name).agg(lit(name).alias("name"), *metrics)

    return union_all(
        compute_totals(name, fact_table)
        for fact_table in _OUTLIER_AMOUNT_COLUMNS
        for name in [fact_table.name, *view_names]
        if fact_table.name in name
    )


def refine_warehouse(warehouse: Warehouse, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Add the supplier dimension and the three views to an existing warehouse, and return a data quality report.

    The fact tables are not modified.
    """
    tenders_df = warehouse.read(TENDER_FACTS.name)
    orders_df = warehouse.read(ORDER_FACTS.name)
    variant_counts_df = materialize(count_supplier_variants(tenders_df, orders_df))
    supplier_dim_df = write_supplier_dimension(
        warehouse, variant_counts_df, warehouse.read(COMPANY_DIMENSION.name)
    )
    create_views(warehouse, limit)

    sources_df = create_literal_df(
        warehouse.spark, [(SOURCE_TENDERS,), (SOURCE_ORDERS,)], "fuente string"
    )
    outlier_counts_df = union_all(
        df.select(
            alias_columns(
                item=lit(label),
                n=count_if(is_outlier(_OUTLIER_AMOUNT_COLUMNS[fact_table][0], limit)),
            )
        )
        for label, fact_table, df in (
            (SOURCE_TENDERS, TENDER_FACTS, tenders_df),
            (SOURCE_ORDERS, ORDER_FACTS, orders_df),
        )
    )
    view_counts_df = union_all(
        warehouse.view(name).select(alias_columns(item=lit(name), n=count("*")))
        for name in warehouse.view_names(VIEW_PREFIX)
    )
    sections = {
        "suppliers": sources_df.join(
            supplier_dim_df.groupBy("fuente").count(), "fuente", "left"
        ).fillna(0),
        "outliers": outlier_counts_df,
        "match_rate": sources_df.join(
            compute_match_rates(variant_counts_df, supplier_dim_df), "fuente", "left"
        ),
        "undated": most_frequent(
            tenders_df.filter(col("year").isNull()), "estado", TOP_ITEMS
        ),
        "views": view_counts_df,
    }
    return union_all(
        report_section(
            name,
            section_df.toDF("item", "value").withColumn(
                "value", col("value").cast("double")
            ),
        )
        for name, section_df in sections.items()
    )


def compute_match_rates(
    variant_counts_df: DataFrame, supplier_dim_df: DataFrame
) -> DataFrame:
    """For fact rows that have a supplier, return the percentage whose key is in the dimension, per ``fuente``."""
    join_key = "rut_cuerpo_normalizado"
    supplier_keys_df = supplier_dim_df.select(
        join_key, lit(True).alias("is_known")
    ).distinct()
    n_matched = F.sum(when(col("is_known"), col("n_rows")).otherwise(0))
    match_rate = (n_matched * 100 / F.sum("n_rows")).alias("rate")
    return (
        join_skewed(variant_counts_df, supplier_keys_df, [join_key], "left")
        .groupBy("fuente")
        .agg(match_rate)
    )


def warehouse_refine(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    limit: float = OUTLIER_LIMIT,
) -> DataFrame:
    """Refine the warehouse for dashboards, building any missing tables, and return the data quality report."""
    warehouse = _ensure_warehouse_tables(
        spark, data_dir, output, database, TENDER_FACTS, ORDER_FACTS, COMPANY_DIMENSION
    )
    return refine_warehouse(warehouse, limit)


def tenders_clean_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    limit: float = OUTLIER_LIMIT,
) -> DataFrame:
    """Create a view of the tender facts that excludes outlier estimates, and return its main columns."""
    view_df = create_clean_view(
        _ensure_warehouse_tables(spark, data_dir, output, database, TENDER_FACTS),
        TENDER_FACTS,
        limit,
    )
    return view_df.select(
        "codigo_externo",
        "estado",
        "rut_proveedor",
        "FechaCreacion",
        "monto_ofertado",
        *_OUTLIER_AMOUNT_COLUMNS[TENDER_FACTS],
    )


def orders_clean_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    limit: float = OUTLIER_LIMIT,
) -> DataFrame:
    """Create a view of the order facts that excludes outlier totals, and return its main columns."""
    view_df = create_clean_view(
        _ensure_warehouse_tables(spark, data_dir, output, database, ORDER_FACTS),
        ORDER_FACTS,
        limit,
    )
    return view_df.select(
        "id_oc",
        "IDItem",
        "estado",
        "FechaCreacion",
        "monto_linea",
        *_OUTLIER_AMOUNT_COLUMNS[ORDER_FACTS],
    )


def tenders_dated_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create a view of the tender facts that labels missing creation dates, and return its main columns."""
    view_df = create_dated_view(
        _ensure_warehouse_tables(spark, data_dir, output, database, TENDER_FACTS)
    )
    return view_df.select(
        "codigo_externo", "estado", "FechaCreacion", "fecha_creacion_gestionada"
    )


def outliers_nulled(
    spark: SparkSession, data_dir: str, *, limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Set outlier tender and order amounts to null, keeping their rows so that counts are preserved."""
    columns_by_table = {
        TENDERS: ("CodigoExterno", "CodigoItem", "MontoEstimado"),
        ORDERS: ("ID", "IDItem", "MontoTotalOC"),
    }
    amounts_df = union_all(
        read_table(spark, data_dir, table).select(
            alias_columns(
                table_name=lit(table),
                document=clean_text(key),
                item=clean_text(item),
                amount=parse_amount(amount),
            )
        )
        for table, (key, item, amount) in columns_by_table.items()
    )
    flagged_df = amounts_df.dropna(subset="document").withColumn(
        "is_outlier", is_outlier("amount", limit)
    )
    return flagged_df.withColumn(
        "amount_clean", when(~col("is_outlier"), col("amount"))
    )


def _ensure_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    database: str | None,
    *tables: GoldTable,
) -> Warehouse:
    """Return the warehouse at ``output``, first building any of ``tables`` that are missing or invalid."""
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, output, database)
    tables_to_build = [
        table
        for table in tables
        if warehouse.table(table.name).state() != TableState.OK
    ]
    run_concurrently(
        spark,
        lambda table: write_gold(
            warehouse, table, build_gold_from_lake(spark, data_dir, output, table)
        ),
        tables_to_build,
    )
    return warehouse
