"""The consolidated supplier dimension: suppliers from the fact tables, enriched from the tax registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    when,
)

from tenderlake.functions.columns import min_struct_nulls_last, alias_columns
from tenderlake.functions.rut import plain_body, rut_key
from tenderlake.operators.joins import join_skewed
from tenderlake.plans.gold import (
    COMPANY_DIMENSION,
    ORDER_FACTS,
    TENDER_FACTS,
    build_gold_from_staging,
    open_warehouse,
)
from tenderlake.session import run_concurrently
from tenderlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUPPLIER_DIMENSION = "dim_proveedores_consolidada"
UNKNOWN_REGION = "No Disponible"

# Source labels for the two fact tables, used in the dimension and in reports.
SOURCE_TENDERS = "licitaciones"
SOURCE_ORDERS = "ordenes"

_REGISTRY_COLUMNS = ("nombre_empresa", "region", "actividad_economica")


def count_supplier_variants(
    tender_facts_df: DataFrame, order_facts_df: DataFrame
) -> DataFrame:
    """Count rows (``n_rows``) for each distinct spelling of a supplier's tax ID and name in each fact table."""
    n_rows = count("*").alias("n_rows")
    tender_variants_df = (
        tender_facts_df.dropna(subset="rut_proveedor")
        .groupBy(
            alias_columns(rut_original="rut_proveedor", razon_social="nombre_proveedor")
        )
        .agg(lit(SOURCE_TENDERS).alias("fuente"), n_rows)
    )
    order_rut = concat(
        col("RutSucursal_cuerpo").cast("string"), lit("-"), "RutSucursal_dv"
    )
    order_variants_df = (
        order_facts_df.dropna(subset="RutSucursal_cuerpo")
        .groupBy(alias_columns(rut_original=order_rut, razon_social="nombre_proveedor"))
        .agg(lit(SOURCE_ORDERS).alias("fuente"), n_rows)
    )
    return tender_variants_df.unionByName(order_variants_df).select(
        rut_key("rut_original").alias("rut_cuerpo_normalizado"), "*"
    )


def build_base_suppliers(variants_df: DataFrame) -> DataFrame:
    """Build the dimension rows with default region and activity values, before registry enrichment."""
    defaults = {
        "region": lit(UNKNOWN_REGION),
        "actividad_economica": lit(None).cast("string"),
    }
    return variants_df.drop("n_rows").withColumns(defaults)


def enrich_from_registry(
    suppliers_df: DataFrame, companies_df: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Update the suppliers that match the company dimension. The update is idempotent and adds no rows.

    Existing supplier names are kept. A company's filings are deduplicated by taking the first in sort order,
    so the result is deterministic. ``compat`` keeps the placeholder region, as the legacy merge did.
    """
    filings_df = companies_df.groupBy("rut_cuerpo").agg(
        min_struct_nulls_last(*_REGISTRY_COLUMNS).alias("filing")
    )
    is_match = col("filing").isNotNull()
    updates = {
        "razon_social": coalesce("razon_social", "filing.nombre_empresa"),
        "region": (
            coalesce("region", "filing.region")
            if compat
            else coalesce("filing.region", "region")
        ),
        "actividad_economica": when(
            is_match, col("filing.actividad_economica")
        ).otherwise(col("actividad_economica")),
    }
    keyed_df = suppliers_df.withColumn(
        "rut_cuerpo", plain_body("rut_cuerpo_normalizado")
    )
    return (
        join_skewed(keyed_df, filings_df, ["rut_cuerpo"], "left")
        .withColumns(updates)
        .select(suppliers_df.columns)
    )


def write_supplier_dimension(
    warehouse: Warehouse,
    variants_df: DataFrame,
    companies_df: DataFrame,
    *,
    compat: bool = False
) -> DataFrame:
    """Create or replace the dimension, log its row and distinct tax ID counts, and return the written table."""
    enriched_df = enrich_from_registry(
        build_base_suppliers(variants_df), companies_df, compat=compat
    )
    dimension_df = warehouse.write(SUPPLIER_DIMENSION, enriched_df)
    n_rows, n_ruts = dimension_df.agg(
        count("*"), count_distinct("rut_cuerpo_normalizado")
    ).first()
    log.info(
        "%s holds %d rows for %d distinct tax numbers",
        SUPPLIER_DIMENSION,
        n_rows,
        n_ruts,
    )
    return dimension_df


def suppliers_consolidate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False
) -> DataFrame:
    """Build the supplier dimension from both fact tables, enriched with the registry's name, region and activity."""
    required_cols = {
        TENDER_FACTS: ["rut_proveedor", "nombre_proveedor"],
        ORDER_FACTS: ["RutSucursal_cuerpo", "RutSucursal_dv", "nombre_proveedor"],
        COMPANY_DIMENSION: ["rut_cuerpo", *_REGISTRY_COLUMNS],
    }
    tenders_df, orders_df, companies_df = run_concurrently(
        spark,
        lambda table: build_gold_from_staging(
            spark, data_dir, table, only=required_cols[table]
        ),
        required_cols,
    )
    variants_df = count_supplier_variants(tenders_df, orders_df)
    return write_supplier_dimension(
        open_warehouse(spark, output), variants_df, companies_df, compat=compat
    )
