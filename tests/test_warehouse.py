"""Tests for building, resuming and refining the warehouse, and for incrementally merged tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tenderlake.audits.lake_state import expired_versions, table_inventory
from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.company_history import merge_filings
from tenderlake.plans.current_orders import merge_load
from tenderlake.plans.gold import gold_tenders, open_warehouse
from tenderlake.plans.refine import refine_warehouse
from tenderlake.plans.silver import TENDERS, open_silver
from tenderlake.plans.star_schema import STAR_TABLES, resume_warehouse
from tenderlake.plans.supplier_dimension import (
    enrich_from_registry,
    count_supplier_variants,
    build_base_suppliers,
)
from tests.awkward_data import read_files, write_files
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_interrupted_build_is_resumed_refined_and_registered_in_catalog(
    spark, small_data, tmp_path
):
    def resume(**options):
        return resume_warehouse(
            spark, small_data, output=str(tmp_path), database="served", **options
        )

    spark.sql(f"CREATE DATABASE served LOCATION '{tmp_path}/catalog'")
    row_counts = dict(fetch_sql_rows("FROM @warehouse_sizes", small_data))
    dimensions = STAR_TABLES[:3]
    facts = STAR_TABLES[3:]
    resume(tables=dimensions)
    dimension_files = [read_files(tmp_path / "warehouse" / name) for name in dimensions]
    # Simulate a partial file left by an interrupted write.
    write_files(
        tmp_path,
        {"warehouse/fact_licitaciones/year=2024/month=01/part-0.parquet": b"PAR1"},
    )
    assert_same_rows(
        resume(),
        [
            (name, "built" if name in facts else "skipped", n)
            for name, n in row_counts.items()
        ],
    )
    assert_same_rows(
        resume(),
        [
            (name, "built" if name == facts[1] else "skipped", n)
            for name, n in row_counts.items()
        ],
    )
    assert [
        read_files(tmp_path / "warehouse" / name) for name in dimensions
    ] == dimension_files

    warehouse = open_warehouse(spark, str(tmp_path), "served")
    fact_files = [read_files(tmp_path / "warehouse" / name) for name in facts]
    report = {
        (row.section, row.item): row.value
        for row in refine_warehouse(warehouse, limit=1e6).collect()
    }
    assert [read_files(tmp_path / "warehouse" / name) for name in facts] == fact_files
    assert warehouse.table_names() == sorted(
        [*STAR_TABLES, "mapeo_regiones", "dim_proveedores_consolidada"]
    )
    assert len(warehouse.view_names("v_")) == 3

    stats_df = spark.newSession().sql(
        "SELECT count(*), max(monto_total_limpio) FROM served.v_fact_ordenes_compra_clean"
    )
    n_view_rows, max_amount = stats_df.first()
    assert (
        n_view_rows
        == report["views", "v_fact_ordenes_compra_clean"]
        == row_counts[facts[1]] - report["outliers", "ordenes"]
    )
    assert 0 < n_view_rows < row_counts[facts[1]] and max_amount <= 1e6


@pytest.mark.parametrize("database", [None, "live"])
def test_failed_rebuild_keeps_previous_table_and_views_readable(
    spark, tmp_path, database
):
    def overwrite_table(n_rows, failing_row=-1):
        value = when(col("id") == failing_row, raise_error("made-up fault")).otherwise(
            col("id")
        )
        warehouse.write(
            "numbers", spark.range(0, n_rows, 1, 4).select(value.alias("n"))
        )

    if database:
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalog'")
    warehouse = open_warehouse(spark, str(tmp_path), database)
    overwrite_table(10)
    original_view_df = warehouse.create_view(
        "even_numbers", "numbers", "SELECT * FROM {table} WHERE n % 2 = 0"
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        overwrite_table(100_000, failing_row=99_999)
    assert warehouse.view("even_numbers").count() == 5
    assert (
        open_warehouse(spark.newSession(), str(tmp_path)).read("numbers").count() == 10
    )

    overwrite_table(20)
    assert (warehouse.view("even_numbers").count(), original_view_df.count()) == (10, 5)
    assert [
        row.folder[-1] for row in expired_versions(spark, str(tmp_path)).collect()
    ] == ["1", "2"]


def test_gold_merges_silver_file_schemas_by_column_name(spark, tmp_path):
    silver_layer = open_silver(spark, str(tmp_path))
    silver_layer.write(
        TENDERS, spark.sql("SELECT 'a' AS CodigoExterno, 'rm' AS RegionUnidad")
    )
    appended_df = spark.sql(
        "SELECT 5D AS MontoEstimado, 'Salud' AS Sector, 'b' AS CodigoExterno"
    )
    appended_df.write.mode("append").parquet(
        silver_layer.table(TENDERS).layout().folder
    )
    facts_df = gold_tenders(spark, str(tmp_path), output=str(tmp_path))
    expected = [("a", "METROPOLITANA", None, None), ("b", None, "SALUD", 5.0)]
    assert_same_rows(
        facts_df.select("codigo_externo", "region", "sector", "MontoEstimado"), expected
    )

    inventory = {
        row.tabla: (row.estado, row.filas)
        for row in table_inventory(spark, str(tmp_path)).collect()
    }
    assert (inventory["fact_licitaciones"], inventory["ordenes"]) == (
        ("OK", 2),
        ("FALTA", None),
    )


def test_registry_merge_updates_only_matched_rows_and_is_idempotent(spark):
    bids = [("1.234-3", None), ("EXT-1", "Far")]
    tenders_df = create_literal_df(
        spark, bids, "rut_proveedor string, nombre_proveedor string"
    )
    orders_df = spark.sql(
        "SELECT 1234L AS RutSucursal_cuerpo, '3' AS RutSucursal_dv, 'Own' AS nombre_proveedor"
    )
    companies_df = create_literal_df(
        spark,
        [
            (1234, None, "A", "X"),
            (1234, "B", None, "X"),
            (1234, "B", "NORTH", None),
            (5, "C", "D", "E"),
            (None,) * 4,
        ],
        "rut_cuerpo bigint, nombre_empresa string, region string, actividad_economica string",
    )
    suppliers_df = build_base_suppliers(count_supplier_variants(tenders_df, orders_df))
    expected = [
        ("1234", "1.234-3", "B", "licitaciones", "NORTH", None),
        ("EXT", "EXT-1", "Far", "licitaciones", "No Disponible", None),
        ("1234", "1234-3", "Own", "ordenes", "NORTH", None),
    ]
    assert_same_rows(enrich_from_registry(suppliers_df, companies_df), expected)
    assert_same_rows(
        enrich_from_registry(
            enrich_from_registry(suppliers_df, companies_df), companies_df
        ),
        expected,
    )
    assert_same_rows(
        enrich_from_registry(suppliers_df, companies_df, compat=True).select("region"),
        [("No Disponible",)] * 3,
    )


def test_order_merge_handles_late_overlapping_and_replayed_loads(spark, tmp_path):
    def merge(*lines):
        rows = [
            (order_id, item_id, date(2024, month, 1), name, None, None, None, "1")
            for order_id, item_id, month, name in lines
        ]
        schema = "ID string, IDItem string, periodo date, Nombre string, "
        schema += "Estado string, FechaCreacion string, RutSucursal string, totalLineaNeto string"
        return merge_load(str(tmp_path), create_literal_df(spark, rows, schema)).select(
            "id_oc", "id_item"
        )

    merge(("a", "1", 1, ""), ("a", "2", 1, ""), ("b", "1", 3, ""))
    batch = [
        ("a", "1", 2, ""),
        ("b", "9", 2, ""),
        ("b", "1", 3, "other name"),
        ("c", "1", 2, ""),
        ("-", "1", 2, ""),
    ]
    for _ in range(2):
        assert_same_rows(
            merge(*batch), [("a", "1"), ("b", "1"), ("b", "1"), ("c", "1")]
        )


def test_order_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def merge(period, *lines):
        schema = "periodo date, ID string, FechaCreacion string, "
        schema += (
            "IDItem string, Estado string, RutSucursal string, totalLineaNeto string"
        )
        return merge_load(
            str(tmp_path),
            create_literal_df(
                spark, [(period, *line, *"1111") for line in lines], schema
            ),
        )

    merge("2024-03-01", ("a", "2024-01-05"), ("b", "2024-02-05"), ("c", "2024-02-06"))
    # Corrupt the January partition so that any attempt to read it fails.
    (january_file,) = tmp_path.glob("lines/*/year=2024/month=01/*.parquet")
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(bytes(len(original_bytes)))
    current_df = merge("2024-04-01", ("b", "2024-04-05"))
    january_file.write_bytes(original_bytes)
    assert sorted(
        month_dir.name for month_dir in tmp_path.glob("lines/*2/year=2024/*")
    ) == ["month=02", "month=04"]
    assert_same_rows(
        current_df.select("id_oc", F.month("created")), [("a", 1), ("b", 4), ("c", 2)]
    )


def test_company_history_merge_is_idempotent_and_applies_corrections(spark, tmp_path):
    def merge(*filings):
        schema = "rut_cuerpo bigint, valid_from bigint, nombre_empresa string, region string, tramo_ventas bigint"
        filings_df = create_literal_df(
            spark, [(*filing, None, None) for filing in filings], schema
        )
        return merge_filings(str(tmp_path), filings_df).drop("region", "tramo_ventas")

    merge((1, 2021, "A"), (1, 2023, "A"), (2, 2021, None))
    expected_after_rename = [
        (1, 2021, 2024, False, "A"),
        (1, 2024, None, True, "B"),
        (2, 2021, None, True, None),
    ]
    for _ in range(2):
        assert_same_rows(merge((1, 2024, "B"), (2, 2024, None)), expected_after_rename)
    assert_same_rows(
        merge((1, 2024, "A")), [(1, 2021, None, True, "A"), (2, 2021, None, True, None)]
    )
