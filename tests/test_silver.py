"""Tests for silver type rules on edge-case inputs and for runs across all sources."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq

from tenderlake.operators.regions import build_chilean_region_map
from tenderlake.plans import gold, silver
from tenderlake.plans.silver_runs import (
    build_missing,
    rebuild_all,
    resume_silver,
    silver_full_run,
)
from tests.awkward_data import read_files, read_rows, write_files
from tests.comparing import assert_same_rows


def test_type_rules_skip_missing_columns(spark):
    staged_df = spark.sql(
        "SELECT ' 7 ' AS ID, '1,5' AS cantidad, '1-9' AS RutSucursal, ' na' AS `otra.columna`"
    )
    assert silver.apply_type_rules(staged_df, silver.ORDERS).first().asDict() == {
        "ID": "7",
        "cantidad": 1.5,
        "RutSucursal": "1-9",
        "otra.columna": None,
        "RutSucursal_cuerpo": 1,
        "RutSucursal_dv": "9",
    }
    assert (
        silver.apply_type_rules(staged_df, silver.ORDERS, compat=True).first().cantidad
        == 15
    )


def test_accepts_typed_staging_columns_with_accented_names(spark):
    staged_df = spark.sql(
        """SELECT 76063553L AS rut, 'rm' AS `región`, 4.9D AS `número_de_trabajadores_dependie`,
        DATE '2022-09-11' AS `fecha_término_de_giro`"""
    )
    typed_df = silver.apply_type_rules(staged_df, silver.COMPANIES)
    company = gold.transform_to_gold(
        typed_df, gold.COMPANY_DIMENSION, build_chilean_region_map(spark)
    ).first()
    assert (company.rut, company.rut_cuerpo, company.region) == (
        "76063553",
        76063553,
        "METROPOLITANA",
    )
    assert (company.n_trabajadores, company.fecha_termino, company.comuna) == (
        4,
        datetime(2022, 9, 11),
        None,
    )


def test_tender_inputs_with_wrong_column_count_are_quarantined_but_counted(
    spark, tmp_path
):
    inputs = {
        "usual": spark.sql("SELECT 'a' AS CodigoExterno, '1-9' AS RutProveedor"),
        "wider": spark.sql(
            "SELECT explode(array('b', 'c')) AS CodigoExterno, '1-9' AS RutProveedor, 'x' AS extra"
        ),
    }
    for _ in range(2):
        report_df = rebuild_all(
            silver.Silver(spark, str(tmp_path)),
            {silver.TENDERS: inputs},
            tender_width=2,
        )
        assert_same_rows(
            report_df.drop("peso_mb"),
            [(name, 3, 1, "Mismatch", 1, 0) for name in ("Licitaciones", "TOTAL")],
        )
    assert report_df.first().peso_mb > 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "held_back")), [("wider", 3, 2)])
    assert list(tmp_path.glob("licitaciones/*/*.snappy.parquet"))


def test_full_run_quarantines_individual_tender_files(spark, small_data, tmp_path):
    for name in ("sii_empresas", "oferentes", "ordenes_compra"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    tenders = pq.read_table(f"{small_data}/licitaciones.parquet")
    tenders_dir = tmp_path / "licitaciones.parquet"
    tenders_dir.mkdir()
    pq.write_table(tenders[:10], tenders_dir / "2022 1.parquet")
    pq.write_table(
        tenders[10:30].select(tenders.column_names[::-1]),
        tenders_dir / "2022-2.parquet",
    )
    pq.write_table(
        tenders[30:35].drop_columns("sector"), tenders_dir / "2022-3.parquet"
    )
    report_df = silver_full_run(
        spark, str(tmp_path), output=str(tmp_path), tender_width=tenders.num_columns
    )
    assert report_df.filter("fuente = 'Licitaciones'").first()[1:4] == (
        35,
        30,
        "Mismatch",
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "silver/held_back"))
    assert_same_rows(
        quarantined_df,
        [(f"file://{tenders_dir}/2022-3.parquet", tenders.num_columns - 1, 5)],
    )


def test_gold_ignores_silver_built_in_compat_mode_or_from_other_inputs(
    spark, small_data, awkward_data, tmp_path
):
    def sum_contract_amounts(output=None):
        return (
            gold.gold_bidders(spark, small_data, output=output)
            .groupBy()
            .sum("monto_contrato")
        )

    expected = sum_contract_amounts().collect()
    silver.silver_bidders(spark, small_data, output=str(tmp_path), compat=True)
    assert_same_rows(sum_contract_amounts(str(tmp_path)), expected)
    silver.silver_bidders(spark, awkward_data, output=str(tmp_path))
    assert_same_rows(sum_contract_amounts(str(tmp_path)), expected)


def test_failed_source_does_not_block_other_sources(spark, tmp_path):
    def rebuild(source):
        select_expr = (
            "string(raise_error('lost')) AS x" if source is silver.ORDERS else "id"
        )
        layer.write(source, spark.range(2).selectExpr(select_expr))

    layer = silver.Silver(spark, str(tmp_path))
    results = build_missing(layer, rebuild, [silver.ORDERS, silver.TENDERS])
    assert results == [
        ("Órdenes", "FALTA", "failed", "ERROR", None),
        ("Licitaciones", "FALTA", "built", "OK", 2),
    ]


def test_resume_skips_completed_sources_and_rebuilds_corrupt_ones(
    spark, small_data, tmp_path
):
    def resume_and_collect():
        return [
            tuple(row)
            for row in resume_silver(spark, small_data, output=str(tmp_path)).collect()
        ]

    row_counts = [
        sum(len(read_rows(small_data, name)) for name in source.inputs)
        for source in silver.SOURCES
    ]
    silver.silver_companies(spark, small_data, output=str(tmp_path))
    completed_files = read_files(tmp_path / "silver/sii")
    # Simulate a partial file left by an interrupted write.
    write_files(tmp_path, {"silver/oferentes/part-0.parquet": b"PAR1"})
    assert resume_and_collect() == [
        ("SII", "OK", "skipped", "OK", row_counts[0]),
        ("Órdenes", "FALTA", "built", "OK", row_counts[1]),
        ("Oferentes", "ERROR", "rebuilt", "OK", row_counts[2]),
        ("Licitaciones", "FALTA", "built", "OK", row_counts[3]),
        ("TOTAL", None, None, None, sum(row_counts)),
    ]
    assert read_files(tmp_path / "silver/sii") == completed_files
    assert [row[2] for row in resume_and_collect()] == ["skipped"] * 4 + [None]
