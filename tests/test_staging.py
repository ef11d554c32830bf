"""Tests for staging and the raw-to-warehouse pipeline against brute-force reference implementations."""

import csv
import io
import json
import os
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderlake.analytics.spend import monthly_regional_spend, spend_by_company_size
from tenderlake.audits.lake_state import validate_staging
from tenderlake.plans.lake import raw_to_warehouse
from tenderlake.plans.silver import silver_bidders
from tenderlake.plans.staged_tables import raw_to_staged_tables
from tenderlake.plans.staging import (
    stage_csv_zip,
    stage_registry_txt,
    staging_row_counts,
)
from tenderlake.plans.width_gate import schema_width_gate
from tests import brute_force
from tests.awkward_data import read_files, read_rows, write_files, make_zip
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_detects_delimiter_and_encoding_per_registry_file(
    spark, awkward_data, tmp_path
):
    expected_rows, expected_report = [], []
    for file in brute_force.filter_registry_files(
        brute_force.load_raw_files(awkward_data)
    ):
        delimiter, encoding, column_names, rows = file.as_registry()
        expected_rows += [
            (file.path, delimiter, encoding, column_names, row) for row in rows
        ]
        expected_report += (
            [(file.path, len(rows), len(column_names))] if column_names else []
        )
    assert_same_rows(
        stage_registry_txt(spark, awkward_data, output=str(tmp_path)), expected_rows
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "staging/registry/report")), expected_report
    )


def test_staged_rows_are_counted_per_dataset(spark, awkward_data):
    expected = []
    for dataset in ("licitaciones", "ordenes_compra", "oferentes"):
        raw_files = [
            file
            for file in brute_force.load_raw_files(awkward_data)
            if file.is_drop and file.dataset == dataset
        ]
        staged_files = brute_force.filter_staged_csvs(raw_files)
        n_unreadable = sum(file.status == "unreadable" for file in raw_files)
        expected.append(
            (
                dataset,
                len(staged_files),
                sum(len(file.records) - 1 for file in staged_files),
                n_unreadable,
            )
        )
    assert_same_rows(staging_row_counts(spark, awkward_data), expected)


def test_schema_validation_accepts_only_files_with_expected_column_count(
    spark, awkward_data, tmp_path
):
    master_cols = {
        row["columna"]
        for row in read_rows(awkward_data, "esquema_maestro")
        if row["dataset"] == "licitaciones"
    }
    expected = [
        (
            file.path,
            len(file.header),
            len(file.header) == 105,
            len(file.records) - 1,
            len(master_cols - set(file.header)),
        )
        for file in brute_force.filter_staged_csvs(
            brute_force.load_raw_files(awkward_data)
        )
        if file.dataset == "licitaciones"
    ]
    assert_same_rows(
        schema_width_gate(spark, awkward_data, output=str(tmp_path)), expected
    )
    accepted_counts_df = (
        spark.read.parquet(str(tmp_path / "silver/licitaciones"))
        .groupBy("source_path")
        .count()
    )
    assert_same_rows(
        accepted_counts_df,
        [
            (path, n_rows)
            for path, _, accepted, n_rows, _ in expected
            if accepted and n_rows
        ],
    )
    expected_quarantined = [
        (path, n_cols, n_rows)
        for path, n_cols, accepted, n_rows, _ in expected
        if not accepted
    ]
    assert expected_quarantined
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "silver/held_back")), expected_quarantined
    )


def test_schema_validation_casts_multiple_small_files_per_task(
    spark, small_data, tmp_path
):
    session = spark.newSession()
    open_cost_key = "spark.sql.files.openCostInBytes"
    session.conf.set(open_cost_key, "4m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    # Synthetic data: duplicate, empty, short and long records, plus files with too few columns or no rows.
    content = b"CodigoExterno;Cantidad\nT;1,5\nT;1,5\n;\n\nU\nNA;2;x\n"
    valid_files = {f"licitaciones/{i}.csv": content for i in range(40)}
    edge_case_files = {
        "licitaciones/narrow.csv": b"CodigoExterno\nV\n",
        "licitaciones/header.csv": b"a;b\n",
    }
    raw_dir = write_files(tmp_path / "raw", valid_files | edge_case_files)
    report_df = schema_width_gate(
        session, small_data, raw_folder=raw_dir, output=str(tmp_path), width=2
    )

    edge_case_rows = [
        ("licitaciones/narrow.csv", False, 1),
        ("licitaciones/header.csv", True, 0),
    ]
    assert_same_rows(
        report_df.select("path", "accepted", "n_rows"),
        [(path, True, 5) for path in valid_files] + edge_case_rows,
    )
    accepted_df = spark.read.parquet(str(tmp_path / "silver/licitaciones"))
    typed_rows = [("T", 1.5), ("T", 1.5), (None, None), ("U", None), (None, 2.0)]
    expected = [(path, *row) for path in valid_files for row in typed_rows]
    assert_same_rows(
        accepted_df.select("source_path", "CodigoExterno", "Cantidad"), expected
    )
    assert len(accepted_df.inputFiles()) == 2
    assert session.conf.get(open_cost_key) == "4m"


def test_raw_to_warehouse_row_counts_reconcile(spark, awkward_data, tmp_path):
    def get_field(header, record, name):
        matches = [
            i
            for i, header_name in enumerate(header)
            if header_name.lower() == name.lower()
        ]
        return (
            record[header.index(name)]
            if name in header
            else record[matches[0]] if len(matches) == 1 else None
        )

    def iter_staged_rows(dataset):
        files = brute_force.load_raw_files(awkward_data)
        for file in (
            brute_force.filter_registry_files(files)
            if dataset == "sii"
            else brute_force.filter_staged_csvs(files)
        ):
            if file.dataset == dataset:
                header, records = (
                    file.as_registry()[2:]
                    if dataset == "sii"
                    else (file.header, file.fitted_records())
                )
                if dataset == "oferentes" and len(header) == 1:
                    header = header[0].split(",")
                    parsed_records = [
                        (brute_force.split_records(line or "", ",") or [[]])[0]
                        for (line,) in records
                    ]
                    records = [
                        brute_force.pad_or_truncate(record, len(header))
                        for record in parsed_records
                    ]
                yield from ((header, record) for record in records)

    table_specs = {
        "fact_ordenes_compra": (
            "ordenes_compra",
            1,
            "amount",
            "ID",
            "RegionUnidadCompra",
            "totalLineaNeto",
        ),
        "fact_licitaciones": (
            "licitaciones",
            1,
            "amount",
            "CodigoExterno",
            "RegionUnidad",
            "Valor Total Ofertado",
        ),
        "dim_oferentes": (
            "oferentes",
            3,
            "amount",
            "rut_raw",
            "region_empresa",
            "monto_contrato",
        ),
        "dim_sii_empresas": (
            "sii",
            3,
            "count",
            "rut",
            "región",
            "número_de_trabajadores_dependie",
        ),
    }
    expected = []
    for table, (
        dataset,
        min_key_length,
        parse_macro,
        *column_names,
    ) in table_specs.items():
        staged_rows = list(iter_staged_rows(dataset))
        silver_rows = [
            (header, record)
            for header, record in staged_rows
            if dataset != "licitaciones" or len(header) == 105
        ]
        columns = [
            pa.array([get_field(*row, name) for row in silver_rows], pa.string())
            for name in column_names
        ]
        pq.write_table(pa.table(columns, ["k", "r", "m"]), tmp_path / table)
        select_clause = f"SELECT count(*), count(DISTINCT @region(r)), sum(@{parse_macro}(m))::DOUBLE"
        sql = f"{select_clause} FROM read_parquet('{tmp_path / table}') WHERE length(@clean(k)) >= {min_key_length}"
        expected.append(
            (
                table,
                len(staged_rows),
                len(silver_rows),
                *fetch_sql_rows(sql, awkward_data)[0],
            )
        )
    assert_same_rows(raw_to_warehouse(spark, awkward_data), expected)


def test_reports_run_on_tables_staged_from_raw_files(spark, small_data, tmp_path):
    header = b"ID;FechaCreacion;totalLineaNeto;RutSucursal\n"
    files = {
        "ordenes_compra/2024-6.zip": make_zip(
            {"a.csv": header + b"1;2024-06-05;10;1234-3\n2;2024-06-06;5;1234-3\n"}
        ),
        "ordenes_compra/2024-07b.csv": header + b"1;2024-06-05;20;1234-3\n",
        "licitaciones/undated.csv": b"CodigoExterno;Valor Total Ofertado\nT;3\n",
        "oferentes/packed.csv": b"id_licitacion,rut_raw\nT,1234-3\n",
        "sii/a.txt": "RUT|Año comercial|Tramo según ventas\n1234|2023|7\n".encode(
            "latin1"
        ),
    }
    raw_dir = write_files(tmp_path / "raw", files)
    data_dir = str(tmp_path / "data")
    os.utime(
        f"{raw_dir}/licitaciones/undated.csv", (0, datetime(2025, 2, 15).timestamp())
    )
    expected = [
        ("ordenes_compra", date(2024, 6, 1), 2),
        ("ordenes_compra", date(2024, 7, 1), 1),
        ("licitaciones", date(2025, 2, 1), 1),
        ("oferentes", None, 1),
        ("sii_empresas", None, 1),
    ]
    assert_same_rows(
        raw_to_staged_tables(spark, small_data, raw_folder=raw_dir, output=data_dir),
        expected,
    )
    assert_same_rows(
        spend_by_company_size(spark, data_dir), [(2024, 7, 2, 1, 25.0, 1.0)]
    )
    assert_same_rows(
        silver_bidders(spark, data_dir).select("id_licitacion", "rut_cuerpo"),
        [("T", 1234)],
    )


def test_reports_on_staged_tables_use_custom_region_map(spark, small_data, tmp_path):
    input_dir = tmp_path / "given"
    data_dir = str(tmp_path / "data")
    write_files(
        input_dir,
        {
            "esquema_maestro.parquet": read_files(Path(small_data))[
                "esquema_maestro.parquet"
            ]
        },
    )
    custom_region_map = pa.table(
        {"nombre_original": ["RM"], "nombre_estandarizado": ["OWN"]}
    )
    pq.write_table(custom_region_map, input_dir / "mapeo_regiones.parquet")
    files = {
        "ordenes_compra/a.csv": b"ID;FechaCreacion;totalLineaNeto;RegionUnidadCompra\n1;2024-06-05;10;rm\n"
    }
    raw_to_staged_tables(
        spark,
        str(input_dir),
        raw_folder=write_files(tmp_path / "raw", files),
        output=data_dir,
    )
    assert_same_rows(
        monthly_regional_spend(spark, data_dir).select("region").distinct(), [("OWN",)]
    )
