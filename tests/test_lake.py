"""Tests for incremental lake loads with new, changed, deleted and corrupt source files."""

import pyarrow.parquet as pq
import pytest
from tenderlake.plans.lake import Lake
from tests.awkward_data import write_files, make_zip
from tests.comparing import assert_same_rows

ORDERS = "fact_ordenes_compra"


def make_orders_csv(*lines):
    return "\n".join(
        ["ID;FechaCreacion;RegionUnidadCompra;totalLineaNeto", *lines]
    ).encode()


def get_parquet_mtimes(directory):
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.glob("**/*.parquet")
    }


def test_incremental_load_rewrites_only_affected_partitions(spark, tmp_path):
    def load_batch(files):
        previous_mtimes = get_parquet_mtimes(lake_dir)
        lake.load(write_files(tmp_path / "raw", files))
        return [
            path
            for path, mtime in get_parquet_mtimes(lake_dir).items()
            if previous_mtimes.get(path) != mtime
        ]

    def read_catalog_orders():
        return (
            spark.newSession()
            .table(f"growing.{ORDERS}")
            .select("id_oc", "month", "monto_linea")
        )

    spark.sql(f"CREATE DATABASE growing LOCATION '{tmp_path}/catalog'")
    lake_dir = tmp_path / "lake"
    lake = Lake(spark, str(lake_dir), database="growing")
    archive = make_zip(
        {"a.csv": make_orders_csv("3;2024-06-06;RM;3", "4;2024-07-01;RM;4")}
    )
    plain_csv = make_orders_csv(
        "0;;Maule;8", "1;2024-05-05;RM;1,5", "2;2024-06-05;Santiago;2"
    )
    load_batch(
        {
            "ordenes_compra/a.zip": archive,
            "ordenes_compra/b.csv": plain_csv,
            "oferentes/x.csv": b"rut_raw;x\n1234-3;",
        }
    )

    replacement_csv = make_orders_csv("3;2024-06-06;RM;30", "5;2024-08-01;RM;5")
    changed_paths = load_batch(
        {
            "ordenes_compra/a.csv": replacement_csv,
            "licitaciones/narrow.csv": b"a\n1",
            "oferentes/bad.zip": b"?",
        }
    )
    expected = [
        ("0", None, 8.0),
        ("1", 5, 1.5),
        ("2", 6, 2.0),
        ("3", 6, 30.0),
        ("5", 8, 5.0),
    ]
    assert_same_rows(read_catalog_orders(), expected)
    assert sorted(
        path.split("/")[-2] for path in changed_paths if path.startswith("warehouse")
    ) == ["month=06", "month=08"]
    assert not any(
        "source_file=b.csv" in path or "silver/oferentes" in path
        for path in changed_paths
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in lake_dir.glob("staging/**/source_file=a.zip*/*")
    ] == [0]
    assert lake.rows_by_layer().filter(f"tabla = '{ORDERS}'").first()[1:] == (
        5,
        5,
        5,
        2,
        46.5,
    )
    assert_same_rows(
        spark.read.parquet(f"{lake_dir}/silver/held_back"),
        [("licitaciones/narrow.csv", 1, 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{lake_dir}/staging/rejects").select("path"),
        [("oferentes/bad.zip",)],
    )

    assert load_batch({"notes.md": b"unrelated"}) == []

    (tmp_path / "raw/ordenes_compra/a.csv").unlink()
    load_batch({"oferentes/x.csv": b"rut_raw;x\n5678-9;\n999-9;"})
    assert_same_rows(
        read_catalog_orders(), [*expected[:3], ("3", 6, 3.0), ("4", 7, 4.0)]
    )
    assert_same_rows(
        lake.warehouse.read("dim_oferentes").select("rut_cuerpo"), [(5678,), (999,)]
    )
