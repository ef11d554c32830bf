"""Tests that the spend cube computes exact distinct counts without shuffling the IDs once per grouping set."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderlake.analytics import spend
from tenderlake.sql_statements import load_statements
from tests.comparing import assert_matches_sql

COLUMNS = "ID FechaCreacion RegionUnidadCompra codigoProductoONU RutUnidadCompra RutSucursal totalLineaNeto".split()


def write_orders(data_dir: Path, order_lines: list[tuple]) -> str:
    schema = pa.schema(
        dict.fromkeys(
            [*COLUMNS, "Estado", "MontoTotalOC", "UnidadMedida", "precioNeto"],
            pa.string(),
        )
    )
    orders = pa.Table.from_pylist(
        [dict(zip(COLUMNS, line)) for line in order_lines], schema
    )
    orders_with_period = orders.append_column(
        "periodo", pa.array([date(2024, 6, 1)] * len(order_lines), pa.date32())
    )
    pq.write_table(orders_with_period, data_dir / "ordenes_compra.parquet")
    regions = pa.table(
        {"nombre_original": ["RM"], "nombre_estandarizado": ["METROPOLITANA"]}
    )
    pq.write_table(regions, data_dir / "mapeo_regiones.parquet")
    return str(data_dir)


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    return counts + [
        n
        for i in range(node.children().size())
        for n in get_shuffle_row_counts(node.children().apply(i))
    ]


@pytest.mark.parametrize("n_lines", [0, 1, 150])
def test_ids_in_multiple_cube_cells_are_counted_once_per_group(
    spark, tmp_path, n_lines
):
    # Synthetic data with one ID shared by an order, a buyer and a supplier, many nulls, and duplicate rows.
    ruts = [None, "", "1234-3", "1.234-3", *(f"{body}-K" for body in range(2000, 2005))]
    column_values = [
        [None, " 1234 ", *map(str, range(1230, 1240))],
        ["2022-03-01", "2023-03-01", "01/03/2024"],
        [None, "rm", "Metropolitana", "Maule"],
        [None, "1", "10000000", "20000000", "30000000"],
        ruts,
        ruts,
        [None, "0", "-2", "10", "0,25"],
    ]
    rng = random.Random(n_lines)
    order_lines = [tuple(map(rng.choice, column_values)) for _ in range(n_lines)]
    data_dir = write_orders(tmp_path, order_lines + order_lines[::3])
    assert_matches_sql(
        spend.spend_cube(spark, data_dir), load_statements()["spend_cube"], data_dir
    )


def test_ids_are_not_shuffled_once_per_grouping_set(spark, tmp_path, monkeypatch):
    # Synthetic data in which every line has a unique order, buyer and supplier.
    order_lines = [
        (str(n), "2024-06-05", "RM", "10000000", f"{n}-1", f"{n}-2", "10")
        for n in range(1000, 1200)
    ]
    monkeypatch.setattr(spend, "store", lambda df, path: df)
    cube_df = spend.spend_cube(spark, write_orders(tmp_path, order_lines))
    assert [row[4:] for row in cube_df.collect()] == [(200, 2000.0, 200, 200, 200)] * 8
    assert max(
        get_shuffle_row_counts(cube_df._jdf.queryExecution().executedPlan())
    ) <= 3 * len(order_lines)
