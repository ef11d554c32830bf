"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tenderlake.analytics.facts import (
    prepare_spend_lines,
    read_spend_lines,
    read_tenders,
)
from tenderlake.analytics.suppliers import supplier_retention
from tenderlake.operators.frames import top_per_group
from tenderlake.operators.joins import broadcast_if_small, join_skewed
from tenderlake.plans import gold, silver, star_schema
from tenderlake.plans.silver_runs import silver_full_run
from tenderlake.sources.tables import read_region_map, read_table
from tenderlake.sql_statements import load_statements
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_join_skewed_splits_skewed_partition_unlike_plain_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )

    def uses_skew_join(join_fn) -> bool:
        totals_df = (
            join_fn(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    assert uses_skew_join(join_skewed)
    assert not uses_skew_join(lambda left, right, keys: left.join(right, keys))


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows, is_broadcast in ((10, True), (11, False)):
        joined_df = session.range(100).join(
            broadcast_if_small(session.range(n_rows), max_rows=10), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_type_conversion_and_gold_transform_avoid_shuffles_and_python_udfs(
    spark, small_data, plan_of
):
    typed_df = silver.apply_type_rules(
        read_table(spark, small_data, "ordenes_compra"), silver.ORDERS
    )
    plan = plan_of(
        gold.transform_to_gold(
            typed_df, gold.ORDER_FACTS, read_region_map(spark, small_data)
        )
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", plan)


def test_type_conversion_uses_codegen_in_separate_projection(
    spark, small_data, plan_of
):
    plan = plan_of(
        silver.apply_type_rules(
            read_table(spark, small_data, "ordenes_compra"), silver.ORDERS
        )
    )
    (parsing_node,) = (node for node in plan.split("\n\n") if "RLIKE" in node)
    assert re.match(r"\(\d+\) Project\n", parsing_node)
    assert "RLIKE(lambda" not in parsing_node


def test_silver_is_written_directly_from_type_conversion(
    spark, small_data, tmp_path, monkeypatch, plan_of
):
    written_dfs = []
    original_write = silver.Silver.write

    def spy_write(self, source, typed_df, **options):
        written_dfs.append(typed_df)
        original_write(self, source, typed_df, **options)

    monkeypatch.setattr(silver.Silver, "write", spy_write)
    silver_full_run(spark, small_data, output=str(tmp_path))
    assert len(written_dfs) == len(silver.SOURCES)
    for plan in map(plan_of, written_dfs):
        cleaning_nodes = [node for node in plan.split("\n\n") if "trim(" in node]
        assert cleaning_nodes and all(
            re.match(r"\(\d+\) Project\n", node) for node in cleaning_nodes
        )
        assert "Generate" not in plan


def test_writes_limit_parquet_dictionary_size(spark, tmp_path):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "concat('order ', id div 10) AS code", "string(id % 7) AS state"
    )

    def get_dictionary_sizes(layer: str) -> list[int]:
        (file,) = (tmp_path / layer).rglob("*.parquet")
        chunks = map(pq.read_metadata(file).row_group(0).column, range(2))
        return [
            (
                c.data_page_offset - c.dictionary_page_offset
                if c.has_dictionary_page
                else 0
            )
            for c in chunks
        ]

    silver.open_silver(spark, str(tmp_path)).write(silver.ORDERS, df)
    assert get_dictionary_sizes("silver") == [0, 0]
    gold.open_warehouse(spark, str(tmp_path)).table("facts").write(
        df, compression="none"
    )
    code_dict_size, state_dict_size = get_dictionary_sizes("warehouse")
    assert code_dict_size < 33_000 and state_dict_size > 0


def test_resume_warehouse_converts_only_output_columns(
    spark, small_data, tmp_path, monkeypatch, plan_of
):
    plans = []

    def spy_write_gold(warehouse, table, df):
        plans.append(plan_of(df))
        return gold.write_gold(warehouse, table, df)

    monkeypatch.setattr(star_schema, "write_gold", spy_write_gold)
    star_schema.resume_warehouse(
        spark, small_data, output=str(tmp_path), tables=[gold.COMPANY_DIMENSION.name]
    )
    (plan,) = plans
    assert "fecha_termino_de_giro" in plan
    assert "fecha_primera_inscripcion_de_ac" not in plan


def test_period_filter_is_pushed_down_through_type_conversion(
    spark, small_data, plan_of
):
    typed_df = silver.apply_type_rules(
        read_table(spark, small_data, "ordenes_compra"),
        silver.ORDERS,
        only=["ID", "periodo"],
    )
    plan = plan_of(typed_df.filter("periodo = DATE '2024-06-01'"))
    assert "EqualTo(periodo,2024-06-01)" in plan
    assert "ReadSchema: struct<ID:string,periodo:date>" in plan


def test_read_tenders_uses_single_scan_with_column_pruning(spark, small_data, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(read_tenders(spark, small_data, "estado"))
    )
    assert schemas == ["struct<CodigoExterno:string,Estado:string,periodo:date>"]


def test_read_spend_lines_avoids_windows_and_shuffling_unused_columns(
    spark, small_data, plan_of
):
    plan = plan_of(read_spend_lines(spark, small_data, "supplier"))
    assert "Window" not in plan
    assert not any(
        "Link" in shuffle_input
        for shuffle_input in re.findall(r"\) Exchange\nInput .*", plan)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(0, 100, 1, 2).selectExpr("id", "id % 3 AS key")
    assert re.search(
        r"row_number\(\), 2, Partial", plan_of(top_per_group(df, ["key"], ["id"], 2))
    )


def test_reports_use_precomputed_spend_lines_unless_stale(
    spark, small_data, tmp_path, plan_of
):
    orders = pq.read_table(f"{small_data}/ordenes_compra.parquet")
    data_dir = str(tmp_path)
    shutil.copy(f"{small_data}/mapeo_regiones.parquet", tmp_path)
    (tmp_path / "ordenes_compra.parquet").mkdir()
    pq.write_table(orders[:600], tmp_path / "ordenes_compra.parquet/first.parquet")
    prepare_spend_lines(spark, data_dir)
    assert "ordenes_compra" not in plan_of(supplier_retention(spark, data_dir))
    assert_matches_sql(
        supplier_retention(spark, data_dir),
        load_statements()["supplier_retention"],
        data_dir,
    )

    pq.write_table(orders[600:], tmp_path / "ordenes_compra.parquet/second.parquet")
    assert_matches_sql(
        supplier_retention(spark, data_dir),
        load_statements()["supplier_retention"],
        data_dir,
    )
