"""Tests for table integrity checks, monthly partitions, upserts and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.frames import create_literal_df
from tenderlake.storage.monthly import PARTITION_COLUMNS, repartition_by_month
from tenderlake.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_result,
    create_scratch_folder,
)
from tenderlake.storage.table import TableState, Table
from tenderlake.storage.versions import VersionedTable
from tests.awkward_data import read_files
from tests.comparing import assert_same_rows

# Simulated corruption scenarios for a stored table.
CORRUPTIONS = {
    "lost part": lambda folder: next(folder.glob("*.parquet")).unlink(),
    "cut part": lambda folder: next(folder.glob("*.parquet")).write_bytes(b"PAR1"),
    "zeroed part": lambda folder: [
        part.write_bytes(bytes(part.stat().st_size))
        for part in folder.glob("*.parquet")
    ],
    "no receipt": lambda folder: (folder / "_receipt.json").unlink(),
    "cut receipt": lambda folder: (folder / "_receipt.json").write_text("{"),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_table_state_detects_corruption(spark, tmp_path, damage):
    table = Table(spark, str(tmp_path / "t"))
    assert table.state() == TableState.MISSING
    table.write(spark.range(0, 10, 1, 2))
    assert table.state() == TableState.OK
    CORRUPTIONS[damage](tmp_path / "t")
    assert table.state() == TableState.DAMAGED


def test_read_raises_on_missing_part_file(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table.write(spark.range(0, 10, 1, 2))
    CORRUPTIONS["lost part"](tmp_path / "t")
    with pytest.raises(OSError, match="has lost"):
        table.read()


def test_read_merges_file_schemas_by_column_name(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"))
    table.write(spark.sql("SELECT 'a' AS x, 'b' AS y"))
    spark.sql("SELECT 'c' AS z, 'd' AS x").write.mode("append").parquet(table.path)
    assert_same_rows(
        table.read().select("x", "y", "z"), [("a", "b", None), ("d", None, "c")]
    )


def test_reads_and_overwrites_only_selected_month_partitions(spark, tmp_path):
    def make_monthly_df(*records):
        return repartition_by_month(
            create_literal_df(spark, records, "id int, at timestamp_ntz"), "at"
        )

    table = VersionedTable(spark, str(tmp_path))
    v1_year_dir = tmp_path / "table_version=000001/year=2024"
    records = [(0, "2024-05-01"), (1, "2024-06-01"), (2, "2024-07-01"), (3, None)]
    table.write(make_monthly_df(*records), partition_by=PARTITION_COLUMNS)
    july_files = read_files(v1_year_dir / "month=07")
    table.replace_partitions({(2024, 5), (2024, 6)}, make_monthly_df((4, "2024-06-30")))
    assert_same_rows(
        table.read().drop("at"), [(4, 2024, 6), (2, 2024, 7), (3, None, None)]
    )
    assert july_files and read_files(v1_year_dir / "month=07") == july_files
    assert table.expired_folders() == [
        f"{v1_year_dir}/month=05",
        f"{v1_year_dir}/month=06",
    ]
    for folder in table.expired_folders():
        shutil.rmtree(folder)
    assert table.state() == TableState.OK
    assert table.read_partitions(set()).count() == 0

    june_df = table.read().filter("year = 2024 AND month = 6")
    CORRUPTIONS["cut part"](v1_year_dir / "month=07")
    assert_same_rows(june_df.select("id"), [(4,)])
    assert table.state() == TableState.DAMAGED


def test_scratch_folders_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir
    assert checkpoint_dir is None or checkpoint_dir in first_dir


def test_deletes_intermediate_scratch_tables_and_keeps_result(spark):
    def run_iterations():
        checkpoint = IterationCheckpoint()
        df = materialize(spark.range(0, 3, 1, 1))
        for _ in range(3):
            scratch_files.append(Path(df.inputFiles()[0].removeprefix("file://")))
            df = checkpoint.replace(df.selectExpr("id + 1 AS id"))
        assert [file.exists() for file in scratch_files] == [True, False, False]
        return df

    scratch_files = []
    result_df = materialize_result(spark, run_iterations)
    assert not scratch_files[0].exists()
    assert_same_rows(result_df, [(3,), (4,), (5,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_values_are_zero_padded_without_format_string(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(F, "format_string")
    rows = [("a", 0), ("b", 9), ("c", 10), ("d", 2024), ("e", -3), ("f", None)]
    table = VersionedTable(spark, str(tmp_path))
    table.write(
        create_literal_df(spark, rows, "name string, part int"), partition_by=["part"]
    )
    partition_values = {
        folder.name.removeprefix("part=") for folder in tmp_path.glob("*/part=*")
    }
    assert partition_values == {
        "00",
        "09",
        "10",
        "2024",
        "-3",
        "__HIVE_DEFAULT_PARTITION__",
    }
    assert_same_rows(table.read(), rows)
