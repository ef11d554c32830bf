"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, input order and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderlake.jobs import JOBS
from tenderlake.sources.tables import stream_table
from tenderlake.sql_statements import load_statements
from tenderlake.storage.scratch import materialize
from tenderlake.streaming.runs import for_each_batch, upsert_into_table
from tenderlake.streaming.tender_streams import aggregate_tender_status
from tests.awkward_data import read_files
from tests.comparing import assert_matches_sql

STREAMED_TABLES = {
    "stream_silver_orders": ["ordenes_compra"],
    "stream_supplier_upsert": ["ordenes_compra"],
    "stream_quality_monitor": ["ordenes_compra"],
    "stream_daily_spend": ["ordenes_compra"],
    "stream_tender_status": ["licitaciones"],
    "stream_bid_dedup": ["oferentes", "oferentes_perdedores"],
}


def run_with_restarts(
    spark, job: str, tables: list[str], source_dir: str, work_dir: Path
):
    """Stream the tables' rows in random order over three runs, simulating a crash in each of the first two.

    The first crashes between writing its table and committing its batch, the second while writing its table.
    """
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    data_dir.mkdir()
    for static_table in ("mapeo_regiones", "sii_empresas"):
        shutil.copy(f"{source_dir}/{static_table}.parquet", data_dir)
    for batch_id in range(3):
        for name in tables:
            rows = pq.read_table(f"{source_dir}/{name}.parquet")
            permutation = random.Random(11).sample(range(len(rows)), len(rows))
            (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows.take(permutation[batch_id::3]),
                data_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        JOBS[job](spark, str(data_dir), output=str(output_dir))
        if batch_id < 2:
            (stream_dir,) = (output_dir / "streams").iterdir()
            manifest_patterns = (
                "table/*1-changes/_receipt.json",
                "table/table_version=*3/_receipt.json",
            )
            for pattern in (f"checkpoint/commits/*{batch_id}*", *manifest_patterns):
                for commit_file in stream_dir.glob(pattern):
                    commit_file.unlink()

    def read_data_files():
        return {
            path: content
            for path, content in read_files(output_dir).items()
            if path.endswith(".parquet")
        }

    files_before = read_data_files()
    result_df = JOBS[job](spark, str(data_dir), output=str(output_dir))
    assert read_data_files() == files_before
    return result_df


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restarted_stream_matches_reference_sql(spark, awkward_data, tmp_path, job):
    result_df = run_with_restarts(
        spark, job, STREAMED_TABLES[job], awkward_data, tmp_path
    )
    assert_matches_sql(result_df, load_statements()[job], awkward_data)


def test_upsert_compacts_table_after_many_batches(spark, small_data, tmp_path):
    tenders = pq.read_table(f"{small_data}/licitaciones.parquet")
    (tmp_path / "licitaciones.parquet").mkdir()
    for batch_id in range(19):
        pq.write_table(
            tenders[batch_id::19],
            tmp_path / "licitaciones.parquet" / f"{batch_id}.parquet",
        )
    status_df = aggregate_tender_status(
        stream_table(spark, str(tmp_path), "licitaciones", files_per_batch=1)
    )
    result_df = upsert_into_table(status_df, str(tmp_path / "stream"), ["tender"])
    assert len(list(tmp_path.glob("stream/table/*-snapshot"))) == 2
    assert_matches_sql(result_df, load_statements()["stream_tender_status"], small_data)


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path):
    def process_batch(batch_df, _):
        scratch_files.append(
            Path(materialize(batch_df).inputFiles()[0].removeprefix("file://"))
        )
        live_file_counts.append(sum(file.exists() for file in scratch_files))

    scratch_files, live_file_counts = [], []
    spark.range(0, 20, 1, 20).write.parquet(f"{tmp_path}/numbers.parquet")
    for_each_batch(
        stream_table(spark, str(tmp_path), "numbers", files_per_batch=1),
        f"{tmp_path}/stream",
        process_batch,
    )
    assert live_file_counts == [1] * 20
