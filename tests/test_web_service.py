"""Tests for extraction from a mock web service backed by local JSON files."""

import json

from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.extraction import publish_raw_csvs
from tenderlake.sources.web_service import Service, fetch_listings, read_response_log
from tests import brute_force
from tests.awkward_data import read_files, write_files
from tests.comparing import assert_same_rows


def make_response_body(n_pages, *records):
    return json.dumps({"registros": records, "paginas": n_pages}).encode()


def test_extractions_resume_and_supersede_previous_runs_without_duplicates(
    spark, tmp_path
):
    def extract(extraction_id, responses):
        service_dir = write_files(tmp_path / "service", responses)
        service = Service.at(
            f"file://{service_dir}/{{periodo:%m}}-{{pagina}}",
            attempts=2,
            first_pause_seconds=0.01,
        )
        fetch_listings(listings_df, extraction_id, service, f"{tmp_path}/log")
        report_df = publish_raw_csvs(
            read_response_log(spark, f"{tmp_path}/log"),
            master_schema_df,
            f"{tmp_path}/raw",
        )
        return report_df.selectExpr(
            "month(periodo)", "status", "ronda", "n_requests", "n_records"
        )

    def read_raw_csvs():
        return {
            path: brute_force.RawFile(path, content).records
            for path, content in read_files(tmp_path / "raw").items()
        }

    listing_rows = [(1, "orders", "2024-06-01"), (1, "orders", "2024-07-01")]
    listings_df = create_literal_df(
        spark, listing_rows, "canal bigint, dataset string, periodo date"
    )
    columns = [("orders", "Año fin", 1), ("orders", "ID", 0)]
    master_schema_df = create_literal_df(
        spark, columns, "dataset string, columna string, posicion int"
    )
    first_record = {
        "Anno_fin": 'a;"ñ"\nb',
        "ID": "1",
        "Lineas": [{"item": "x"}, {"item": None}],
    }
    june_pages = {
        "06-1": make_response_body(3, first_record, {"ID": "2"}),
        "06-2": b'{"registros": [',
        "06-3": make_response_body(3, {"ID": "4"}),
    }
    assert_same_rows(
        extract(1, june_pages),
        [(6, "failed", None, 4, None), (7, "failed", None, 2, None)],
    )
    assert read_raw_csvs() == {}

    retry_pages = {
        "06-1": b"",
        "06-2": make_response_body(3, {"ID": "2"}, {"ID": "3", "Lineas": []}),
        "07-1": make_response_body(1, {"ID": "7"}),
    }
    assert_same_rows(
        extract(1, retry_pages), [(6, "current", 1, 5, 4), (7, "current", 1, 3, 1)]
    )
    header = ["ID", "Año fin"]
    order_fields = ["1", first_record["Anno_fin"]]
    expected_csvs = {
        "api-1/orders/2024-06_00001.csv": [
            [*header, "item"],
            [*order_fields, "x"],
            [*order_fields, ""],
            ["2", "", ""],
        ],
        "api-1/orders/2024-06_00002.csv": [header, ["3", ""]],
        "api-1/orders/2024-06_00003.csv": [header, ["4", ""]],
        "api-1/orders/2024-07_00001.csv": [header, ["7", ""]],
    }
    assert read_raw_csvs() == expected_csvs

    # June shrinks to one page and July grows to two. July's second page initially fails.
    updated_pages = {
        "06-1": make_response_body(1, {"ID": "4"}),
        "07-1": make_response_body(2, {"ID": "8"}, {"ID": "9"}),
    }
    assert_same_rows(
        extract(2, updated_pages), [(6, "current", 2, 6, 1), (7, "stale", 1, 6, 1)]
    )
    assert sorted(
        record[0] for records in read_raw_csvs().values() for record in records[1:]
    ) == ["4", "7"]
    extract(2, {"07-2": make_response_body(2, {"ID": "7"})})
    assert sorted(
        record[0] for records in read_raw_csvs().values() for record in records[1:]
    ) == ["4", "7", "8", "9"]
