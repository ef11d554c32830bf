"""Tests for raw file audits, checked against brute-force results, and for safe file writes."""

import csv
import hashlib
import re
from collections import Counter

import pytest
from tenderlake.audits.raw_records import ragged_record_quarantine, twin_drop_audit
from tenderlake.sources.file_tasks import atomic_output, safe_join
from tests import brute_force
from tests.awkward_data import read_files
from tests.comparing import assert_same_rows


def read_csv_rows(directory):
    return [
        row
        for path in directory.glob("*.csv")
        for row in csv.DictReader(path.open(encoding="utf-8", newline=""))
    ]


def test_ragged_records_are_quarantined_with_all_fields(spark, awkward_data, tmp_path):
    expected = []
    for file in brute_force.filter_readable_csvs(
        brute_force.load_raw_files(awkward_data)
    ):
        header, *records = file.records
        for record_number, record in enumerate(records, 1):
            fields = brute_force.pad_or_truncate(record, len(record))
            n_columns = len(header)
            if len(fields) != n_columns:
                mismatch_type = "long" if len(fields) > n_columns else "short"
                expected.append(
                    (
                        file.path,
                        record_number,
                        mismatch_type,
                        len(fields),
                        n_columns,
                        fields[n_columns:],
                        fields,
                    )
                )
    report_df = ragged_record_quarantine(spark, awkward_data, output=str(tmp_path))
    assert_same_rows(report_df, [row[:-1] for row in expected])
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_zip_and_csv_pairs_are_compared_as_record_multisets(spark, awkward_data):
    files_by_path = {
        file.path: file
        for file in brute_force.filter_readable_csvs(
            brute_force.load_raw_files(awkward_data)
        )
    }
    expected = []
    for stem in {path[:-4] for path in files_by_path}:
        if {f"{stem}.zip", f"{stem}.csv"} <= files_by_path.keys():
            pair = files_by_path[f"{stem}.zip"], files_by_path[f"{stem}.csv"]
            a, b = (Counter(map(tuple, file.records[1:])) for file in pair)
            expected.append(
                (
                    stem,
                    pair[0].header == pair[1].header,
                    *(counts.total() for counts in (a, b, a - b, b - a)),
                )
            )
    assert_same_rows(twin_drop_audit(spark, awkward_data), expected)


def test_failed_atomic_write_keeps_original_and_leaves_no_temp_files(tmp_path):
    (tmp_path / "a.csv").write_bytes(b"earlier")
    with pytest.raises(InterruptedError), atomic_output(
        f"file:{tmp_path}/a.csv"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert read_files(tmp_path) == {"a.csv": b"earlier"}


@pytest.mark.parametrize("path", ["../a.csv", "/etc/a.csv", "a/../../b.csv"])
def test_safe_join_rejects_path_traversal(path):
    with pytest.raises(ValueError, match="plain relative path"):
        safe_join("file:/lake/raw", path)
