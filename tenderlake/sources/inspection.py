"""Inspect each raw file: check that it is readable, locate its payload and parse its header."""

import codecs
from collections.abc import Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from tenderlake.functions.paths import dataset_of, extension, without_extension
from tenderlake.session import get_parallelism
from tenderlake.sources.archives import (
    READ_ERRORS,
    find_csv_member,
    describe_error,
    extract_member,
    get_landing_path,
)
from tenderlake.sources.delimited import inside_after, odd_quote_runs, parse_records
from tenderlake.sources.file_tasks import FileRow, chunks, map_files, open_payload
from tenderlake.sources.records import BLOCK_BYTES, find_cuts
from tenderlake.storage.scratch import materialize, create_scratch_folder

READABLE = "readable"
SKIPPED = "skipped"
UNREADABLE = "unreadable"

RAW_CSV_SEPARATOR = ";"

# Candidate separators for registry files, in priority order. The first is also the default.
TEXT_SEPARATORS = ("|", ";", "\t", ",")

_HEAD_BYTES = 100_000

_INSPECTION_SCHEMA = (
    "status string, error string, member string, payload_bytes bigint, head_encoding string, "
    "separator string, header_offset bigint, header array<string>"
)


def inspect_files(
    files_df: DataFrame,
    *,
    separators: Sequence[str] = (RAW_CSV_SEPARATOR,),
    ignore_case: bool = False,
    land: bool = False,
) -> DataFrame:
    """Add ``dataset``, ``status``, ``error``, ``header`` and payload metadata to a file listing.

    Archives without a CSV are skipped. Corrupt archives and payloads with no records are marked unreadable.
    Text is decoded as UTF-8 unless the listing has an ``encoding`` column. The separator is the first of
    ``separators`` that occurs in the first line. With ``land``, archive members are extracted to scratch space
    during verification, so they are decompressed only once and can then be read in parallel.
    """
    spark = files_df.sparkSession
    landing_folder = create_scratch_folder(spark) if land else None

    def inspect_file(file: FileRow) -> FileRow:
        payload = {
            "location": file["location"],
            "member": None,
            "payload_bytes": file["n_bytes"],
        }
        try:
            if (file["path"].lower() if ignore_case else file["path"]).endswith(".zip"):
                member = find_csv_member(file["location"], ignore_case=ignore_case)
                if member is None:
                    return {"status": SKIPPED}
                target = (
                    get_landing_path(landing_folder, file["path"]) if land else None
                )
                payload["payload_bytes"] = sum(
                    map(len, extract_member(file["location"], member.filename, target))
                )
                payload |= (
                    {"location": target} if target else {"member": member.filename}
                )
            return (
                {"status": READABLE}
                | payload
                | _read_head(payload, separators, file["encoding"])
            )
        except READ_ERRORS as error:
            return {"status": UNREADABLE, "error": describe_error(error)}

    if "encoding" not in files_df.columns:
        files_df = files_df.withColumn("encoding", lit("utf-8"))
    files_df = files_df.withColumn("dataset", dataset_of("path")).repartition(
        get_parallelism(spark)
    )
    return map_files(files_df, inspect_file, _INSPECTION_SCHEMA)


def is_drop() -> Column:
    """Return whether ``path`` has a ``.csv`` or ``.zip`` extension (case-sensitive)."""
    return extension("path").isin(".csv", ".zip")


def filter_raw_csvs(files_df: DataFrame) -> DataFrame:
    return files_df.filter(is_drop())


def inspect_raw_csvs(files_df: DataFrame, *, land: bool = False) -> DataFrame:
    return inspect_files(filter_raw_csvs(files_df), land=land)


def plan_file_splits(
    files_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    *,
    separators: Sequence[str] = (RAW_CSV_SEPARATOR,),
) -> DataFrame:
    """Inspect a file listing once and add ``cuts``, the split offsets for reading the readable files in parallel."""
    inspected_df = materialize(
        inspect_files(files_df, separators=separators, land=True)
    )
    large_files_df = filter_readable(inspected_df).filter(
        col("payload_bytes") > block_bytes
    )
    single_split = array("header_offset")
    if large_files_df.isEmpty():
        return inspected_df.withColumn("cuts", single_split)
    with_splits_df = inspected_df.join(
        find_cuts(large_files_df, block_bytes), "path", "left"
    )
    return materialize(
        with_splits_df.withColumn("cuts", coalesce("cuts", single_split))
    )


def filter_readable(inspected_df: DataFrame) -> DataFrame:
    return inspected_df.filter(col("status") == READABLE)


def mark_staged(files_df: DataFrame) -> DataFrame:
    """Add ``is_staged``: true for readable files, except archives that have a readable sibling CSV of the same name."""
    is_readable = col("status") == READABLE
    is_csv = col("path").endswith(".csv")
    has_readable_csv = F.max(is_readable & is_csv).over(
        Window.partitionBy(without_extension("path"))
    )
    return files_df.withColumn(
        "is_staged", is_readable & ~(has_readable_csv & col("path").endswith(".zip"))
    )


def _read_head(payload: FileRow, separators: Sequence[str], encoding: str) -> FileRow:
    with open_payload(payload["location"], payload["member"]) as stream:
        head = stream.read(_HEAD_BYTES)
        separator = _detect_separator(stream, separators)
        header_offset = _seek_header(
            stream, len(codecs.BOM_UTF8) * head.startswith(codecs.BOM_UTF8)
        )
        record = _read_first_record(stream, separator)
    if not record:
        raise ValueError("the file holds no record")
    header = parse_records(
        record,
        separator,
        encoding,
        record.partition(b"\r")[0].count(separator.encode()) + 1,
    )[0]
    return {
        "head_encoding": _classify_encoding(
            head, is_whole=len(head) == payload["payload_bytes"]
        ),
        "separator": separator,
        "header_offset": header_offset,
        "header": [name or "" for name in header.as_py()],
    }


def _read_first_record(stream: BinaryIO, separator: str) -> bytes:
    """Read the next record, which may span multiple lines. An unterminated quoted field ends at the end of its line."""
    start = end = position = stream.tell()
    in_quotes = False
    for line in stream:
        position += len(line)
        at_field_start = odd_quote_runs(line, separator)[1] if b'"' in line else ()
        if len(at_field_start):
            in_quotes = inside_after(at_field_start, in_quotes)[-1]
        if len(at_field_start) or not in_quotes:
            end = position
        if not in_quotes:
            break
    stream.seek(start)
    return stream.read(end - start)


def _detect_separator(stream: BinaryIO, separators: Sequence[str]) -> str:
    """Return the highest-priority separator found anywhere in the first line, defaulting to ``separators[0]``."""
    stream.seek(0)
    found = set()
    for chunk in chunks(stream):
        line, line_break, _ = chunk.partition(b"\n")
        found.update(
            separator for separator in separators if separator.encode() in line
        )
        if line_break:
            break
    return min(found or separators, key=separators.index)


def _seek_header(stream: BinaryIO, offset: int) -> int:
    """Seek to ``offset``, skip any leading line breaks and return the new position."""
    stream.seek(offset)
    for chunk in chunks(stream):
        stripped = chunk.lstrip(b"\r\n")
        offset += len(chunk) - len(stripped)
        if stripped:
            break
    return stream.seek(offset)


def _classify_encoding(head: bytes, is_whole: bool) -> str:
    if head.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    try:
        codecs.getincrementaldecoder("utf-8")().decode(head, final=is_whole)
    except UnicodeDecodeError:
        return "single-byte"
    return "utf-8"
