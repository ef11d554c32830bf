"""Per-file processing on executors. Rows carry URIs, and contents are streamed, never fully loaded into memory."""

import io
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ROWS_PER_BATCH = 1_000

FileRow = dict[str, Any]


def flat_map_files(
    df: DataFrame, func: Callable[[FileRow], Iterable[FileRow]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. Columns that ``func`` omits are null."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_files(
    df: DataFrame, func: Callable[[FileRow], FileRow], new_columns_ddl: str
) -> DataFrame:
    """Update each row with the values that ``func`` returns for it. ``new_columns_ddl`` declares the added columns."""
    schema = StructType(
        df.schema.fields + StructType.fromDDL(new_columns_ddl).fields
    ).toNullable()
    return flat_map_files(df, lambda row: [row | func(row)], schema)


def for_each_file(df: DataFrame, func: Callable[[FileRow], None]) -> None:
    """Eagerly run ``func`` on every row. It may run more than once per row, so it must be idempotent."""
    empty_df = flat_map_files(
        df, lambda row: func(row) or [], StructType.fromDDL("nothing int")
    )
    empty_df.write.format("noop").mode("append").save()


def resolve_uri(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI, which must include a scheme, to a PyArrow file system and a path within it."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


@contextmanager
def open_payload(
    location: str, member: str | None = None, start: int = 0
) -> Iterator[BinaryIO]:
    """Open a file, or a ZIP archive's ``member``, as a binary stream at byte offset ``start``."""
    file_system, path = resolve_uri(location)
    with file_system.open_input_file(path) as file:
        if member is not None:
            with zipfile.ZipFile(io.BufferedReader(file, CHUNK_BYTES)) as archive:
                first_match = next(
                    entry for entry in archive.infolist() if entry.filename == member
                )
                with archive.open(first_match) as stream:
                    stream.read(start)
                    yield stream
        else:
            file.seek(start)
            yield io.BufferedReader(file, CHUNK_BYTES)


def chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of a stream in chunks of at most ``CHUNK_BYTES``."""
    return iter(lambda: stream.read(CHUNK_BYTES), b"")


@contextmanager
def atomic_output(location: str, drafts: str | None = None) -> Iterator[BinaryIO]:
    """Write a file atomically, so interrupted or retried tasks never expose partial output.

    Data is first written to a hidden temporary file in the destination folder, or in the ``drafts`` folder,
    which must be on the same file system.
    """
    file_system, path = resolve_uri(location)
    target_folder = posixpath.dirname(path)
    temp_folder = resolve_uri(drafts)[1] if drafts else target_folder
    file_system.create_dir(temp_folder)
    temp_path = f"{temp_folder}/.{uuid.uuid4().hex}.partial"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        file_system.create_dir(target_folder)
        file_system.move(temp_path, path)
    except BaseException:
        file_system.delete_file(temp_path)
        raise


def safe_join(folder: str, relative_path: str) -> str:
    """Join a relative path to a folder, rejecting empty, ``.`` and ``..`` segments to prevent path traversal."""
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a plain relative path.")
    return f"{folder}/{relative_path}"
