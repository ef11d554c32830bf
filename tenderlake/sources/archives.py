"""ZIP archive extraction. An archive's payload is its first member whose name ends in ``.csv``."""

import hashlib
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenderlake.session import get_parallelism
from tenderlake.sources.file_tasks import (
    FileRow,
    atomic_output,
    chunks,
    map_files,
    safe_join,
    open_payload,
)

# Exceptions raised when a file is missing, corrupt, encrypted or uses an unsupported compression method.
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
)


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def find_csv_member(
    location: str, *, ignore_case: bool = False
) -> zipfile.ZipInfo | None:
    """Return the archive's first CSV member, or ``None`` if there is none."""
    with open_payload(location) as stream, zipfile.ZipFile(stream) as archive:
        for entry in archive.infolist():
            if (entry.filename.lower() if ignore_case else entry.filename).endswith(
                ".csv"
            ):
                return entry
    return None


def extract_member(
    location: str, member: str, target: str | None, temp_dir: str | None = None
) -> Iterator[bytes]:
    """Yield a member's decompressed bytes in chunks; reading to the end verifies its checksum.

    If ``target`` is set, the bytes are also written there atomically.
    """
    with open_payload(location, member) as stream, (
        atomic_output(target, temp_dir) if target else nullcontext()
    ) as sink:
        for chunk in chunks(stream):
            if target:
                sink.write(chunk)
            yield chunk


def get_landing_path(landing_dir: str, path: str) -> str:
    """Return the landing path for an archive's payload. It mirrors the archive's path to avoid collisions."""
    return safe_join(landing_dir, f"{path}.csv")


def extract_archives(files_df: DataFrame, landing_dir: str, temp_dir: str) -> DataFrame:
    """Extract the payload of every ``.zip`` in a listing. Extraction is lazy and runs when the result is evaluated.

    Returns ``path``, ``status`` (landed, no_csv or broken), ``member``, ``n_bytes``, ``sha256`` and ``error``.
    Partial files from killed tasks remain in ``temp_dir``, outside the landing folder.
    """

    def extract_archive(file: FileRow) -> FileRow:
        try:
            member = find_csv_member(file["location"])
            if member is None:
                return {"status": "no_csv"}
            target = get_landing_path(landing_dir, file["path"])
            n_bytes, digest = 0, hashlib.sha256()
            for chunk in extract_member(
                file["location"], member.filename, target, temp_dir
            ):
                n_bytes += len(chunk)
                digest.update(chunk)
        except READ_ERRORS as error:
            return {"status": "broken", "error": describe_error(error)}
        return {
            "status": "landed",
            "member": member.filename,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }

    archives_df = files_df.filter(col("path").endswith(".zip")).select(
        "path", "location"
    )
    result_schema = (
        "status string, member string, n_bytes bigint, sha256 string, error string"
    )
    return map_files(
        archives_df.repartition(get_parallelism(files_df.sparkSession)),
        extract_archive,
        result_schema,
    ).drop("location")
