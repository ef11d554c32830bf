"""Detect the encoding of raw files and convert them to UTF-8."""

import codecs
import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tenderlake.session import get_parallelism
from tenderlake.sources.file_tasks import (
    FileRow,
    atomic_output,
    chunks,
    map_files,
    safe_join,
    open_payload,
)
from tenderlake.sources.records import BLOCK_BYTES, byte_ranges

# A UTF-8 character has at most three continuation bytes, so skipping them always gives a safe split point.
_CONTINUATION = re.compile(rb"[\x80-\xbf]{0,3}")
_WINDOWS_ONLY_BYTE = re.compile(rb"[\x80-\x9f]")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# Windows-1252 decoding table. Its five undefined bytes map to the code points with the same value.
_WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
)


def profile_bytes(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scan each non-empty payload in full, block by block, and aggregate its UTF-8 decoding statistics.

    Returns ``path``, ``has_bom``, ``has_windows_byte``, ``n_multibyte`` and ``n_ill_formed``.
    """
    payloads_df = files_df.select(
        "path", "location", "payload_bytes", lit(0).cast("bigint").alias("origin")
    )
    blocks_df = byte_ranges(payloads_df, "origin", block_bytes).repartition(
        get_parallelism(files_df.sparkSession)
    )
    stats_ddl = "has_bom boolean, has_windows_byte boolean, n_multibyte bigint, n_ill_formed bigint"
    flag_aggs = [F.max(name).alias(name) for name in ("has_bom", "has_windows_byte")]
    count_aggs = [F.sum(name).alias(name) for name in ("n_multibyte", "n_ill_formed")]
    return (
        map_files(blocks_df, _profile_block, stats_ddl)
        .groupBy("path")
        .agg(*flag_aggs, *count_aggs)
    )


def infer_encoding() -> Column:
    """Infer the encoding from the ``profile_bytes`` columns, tolerating a few invalid bytes in a UTF-8 file."""
    n_ill_formed = col("n_ill_formed")
    return (
        when(col("has_bom"), "utf-8-sig")
        .when((n_ill_formed == 0) | (col("n_multibyte") > n_ill_formed), "utf-8")
        .when(col("has_windows_byte"), "windows-1252")
        .otherwise("iso-8859-15")
    )


def convert_to_utf8(df: DataFrame, output_folder: str) -> DataFrame:
    """Write each payload to ``output_folder`` as UTF-8 when an action runs, adding ``n_chars`` and ``sha256``."""

    def convert(file: FileRow) -> FileRow:
        has_bom = file["encoding"] == "utf-8-sig"
        relative_path = (
            f"{file['path']}/payload.csv"
            if file["path"].endswith(".zip")
            else file["path"]
        )
        n_chars, digest = 0, hashlib.sha256()
        with (
            open_payload(
                file["location"], start=len(codecs.BOM_UTF8) * has_bom
            ) as stream,
            atomic_output(safe_join(output_folder, relative_path)) as output_stream,
        ):
            if file["encoding"] == "windows-1252":
                text_chunks = (
                    codecs.charmap_decode(chunk, "strict", _WINDOWS_1252)[0]
                    for chunk in chunks(stream)
                )
            else:
                text_chunks = codecs.iterdecode(
                    chunks(stream), "utf-8" if has_bom else file["encoding"], "replace"
                )
            for text in text_chunks:
                encoded = text.encode()
                n_chars += len(text)
                digest.update(encoded)
                output_stream.write(encoded)
        return {"n_chars": n_chars, "sha256": digest.hexdigest()}

    return map_files(
        df.repartition(get_parallelism(df.sparkSession)),
        convert,
        "n_chars bigint, sha256 string",
    )


def _profile_block(block: FileRow) -> FileRow:
    start = block["start"]
    size = block["end"] - block["start"]
    with open_payload(block["location"], start=start) as stream:
        data = stream.read(size + 3)
    has_bom = start == 0 and data.startswith(codecs.BOM_UTF8)
    data = data[
        _CONTINUATION.match(data).end() if start else 0 : _CONTINUATION.match(
            data, size
        ).end()
    ]
    text = data.decode("utf-8", "replace")
    n_ill_formed = text.count(_REPLACEMENT) - data.count(_REPLACEMENT.encode())
    return {
        "has_bom": has_bom,
        "has_windows_byte": _WINDOWS_ONLY_BYTE.search(data) is not None,
        "n_multibyte": len(text) - len(text.encode("ascii", "ignore")) - n_ill_formed,
        "n_ill_formed": n_ill_formed,
    }
