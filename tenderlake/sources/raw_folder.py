"""List the raw folder as a DataFrame of ``path`` (relative), ``location``, ``n_bytes`` and ``modified``."""

import math
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tenderlake.functions.columns import alias_columns
from tenderlake.session import get_parallelism
from tenderlake.sources.file_tasks import (
    FileRow,
    atomic_output,
    flat_map_files,
    for_each_file,
    safe_join,
    open_payload,
    resolve_uri,
)
from tenderlake.sources.tables import RAW_FILES, read_table
from tenderlake.storage.folders import Folder
from tenderlake.storage.scratch import resolve_output_folder

_LISTING_SCHEMA = "path string, location string, n_bytes bigint, modified timestamp_ntz"

_FOLDERS_PER_TASK = 16


def list_files(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List files recursively. One task lists breadth-first until there are enough folders to list in parallel.

    Spark's ``binaryFile`` source is not used because it skips empty files and names that start with an
    underscore or a dot, all of which an audit must include.
    """
    root = Folder(spark, raw_folder).uri()
    n_tasks = get_parallelism(spark)

    def walk(entry: FileRow, max_queue_size: float) -> Iterator[FileRow]:
        """Yield files at or below ``entry`` until the queue is full, then any queued folders (with a null size)."""
        queue = deque([entry])
        while entry["n_bytes"] is None and 0 < len(queue) < max_queue_size:
            parent = queue.popleft()["location"]
            file_system, folder = resolve_uri(parent)
            for info in file_system.get_file_info(fs.FileSelector(folder)):
                location = parent + info.path[len(folder) :]
                child = {
                    "path": location[len(root) + 1 :],
                    "location": location,
                    "n_bytes": info.size,
                }
                if info.is_file:
                    yield child | {
                        "modified": info.mtime
                        and info.mtime.astimezone(UTC).replace(tzinfo=None)
                    }
                elif info.type == fs.FileType.Directory:
                    queue.append(child)
        yield from queue

    schema = StructType.fromDDL(_LISTING_SCHEMA)
    root_df = spark.range(0, 1, 1, 1).select(
        lit(root).alias("location"), lit(None).cast("bigint").alias("n_bytes")
    )
    upper_levels_df = flat_map_files(
        root_df, lambda entry: walk(entry, _FOLDERS_PER_TASK * n_tasks), schema
    )
    return flat_map_files(
        upper_levels_df.repartition(n_tasks),
        lambda entry: walk(entry, math.inf),
        schema,
    )


def restore_files(snapshot_df: DataFrame, raw_folder: str | None = None) -> str:
    """Write the files of a snapshot table (``ruta``, ``contenido``) to a raw folder and return that folder.

    Defaults to a new scratch folder. Existing files with identical content are not rewritten.
    """
    spark = snapshot_df.sparkSession
    root = resolve_output_folder(spark, raw_folder)
    Folder(spark, root).create()

    def write_if_changed(file: FileRow) -> None:
        location = safe_join(root, file["ruta"])
        content = file["contenido"]
        with suppress(FileNotFoundError), open_payload(location) as existing_file:
            if existing_file.read(len(content) + 1) == content:
                return
        with atomic_output(location) as stream:
            stream.write(content)

    for_each_file(snapshot_df.select("ruta", "contenido"), write_if_changed)
    return root


def list_raw_files(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """List the files in ``raw_folder``. If it is not given, restore and list the snapshot in ``data_dir``."""
    return list_files(
        spark, raw_folder or restore_files(read_table(spark, data_dir, RAW_FILES))
    )


def list_raw_files_with_original_mtime(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """Like ``list_raw_files``, but restored files report the snapshot's modification time, not the restore time."""
    files_df = list_raw_files(spark, data_dir, raw_folder)
    if raw_folder:
        return files_df
    mtimes_df = read_table(spark, data_dir, RAW_FILES).select(
        alias_columns(path="ruta", modified="modificado")
    )
    return files_df.drop("modified").join(mtimes_df, "path")
