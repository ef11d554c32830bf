"""Group the files of a staged table by the columns in their physical schema."""

from collections import defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tenderlake.session import get_parallelism
from tenderlake.sources.file_tasks import FileRow, map_files, resolve_uri


def split_by_schema(df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per group of Parquet files with the same columns, keyed by the URI of its first file.

    Footers are read on executors. Only column hashes and the file list, which the driver already holds, are collected.
    """
    spark = df.sparkSession
    files_df = spark.createDataFrame(
        [(unquote(uri),) for uri in df.inputFiles()], "location string"
    )
    schemas_df = map_files(
        files_df.repartition(get_parallelism(spark)),
        _read_columns,
        "columns array<string>",
    )
    locations_by_schema = defaultdict(list)
    for schema_hash, location in schemas_df.select(
        xxhash64("columns"), "location"
    ).toLocalIterator():
        locations_by_schema[schema_hash].append(location)
    return {
        min(locations): spark.read.parquet(*locations)
        for locations in locations_by_schema.values()
    }


def _read_columns(file: FileRow) -> FileRow:
    file_system, path = resolve_uri(file["location"])
    return {"columns": pq.read_schema(path, filesystem=file_system).names}
