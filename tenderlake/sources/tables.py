"""Read the staged tables in a data folder. Each is a Parquet file or folder named ``<name>.parquet``."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.regions import REGION_MAP_SCHEMA, build_chilean_region_map
from tenderlake.session import run_concurrently
from tenderlake.storage.folders import Folder

ORDERS = "ordenes_compra"
TENDERS = "licitaciones"
BIDDERS = "oferentes"
PACKED_BIDDERS = "oferentes_perdedores"
REGISTRY = "sii_empresas"
RAW_FILES = "archivos_raw"
REGION_MAP = "mapeo_regiones"
MASTER_SCHEMA = "esquema_maestro"
API_RESPONSES = "respuestas_api"
RECURRING_ORDERS = "ordenes_recurrentes"

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "100000d"

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staged table, merging the schemas of its files by column name."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several staged tables into a dict keyed by name, listing their files concurrently."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a staged table as a file stream, including files of any age."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = (
        f"{{{name}}}" if Folder(spark, table_path(data_dir, name)).is_file() else name
    )
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(table_path(data_dir, pattern))


def read_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region map from ``data_dir``, falling back to the built-in map if it is missing."""
    if not has_table(spark, data_dir, REGION_MAP):
        log.warning(
            "%s has no table %s, so the built-in region map is used",
            data_dir,
            REGION_MAP,
        )
        return build_chilean_region_map(spark)
    return spark.read.schema(REGION_MAP_SCHEMA).parquet(
        table_path(data_dir, REGION_MAP)
    )
