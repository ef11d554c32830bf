"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenderlake.session import is_local
from tenderlake.storage.folders import Folder, TemporaryFolder

_folders_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts for the ``scratch_scope``, else for the application."""
    return _create_temp_folder(spark).uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and tables that this thread created inside the block."""
    created_folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(created_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the URI of ``output``, or of a new scratch folder if no output is given."""
    return Folder(spark, output).uri() if output else create_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint and also gives Spark accurate size statistics, so
    later joins broadcast the result only if it is small.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        return _write_and_read_back(build_df(), path)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's scratch table."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the new checkpoint and delete the previous one."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession
        )
        materialized_df = _write_and_read_back(df, f"{self._folder.uri()}/rows")
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file:{tempfile.gettempdir()}"
    folder = TemporaryFolder(spark, root)
    if (scoped_folders := _folders_in_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
