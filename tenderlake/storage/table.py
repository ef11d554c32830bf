"""Parquet tables that use a commit manifest to detect incomplete writes and corruption."""

import logging
from collections.abc import Sequence
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tenderlake.storage.folders import Folder

log = logging.getLogger(__name__)

COMMIT_MANIFEST = "_receipt.json"


class TableState(StrEnum):
    """The result of a table integrity check."""

    OK = "OK"
    MISSING = "FALTA"
    DAMAGED = "ERROR"


class Table:
    """A Parquet table. Every write is committed with a manifest that records the schema and the bytes written.

    ``edition`` identifies the input that the table is built from. If one is given, a table written for
    another edition is treated as uncommitted.
    """

    def __init__(
        self, spark: SparkSession, path: str, edition: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.edition = edition
        self._folder = Folder(spark, path)

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
    ) -> None:
        """Create the table or overwrite it in place. Use ``VersionedTable`` if there are concurrent readers."""
        df.write.parquet(
            self.path,
            mode="overwrite",
            partitionBy=list(partition_by),
            compression=compression,
        )
        self.seal(df.schema)

    def seal(self, schema: StructType, notes: dict | None = None) -> None:
        """Commit the files currently in the folder as the complete table."""
        self._folder.write_json(COMMIT_MANIFEST, self._new_receipt(schema, notes, [""]))

    def notes(self) -> dict:
        """Return the custom metadata recorded at commit time."""
        return self._finished_receipt()["notes"] or {}

    def is_sealed(self) -> bool:
        """Return whether a write of this edition was committed. Use ``state`` to also check for corruption."""
        return self._receipt() is not None

    def read(self) -> DataFrame:
        """Read the table, merging schemas by column name if other tools have added files."""
        return self._read(self._finished_receipt())

    def n_bytes(self) -> int:
        """Return the total size of the data files in bytes."""
        return self._bytes_in(self._finished_receipt()["folders"])

    def state(self) -> TableState:
        """Return ``OK`` only if the table is committed, its size is unchanged and every file footer is readable."""
        if not self._folder.exists():
            return TableState.MISSING
        try:
            manifest = self._receipt()
            if manifest is None or manifest["n_bytes"] != self._bytes_in(
                manifest["folders"]
            ):
                return TableState.DAMAGED
            self._read(manifest).count()
        except (Py4JJavaError, PySparkException):
            log.warning(
                "Table %s is unreadable",
                self.path,
                exc_info=log.isEnabledFor(logging.DEBUG),
            )
            return TableState.DAMAGED
        return TableState.OK

    def _read(self, manifest: dict) -> DataFrame:
        missing_bytes = manifest["n_bytes"] - self._bytes_in(manifest["folders"])
        if missing_bytes > 0:
            raise OSError(
                f"The table at {self.path} has lost {missing_bytes} bytes since it was written."
            )
        if missing_bytes < 0:
            return self._scan(
                self.spark.read.option("mergeSchema", True), manifest["folders"]
            )
        return self._scan(
            self.spark.read.schema(StructType.fromJson(manifest["schema"])),
            manifest["folders"],
        )

    def _scan(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _bytes_in(self, folders: list[str]) -> int:
        data_folders = (
            Folder(self.spark, f"{self.path}/{folder}") for folder in folders
        )
        return sum(
            folder.n_bytes() - (folder.file_size(COMMIT_MANIFEST) or 0)
            for folder in data_folders
        )

    def _new_receipt(
        self, schema: StructType, notes: dict | None, folders: list[str]
    ) -> dict:
        """Build a commit manifest. ``folders`` lists the data folders, relative to the table path."""
        data_summary = {
            "folders": folders,
            "n_bytes": self._bytes_in(folders),
            "schema": schema.jsonValue(),
        }
        return {"edition": self.edition, "notes": notes} | data_summary

    def _last_receipt(self) -> dict | None:
        return self._folder.read_json(COMMIT_MANIFEST)

    def _receipt(self) -> dict | None:
        manifest = self._last_receipt()
        return (
            {"folders": [""]} | manifest
            if manifest and self.edition in (None, manifest["edition"])
            else None
        )

    def _finished_receipt(self) -> dict:
        manifest = self._receipt()
        if manifest is None:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        return manifest


def store(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` and read it back."""
    table = Table(df.sparkSession, path)
    table.write(df)
    return table.read()
