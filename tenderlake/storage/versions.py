"""Versioned tables that stay readable during full and partition-level overwrites.

    fact_ordenes_compra/table_version=000002/year=2024/month=06/

Each write goes to a new version folder next to the existing ones and is committed by its manifest, which lists
the folders that now make up the table. Readers see the last committed version until then, running queries
keep their files, and output from a failed write is never read.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, concat, lit, when

from tenderlake.storage.folders import Folder
from tenderlake.storage.table import COMMIT_MANIFEST, Table

VERSION_COLUMN = "table_version"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Enough for categorical columns. Dictionaries of keys, names and amounts exceed the CPU cache and slow every write.
_DICTIONARY_BYTES = 32 << 10

type Partition = tuple[int | None, ...]


class VersionLayout(NamedTuple):
    """A table's storage layout: the latest version's ``folder`` and the partitions ``inherited`` from older ones."""

    folder: str
    partition_by: list[str]
    inherited: dict[Partition, str]


class VersionedTable(Table):
    """A ``Table`` that creates a new version on every write. Partition columns, if any, must be integers."""

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
        dictionaries: bool = True,
        notes: dict | None = None,
    ) -> None:
        """Create or replace the whole table. Disabling dictionary encoding gives faster writes but larger files."""
        options = {
            "partition_by": list(partition_by),
            "compression": compression,
            "dictionaries": dictionaries,
        }
        self._add_version(df, [], options | {"notes": notes})

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        notes: dict | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may also add new ones. No other file is read or written."""
        manifest = self._finished_receipt()
        retained_folders = [
            folder
            for partition, folder in self._partitions(manifest).items()
            if partition not in partitions
        ]
        self._add_version(df, retained_folders, manifest | {"notes": notes})

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        manifest = self._finished_receipt()
        selected_folders = [
            folder
            for partition, folder in self._partitions(manifest).items()
            if partition in partitions
        ]
        return self._read(
            manifest
            | {"folders": selected_folders, "n_bytes": self._bytes_in(selected_folders)}
        )

    def layout(self) -> VersionLayout:
        manifest = self._finished_receipt()
        *older_folders, latest_folder = manifest["folders"]
        inherited = self._partitions(manifest | {"folders": older_folders})
        locations = {
            partition: f"{self.path}/{folder}"
            for partition, folder in inherited.items()
        }
        return VersionLayout(
            f"{self.path}/{latest_folder}", manifest["partition_by"], locations
        )

    def expired_folders(self) -> list[str]:
        """Return the folders that the table no longer references, for the owner's retention policy to delete."""
        manifest = self._finished_receipt()
        active_versions = {folder.partition("/")[0] for folder in manifest["folders"]}
        older_versions = [
            version for version in self._versions() if version < manifest["folders"][-1]
        ]
        older_partitions = self._partition_folders(
            [name for name in older_versions if name in active_versions],
            manifest["partition_by"],
        )
        expired = (
            {*older_versions, *older_partitions}
            - active_versions
            - {*manifest["folders"]}
        )
        return [f"{self.path}/{folder}" for folder in sorted(expired)]

    def _add_version(
        self, df: DataFrame, retained_folders: list[str], options: dict
    ) -> None:
        version = f"{VERSION_COLUMN}={max(map(_parse_partition_value, self._versions()), default=0) + 1:06d}"
        partition_by = options["partition_by"]
        writer = df.withColumns(
            {name: _zero_pad(name) for name in partition_by}
        ).write.partitionBy(partition_by)
        writer = writer.option(
            "parquet.enable.dictionary", options.get("dictionaries", True)
        )
        writer = writer.option("parquet.dictionary.page.size", _DICTIONARY_BYTES)
        writer.parquet(f"{self.path}/{version}", compression=options["compression"])
        folders = [*retained_folders, version]
        manifest = options | self._new_receipt(df.schema, options["notes"], folders)
        Folder(self.spark, f"{self.path}/{version}").write_json(
            COMMIT_MANIFEST, manifest
        )

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._folder.subfolders()
            if name.startswith(f"{VERSION_COLUMN}=")
        ]

    def _last_receipt(self) -> dict | None:
        manifests = (
            Folder(self.spark, f"{self.path}/{name}").read_json(COMMIT_MANIFEST)
            for name in self._versions()[::-1]
        )
        return next(filter(None, manifests), None)

    def _scan(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return (
            super()
            ._scan(reader.option("basePath", self.path), folders)
            .drop(VERSION_COLUMN)
        )

    def _partitions(self, manifest: dict) -> dict[Partition, str]:
        folders = self._partition_folders(manifest["folders"], manifest["partition_by"])
        return {
            tuple(map(_parse_partition_value, folder.split("/")[1:])): folder
            for folder in folders
        }

    def _partition_folders(
        self, folders: list[str], partition_by: list[str]
    ) -> list[str]:
        def list_leaf_folders(folder: str) -> list[str]:
            if folder.count("/") == len(partition_by):
                return [folder]
            subfolders = Folder(self.spark, f"{self.path}/{folder}").subfolders()
            return [
                leaf
                for name in subfolders
                if "=" in name
                for leaf in list_leaf_folders(f"{folder}/{name}")
            ]

        return [leaf for folder in folders for leaf in list_leaf_folders(folder)]


def _zero_pad(column_name: str) -> Column:
    digits = col(column_name).cast("string")
    return when(col(column_name).between(0, 9), concat(lit("0"), digits)).otherwise(
        digits
    )


def _parse_partition_value(folder_name: str) -> int | None:
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
