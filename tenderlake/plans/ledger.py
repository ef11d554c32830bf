"""Incremental, numbered loads into the staging layer, tracked by a ledger of raw files.

A load stages new or modified files, and removes the rows of files that were modified, deleted or superseded by
an extracted copy. Its file list is persisted first, so an interrupted load resumes with the same plan and keeps
the part files already written. Files that arrive later are then processed in a separate load.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, size
from pyspark.sql.types import StructType

from tenderlake.functions.paths import source_key
from tenderlake.operators.frames import create_literal_df, union_all
from tenderlake.plans.staging import (
    DROPS_FOLDER,
    REGISTRY_DATASET,
    REGISTRY_FOLDER,
    is_registry_file,
    stage_registry,
)
from tenderlake.plans.staging_area import SOURCE_FILE, Staging, withdraw_parts
from tenderlake.session import run_concurrently
from tenderlake.sources.inspection import (
    READABLE,
    UNREADABLE,
    is_drop,
    mark_staged,
    plan_file_splits,
)
from tenderlake.storage.folders import Folder
from tenderlake.storage.scratch import materialize, scratch_scope
from tenderlake.storage.table import Table
from tenderlake.storage.versions import VersionedTable

_ENTRY_SCHEMA = (
    "path string, n_bytes bigint, modified timestamp_ntz, load int, dataset string, status string, error string, "
    "is_staged boolean, n_columns int, n_rows bigint, staged_bytes bigint"
)
_FILE_VERSION_KEY = ["path", "n_bytes", "modified"]


class IngestionLedger:
    """Stages raw files and tracks their ingestion state for the lake at ``lake_path``."""

    def __init__(self, spark: SparkSession, lake_path: str) -> None:
        self.spark = spark
        self.lake = lake_path
        self._entries = VersionedTable(spark, f"{lake_path}/staging/ledger")

    def last_load(self) -> int:
        """Return the ID of the last completed load, or 0 if there is none."""
        return self._entries.notes()["load"] if self._entries.is_sealed() else 0

    def files(self) -> DataFrame:
        """Return one row per file drop or registry file in the raw folder, as of the last load."""
        return (
            self._entries.read()
            if self._entries.is_sealed()
            else create_literal_df(self.spark, [], _ENTRY_SCHEMA)
        )

    def staged_files(self, dataset: str) -> DataFrame:
        """Return the ledger entries of the files currently staged for a dataset."""
        matches_file_type = (
            is_registry_file() if dataset == REGISTRY_DATASET else is_drop()
        )
        return self.files().filter(
            col("is_staged") & (col("dataset") == dataset) & matches_file_type
        )

    def staging(self, dataset: str | None, load_id: int) -> Staging:
        folder = REGISTRY_FOLDER if dataset == REGISTRY_DATASET else DROPS_FOLDER
        return Staging(self.spark, f"{self.lake}/{folder}/load={load_id}")

    def withdrawn_since(self, since_load_id: int) -> DataFrame:
        """Return the previous ledger entries of files whose rows were removed after ``since_load_id``."""
        removed_dfs = (
            self._record(load_id, "withdrawn").read()
            for load_id in range(since_load_id + 1, self.last_load() + 1)
        )
        return union_all(
            [create_literal_df(self.spark, [], _ENTRY_SCHEMA), *removed_dfs]
        )

    def catch_up(self, listing_df: DataFrame) -> None:
        """Sync staging with a listing of the raw folder. If nothing relevant changed, nothing is written."""
        if self._record(self.last_load() + 1, "plan").is_sealed():
            self._finish_load()
        with scratch_scope():
            plan_df = materialize(
                self._plan(
                    materialize(listing_df.filter(is_drop() | is_registry_file()))
                )
            )
            if plan_df.isEmpty():
                return
            self._record(self.last_load() + 1, "plan").write(plan_df)
        self._finish_load()

    def _record(self, load_id: int, name: str) -> Table:
        return Table(self.spark, f"{self.lake}/staging/loads/load={load_id}/{name}")

    def _all_parts(self) -> DataFrame:
        return union_all(
            Staging(self.spark, f"{self.lake}/{name}").parts()
            for name in (DROPS_FOLDER, REGISTRY_FOLDER)
        )

    def _plan(self, listing_df: DataFrame) -> DataFrame:
        """Return the files to process or reprocess, plus deleted files, which have a null ``location``."""
        if not self.last_load():
            return listing_df
        for name in (DROPS_FOLDER, REGISTRY_FOLDER):
            Folder(self.spark, f"{self.lake}/{name}").create()
        ledger_df = self.files()
        stored_sizes_df = (
            self._all_parts()
            .groupBy(SOURCE_FILE, _extract_load_id())
            .agg(F.sum("n_bytes").alias("stored_bytes"))
        )
        with_sizes_df = ledger_df.withColumn(SOURCE_FILE, source_key("path")).join(
            stored_sizes_df, [SOURCE_FILE, "load"], "left"
        )
        intact_df = with_sizes_df.filter(
            ~col("is_staged") | (col("stored_bytes") == col("staged_bytes"))
        )
        deleted_df = ledger_df.select("path").join(listing_df, "path", "anti")
        changed_df = materialize(
            union_all(
                [listing_df.join(intact_df, _FILE_VERSION_KEY, "anti"), deleted_df]
            )
        )

        # Reprocess an archive superseded by its extracted copy when that copy is modified or deleted.
        archive_paths_df = changed_df.select(
            regexp_replace("path", r"\.csv\z", ".zip").alias("path")
        )
        superseded_df = ledger_df.filter(
            (col("status") == READABLE) & ~col("is_staged")
        ).join(archive_paths_df, "path", "semi")
        return changed_df.unionByName(
            listing_df.join(superseded_df, "path", "semi")
        ).distinct()

    def _finish_load(self) -> None:
        load_id = self.last_load() + 1
        ledger_df = self.files()
        plan_df = self._record(load_id, "plan").read()
        incoming_df = plan_df.dropna(subset="location")
        unchanged_df = ledger_df.join(plan_df, "path", "anti")
        drops_staging = self.staging(None, load_id)
        registry_staging = self.staging(REGISTRY_DATASET, load_id)

        @scratch_scope()
        def stage_drops() -> None:
            # Include files from earlier loads so an archive is skipped if its extracted copy is already staged.
            all_files_df = union_all(
                [
                    plan_file_splits(incoming_df.filter(is_drop())),
                    unchanged_df.select("path", "status"),
                ]
            )
            drops_staging.write(
                mark_staged(all_files_df).dropna(subset="location"), keep_finished=True
            )

        steps = {
            drops_staging: stage_drops,
            registry_staging: partial(
                stage_registry, incoming_df, registry_staging, keep_finished=True
            ),
        }
        run_concurrently(
            self.spark, lambda staging: staging.is_complete() or steps[staging](), steps
        )
        metadata_columns = {"load": lit(load_id), "n_columns": size("header")}
        manifest_dfs = (
            staging.files().withColumns(metadata_columns) for staging in steps
        )
        updated_ledger_df = mark_staged(
            union_all([unchanged_df, *manifest_dfs])
        ).select(StructType.fromDDL(_ENTRY_SCHEMA).names)
        removed_files_table = self._record(load_id, "withdrawn")
        removed_files_table.write(
            ledger_df.filter("is_staged").join(
                updated_ledger_df.filter("is_staged"), ["path", "load"], "anti"
            )
        )
        if not removed_files_table.read().isEmpty():
            removed_keys_df = removed_files_table.read().select(
                source_key("path").alias(SOURCE_FILE), "load"
            )
            withdraw_parts(
                self._all_parts()
                .select("*", _extract_load_id())
                .join(removed_keys_df, removed_keys_df.columns, "semi")
            )
        rejects_df = updated_ledger_df.filter(col("status") == UNREADABLE).select(
            "path", "dataset", "error"
        )
        Table(self.spark, f"{self.lake}/staging/rejects").write(rejects_df)
        self._entries.write(updated_ledger_df, notes={"load": load_id})


def _extract_load_id() -> Column:
    return regexp_extract("path", r"^load=(\d+)/", 1).try_cast("int").alias("load")
