"""Incremental file ingestion from source folders, with archiving so that no file is processed twice.

Source folders are never modified. Processed files are tracked in the ``archived_files`` table, which is committed
together with the load. If a run is interrupted, all of its files are reprocessed by the next run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.file_names import build_timestamped_original_name
from tallydock.operators.batches import (
    FILE_COLUMNS,
    with_archive_paths,
    get_quarantined_files,
)
from tallydock.operators.joins import fetch_payloads, semi_join_keys, skew_join
from tallydock.operators.keys import with_sequential_ids
from tallydock.runtime.scratch import materialize, new_scratch_folder
from tallydock.sinks.files import safe_file_path, write_files
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.folders import (
    find_changed_files,
    has_no_problem,
    list_folders,
    select_scan_problems,
    read_listed_files,
)

_ARCHIVED_FILES_TABLE = "archived_files"
_ARCHIVED_FILES_SCHEMA = """
    file_id bigint, batch_id bigint, folder string, owner string, file_name string, size_bytes bigint,
    modified_at timestamp, sha256 string, fault string, status string, archive_folder string, archive_name string,
    stored_path string"""


def read_archived_files(store: TableStore) -> DataFrame:
    """Return each processed file version with its validation result and its ``stored_path`` under ``archive/``."""
    return store.read(_ARCHIVED_FILES_TABLE, _ARCHIVED_FILES_SCHEMA)


class FilePickup:
    """Collects files that match a name pattern and are new or modified since they were last processed.

    ``folders`` has one row per ``folder`` with its ``owner`` and the ``order`` columns. Each folder's files form
    one batch. File IDs are assigned by ``order`` and then by name, and are higher than those of earlier runs.
    """

    def __init__(
        self,
        store: TableStore,
        drive_root: str,
        folders: DataFrame,
        name_pattern: str,
        order: Sequence[str],
    ):
        self._store = store
        listing = materialize(list_folders(folders, drive_root), "listing")
        changed_files = find_changed_files(
            listing.where(F.col("file_name").rlike(name_pattern)),
            read_archived_files(store),
        )
        changed_files = materialize(
            skew_join(changed_files, folders, "folder"), "arrivals"
        )
        files_with_ids = with_sequential_ids(
            changed_files,
            "file_id",
            [*order, "file_name"],
            above=[read_archived_files(store)],
        )
        batch_ids = files_with_ids.groupBy("folder").agg(
            F.min("file_id").alias("batch_id")
        )
        pending_files = materialize(
            skew_join(files_with_ids, batch_ids, "folder"), "due-files"
        )
        read_results = materialize(
            read_listed_files(
                pending_files,
                drive_root,
                new_scratch_folder(store.spark, "large-files"),
            ),
            "picked-up",
        )
        self._read = read_results.where(has_no_problem())
        self.problems = select_scan_problems(listing, read_results)
        # The files in the loaders' input schema, where ``folder`` holds the owner.
        self.files = _to_loader_input(self._read)

    def is_idle(self) -> bool:
        """Return whether there are no files to process."""
        return self._read.isEmpty()

    def described(self) -> DataFrame:
        """Return file metadata and folder columns, without payloads."""
        return self._read.drop("payload", "payload_file", "problem")

    def archive(
        self,
        out: Commit,
        validation_results: DataFrame,
        loaded_folder: str,
        loaded_name: Column,
        run_time: datetime,
    ) -> DataFrame:
        """Copy every file unchanged to ``archive/``, record it in ``archived_files``, and quarantine invalid files.

        Fully valid batches go to ``<folder>/<loaded_folder>``. Other batches go to ``<folder>/error``, with each
        file name prefixed by its status. Returns the rows appended to ``archived_files``.
        """
        archive_root = f"{self._store.root}/archive"
        columns = read_archived_files(self._store).columns
        files_with_status = self.described().join(
            validation_results.select("file_id", "fault", "status", "stop_file_id"),
            "file_id",
        )
        targets = with_archive_paths(
            files_with_status,
            loaded_folder,
            loaded_name,
            build_timestamped_original_name(F.col("file_name"), run_time),
        )
        targets = materialize(self._with_free_paths(targets), "places")
        contents = fetch_payloads(
            self._read.select("file_id", "payload", "payload_file"),
            targets.select(columns),
            ["file_id"],
        )
        write_results = materialize(write_files(contents, archive_root), "archived")
        if failure := write_results.dropna(subset="error").first():
            raise OSError(
                f"{failure.folder}/{failure.file_name} could not be archived: {failure.error}"
            )
        archived_payload_path = F.when(
            F.isnotnull("payload_file"),
            F.concat(F.lit(f"{archive_root}/"), "stored_path"),
        )
        out.append(
            "quarantine",
            get_quarantined_files(
                validation_results,
                _to_loader_input(
                    contents.withColumn("payload_file", archived_payload_path)
                ),
            ),
        )
        return out.append(_ARCHIVED_FILES_TABLE, write_results.select(columns)).result()

    def _with_free_paths(self, targets: DataFrame) -> DataFrame:
        """Add a unique ``stored_path``, using the file ID as a subfolder on collision or as the name if invalid."""
        file_id = F.col("file_id")
        folder = F.col("archive_folder")
        name = F.col("archive_name")
        candidate_paths = materialize(
            targets.withColumn("stored_path", safe_file_path(folder, name)),
            "archive-names",
        )
        existing_paths = semi_join_keys(
            read_archived_files(self._store).select("stored_path", "file_id"),
            candidate_paths,
            ["stored_path"],
        )
        first_id_per_path = (
            existing_paths.union(candidate_paths.select(existing_paths.columns))
            .groupBy("stored_path")
            .agg(F.min(file_id).alias("first"))
        )
        unique_path = F.coalesce(
            F.when(file_id == F.col("first"), F.col("stored_path")),
            safe_file_path(F.concat_ws("/", folder, file_id), name),
            F.format_string("%d.file", file_id),
        )
        return (
            skew_join(candidate_paths, first_id_per_path, "stored_path", "left")
            .withColumn("stored_path", unique_path)
            .drop("first")
        )


def _to_loader_input(files: DataFrame) -> DataFrame:
    return files.withColumn("folder", F.col("owner")).select(
        *FILE_COLUMNS, "payload", "payload_file"
    )
