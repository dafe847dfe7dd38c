"""Incrementally sync a file table with the providers' drop folders on the file system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators import folder_intake
from tallydock.operators.keys import with_surrogate_ids
from tallydock.runtime.scratch import materialize
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import (
    MISSING_FOLDER,
    PATH_COLUMNS,
    SCAN_PROBLEMS,
    find_changed_files,
    has_no_problem,
    get_latest_versions,
    list_folders,
    select_scan_problems,
    read_listed_files,
)
from tallydock.sources.rules import get_provider_rules
from tallydock.sources.tables import SCHEMAS, InputTables

_FILES_SCHEMA = f"{SCHEMAS['share_files']}, payload_file string, size_bytes bigint, sha256 string, problem string"


class ScannedDrive:
    """Manages the ``drop_files`` table: one row per scanned file version, with the columns of ``share_files``.

    Each version is read once and has a stable ``file_id``. Each later scan adds one batch with higher ids.
    """

    def __init__(self, store: TableStore):
        self._store = store

    def scan(self, tables: InputTables, drive_root: str) -> None:
        """Append new file versions from the watched folders; also writes ``drop_listing`` and ``missing_folders``."""
        watched_folders = folder_intake.get_watched_folders(
            get_provider_rules(tables["intake_rules"])
        )
        existing_files = self._store.read("drop_files", _FILES_SCHEMA)
        with self._store.commit("scan") as out:
            listing = out.replace(
                "drop_listing", list_folders(watched_folders, drive_root)
            ).result()
            out.replace(
                "missing_folders",
                listing.where(F.col("problem") == MISSING_FOLDER).select("folder"),
            )
            changed_files = find_changed_files(listing, self.files())
            batch_id = existing_files.agg(
                F.coalesce(F.max("batch_id") + 1, F.lit(1))
            ).scalar()
            batch = with_surrogate_ids(
                changed_files, "file_id", PATH_COLUMNS, above=[existing_files]
            )
            batch = materialize(
                batch.withColumns({"batch_id": batch_id, "area": F.lit("drop")}),
                "unread",
            )
            loaded_files = out.append(
                "drop_files", read_listed_files(batch, drive_root, self._store.root)
            ).result()
            out.replace(SCAN_PROBLEMS, select_scan_problems(listing, loaded_files))

    def files(self) -> DataFrame:
        """Return all successfully read file versions with size and checksum. Large files have a ``payload_file``."""
        return (
            self._store.read("drop_files", _FILES_SCHEMA)
            .where(has_no_problem())
            .drop("problem")
        )

    def present(self) -> DataFrame:
        """Return the latest version of each file found by the last scan, without its payload."""
        return get_latest_versions(
            self.files(), self._store.read("drop_listing"), "size_bytes", "sha256"
        )

    def problems(self) -> DataFrame:
        """Return ``(folder, file_name, problem)`` for each path that the last scan could not list or read."""
        return self._store.read(SCAN_PROBLEMS)
