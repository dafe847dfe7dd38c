"""Track which drop files are fully processed, so that the cost of an intake scales with its new files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import fetch_payloads, semi_join_keys, semi_join_recent
from tallydock.runtime.scratch import materialize
from tallydock.sinks.keyed_log import KeyedLog
from tallydock.sinks.store import Commit, TableStore

CHECKSUMS_LOG = KeyedLog("file_checksums", "file_id bigint, sha256 string", ["file_id"])

_FOLDERS = "settled_folders"
_OPEN_FILES = "open_files"
_FOLDERS_SCHEMA = "folder string, file_count bigint, last_file_id bigint, basis bigint"


class IntakeProgress:
    """Selects the files that a run must process from a table that also holds the files of earlier runs.

    These are the files above the last run's high-water mark, plus those it left pending: selected for ingestion, but
    not added to the ledger. A folder is reprocessed if its ``watched_folders`` rows have changed, or if it has gained
    a file below the high-water mark. Detecting this scans the old files' ids and folders, and shuffles a row per folder.
    """

    def __init__(self, store: TableStore, files: DataFrame, watched_folders: DataFrame):
        checkpoint = store.read(_FOLDERS, _FOLDERS_SCHEMA)
        high_water_mark = (
            checkpoint.agg(F.max("last_file_id")).first()[0]
            if store.has(_FOLDERS)
            else None
        )
        is_old = (
            F.lit(False)
            if high_water_mark is None
            else F.col("file_id") <= high_water_mark
        )
        config_hashes = watched_folders.groupBy("folder").agg(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))).alias("basis")
        )
        counts = (
            F.count("*").alias("file_count"),
            F.count_if(is_old).alias("old_files"),
        )
        folder_stats = files.groupBy("folder").agg(
            *counts, F.max("file_id").alias("last_file_id")
        )
        self._folders = folder_stats.join(config_hashes, "folder")
        self.due = files
        if high_water_mark is not None:
            self._folders = materialize(self._folders, "folders")
            previous_state = checkpoint.select(
                "folder", "basis", F.col("file_count").alias("old_files")
            )
            changed_folders = self._folders.where(F.col("old_files") > 0).join(
                previous_state, previous_state.columns, "anti"
            )
            old_files = files.where(is_old)
            pending_files = store.read(_OPEN_FILES, "file_id bigint")
            to_reprocess = semi_join_keys(old_files, changed_folders, ["folder"]).union(
                semi_join_recent(old_files, pending_files, "file_id")
            )
            self.due = materialize(
                files.where(~is_old).union(to_reprocess.distinct()), "due-files"
            )

    def record(self, out: Commit, pending_files: DataFrame) -> None:
        """Record all files except ``pending_files`` as fully processed."""
        out.replace(_FOLDERS, self._folders.drop("old_files"))
        out.replace(_OPEN_FILES, pending_files.select("file_id"))


class ChecksumCache:
    """Caches the SHA-256 of the requested files. A file's payload is read only by the first run that requests it."""

    def __init__(self, store: TableStore, files: DataFrame, requested_files: DataFrame):
        cached = materialize(
            CHECKSUMS_LOG.lookup(store, requested_files), "known-checksums"
        )
        uncached_ids = materialize(
            requested_files.select("file_id")
            .distinct()
            .join(cached, "file_id", "anti"),
            "unhashed",
        )
        computed = fetch_payloads(files, uncached_ids, ["file_id"]).select(
            "file_id", F.sha2("payload", 256).alias("sha256")
        )
        self._new = (
            cached.limit(0)
            if uncached_ids.isEmpty()
            else materialize(computed, "checksums")
        )
        self.rows = cached.union(self._new)

    def record(self, out: Commit) -> None:
        """Persist the checksums computed in this run."""
        CHECKSUMS_LOG.add(out, self._new)
