"""The persisted ledger and its incremental load from the providers' ledger files. No line is parsed twice."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import anti_join_processed
from tallydock.runtime.scratch import materialize
from tallydock.sinks.keyed_log import KeyedLog
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import (
    MISSING_FOLDER,
    PATH_COLUMNS,
    has_no_problem,
    list_folders,
)
from tallydock.sources.growing_files import BOOKMARK_SCHEMA, read_appended_lines
from tallydock.sources.ledger import ENTRY_KEY, read_ledger_files

# ``file_id`` is the last processed file with that name. It is null for entries from a provider's ledger file,
# so those never overwrite an entry recorded by an intake run.
LEDGER_LOG = KeyedLog(
    "ledger",
    "provider string, entry_name string, checksum string, file_id bigint",
    ENTRY_KEY,
    ["file_id"],
)
BOOKMARKS_LOG = KeyedLog(
    "ledger_bookmarks",
    f"folder string, file_name string, {BOOKMARK_SCHEMA}",
    PATH_COLUMNS,
)
FILES_READ_LOG = KeyedLog(
    "ledger_files_read", "file_id bigint, folder string", ["file_id"]
)


class LedgerUpdates(NamedTuple):
    """The contents of the providers' ledger files that no earlier run has read."""

    # All ledger files, without payloads. The ``folder`` column holds the provider.
    files: DataFrame
    # The entries parsed from the unread lines, with the schema of `LEDGER_LOG`.
    entries: DataFrame
    # The rows to add to ``progress_log`` to mark those lines as read once the entries are stored.
    progress: DataFrame
    progress_log: KeyedLog


def read_updates_from_table(store: TableStore, files: DataFrame) -> LedgerUpdates:
    """Read the entries of new ledger files from a table in which each file is an immutable row."""
    unread_files = anti_join_processed(
        files, store.read(FILES_READ_LOG.name, FILES_READ_LOG.schema), "file_id"
    )
    return LedgerUpdates(
        files.drop("payload"),
        _parse_entries(unread_files),
        unread_files.drop("payload"),
        FILES_READ_LOG,
    )


def read_updates_from_folders(
    store: TableStore, providers: DataFrame, ledger_root: str
) -> LedgerUpdates:
    """Read the lines appended to each text file in ``<ledger_root>/<provider>/`` since its stored byte offset.

    A provider's files are applied in name order. If any of them cannot be read, the provider is treated as having
    no ledger in this run, because its known files would otherwise look new.
    """
    listing = materialize(
        list_folders(providers.select(F.col("provider").alias("folder")), ledger_root),
        "ledgers",
    )
    read_results = materialize(
        read_appended_lines(
            listing.where(has_no_problem()), BOOKMARKS_LOG.current(store), ledger_root
        ),
        "ledger-lines",
    )
    new_lines = read_results.dropna(subset="payload").withColumn(
        "file_id", F.struct("file_name", "bytes_read")
    )
    problems = listing.select("folder", "problem").union(
        read_results.select("folder", "problem")
    )
    readable_files = listing.where(has_no_problem()).join(
        problems.where(F.col("problem") != MISSING_FOLDER), "folder", "anti"
    )
    return LedgerUpdates(
        readable_files,
        _parse_entries(new_lines),
        read_results.dropna(subset="tail_sha256"),
        BOOKMARKS_LOG,
    )


def lookup_entries(
    store: TableStore, entry_keys: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return the stored ledger merged with ``new_entries``, covering at least ``entry_keys``."""
    if not store.has(LEDGER_LOG.name):
        return new_entries
    entries = LEDGER_LOG.lookup(store, entry_keys).withColumn("is_new", F.lit(False))
    entries = entries.union(new_entries.withColumn("is_new", F.lit(True)))
    latest = F.max(F.struct("file_id", "is_new", "checksum")).alias("latest")
    return materialize(
        entries.groupBy(ENTRY_KEY)
        .agg(latest)
        .select(*ENTRY_KEY, "latest.checksum", "latest.file_id"),
        "ledger",
    )


def _parse_entries(files: DataFrame) -> DataFrame:
    return read_ledger_files(files).select(
        *ENTRY_KEY, "checksum", F.lit(None).cast("bigint").alias("file_id")
    )
