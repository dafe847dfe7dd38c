"""Folder intake: ingest new files from providers' drop folders and deliver them by reporting week.

A run writes to ``<output_root>/files/<destination>/<target_name>`` before it publishes its tables.
If it fails in between, the next run detects the same files as new and writes the same copies.
A name is added to the ledger once all its copies succeed; until then, each run retries only the missing ones.

Runs are incremental: each classifies only files not yet fully processed, and looks up only their names and targets.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import WeekParser, basic_folder_week, folder_week
from tallydock.operators import delivery, folder_intake, tracker
from tallydock.operators.joins import semi_join_recent
from tallydock.plans.intake import ledgers
from tallydock.plans.intake.checklist import DeliveryTracker, RowFinder
from tallydock.plans.intake.deliveries import DeliveryLog, Manifest
from tallydock.plans.intake.drive import ScannedDrive
from tallydock.plans.intake.progress import ChecksumCache, IntakeProgress
from tallydock.runtime.scratch import materialize, materialize_all, releasing_scratch
from tallydock.settings import RUN_DATE
from tallydock.sinks.keyed_log import KeyedLog
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.ledger import ENTRY_KEY
from tallydock.sources.rules import get_provider_rules
from tallydock.sources.tables import InputTables

DELIVERED_FILES_LOG = KeyedLog(
    "delivered_files",
    """destination string, target_name string, provider string, file_id bigint, clean_name string,
    checksum_activated boolean, size_bytes bigint, sha256 string""",
    delivery.TARGET_KEY,
)
_COPY_KEY = ["provider", "file_id", "destination"]


@releasing_scratch
def ingest_folders_full(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
    retake_changed: bool = False,
) -> DataFrame:
    """Deliver new files, parsing all supported week formats, and mark tracker rows by exact label match.

    Writes ``manifest``, ``delivered_files``, ``ledger``, ``tracker_ticks``, ``missing_tabs``, ``problems`` and
    ``run_summary``, and returns this run's copies. For ``retake_changed``, see `ingest_changed_files`.
    """
    run = FolderIntakeRun(
        InputTables(spark, tables_dir),
        TableStore(spark, output_root),
        run_date,
        folder_week,
        retake_changed,
    )
    return _ingest(run, tracker.rows_with_label).select(
        *_COPY_KEY, "clean_name", "target_name", "sha256", "kept"
    )


@releasing_scratch
def ingest_folders_basic(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
    retake_changed: bool = False,
) -> DataFrame:
    """Deliver new files using the basic week parser, and mark tracker rows whose label contains the provider.

    The basic parser supports fewer formats, but accepts ``Sales 12``. Otherwise behaves like `ingest_folders_full`.
    """
    run = FolderIntakeRun(
        InputTables(spark, tables_dir),
        TableStore(spark, output_root),
        run_date,
        basic_folder_week,
        retake_changed,
    )
    copies = _ingest(run, tracker.rows_containing_label)
    return copies.select(
        *_COPY_KEY, "clean_name", "week_rule", "target_name", "sha256", "kept"
    )


@releasing_scratch
def ingest_changed_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver new files and corrections: known names whose ledger checksum is different or missing.

    Corrections apply only to providers with checksums enabled. Each file is compared only once, against the
    ledger as of the start of the run. Otherwise behaves like `ingest_folders_full`. Returns this run's copies,
    with the ``reason`` for each: new or changed.
    """
    run = FolderIntakeRun(
        InputTables(spark, tables_dir),
        TableStore(spark, output_root),
        run_date,
        retake_changed=True,
    )
    copies = _ingest(run, tracker.rows_with_label)
    return copies.select(
        *_COPY_KEY,
        "clean_name",
        "reason",
        "ledger_checksum",
        "target_name",
        "sha256",
        "kept",
    )


@releasing_scratch
def ingest_provider_folders(
    spark: SparkSession,
    tables_dir: str,
    *,
    drive_root: str,
    ledger_root: str | None = None,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
    retake_changed: bool = False,
) -> DataFrame:
    """Scan the providers' folders under ``drive_root`` and deliver the new files.

    Files are first loaded into ``drop_files``; any that disappeared or could not be read are listed in
    ``problems``. If ``ledger_root`` is set, ledger files are read from ``<ledger_root>/<provider>/`` and may
    grow between runs. Otherwise behaves like `ingest_folders_full`. Returns this run's copies with their source.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    drive = ScannedDrive(store)
    drive.scan(tables, drive_root)
    run = FolderIntakeRun(
        tables,
        store,
        run_date,
        retake_changed=retake_changed,
        drive=drive,
        ledger_root=ledger_root,
    )
    return _ingest(run, tracker.rows_with_label).select(
        "provider",
        "folder",
        "file_name",
        "destination",
        "file_id",
        "clean_name",
        "target_name",
        "size_bytes",
        "sha256",
        "kept",
    )


def append_intake_ledger(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver and record new files, then return the full ledger; ``added`` flags this run's entries."""
    run = FolderIntakeRun(
        InputTables(spark, tables_dir), TableStore(spark, output_root), run_date
    )
    with run.store.commit() as out:
        run.deliver(out)
    added_keys = run.ledger_additions.select(*ENTRY_KEY, F.lit(True).alias("added"))
    return (
        ledgers.LEDGER_LOG.current(run.store)
        .drop("file_id")
        .join(added_keys, ENTRY_KEY, "left")
        .fillna(False, "added")
    )


def get_active_providers(tables: InputTables) -> DataFrame:
    """Return each provider's rules, with a flag for whether it has a ledger."""
    return folder_intake.with_ledger_flag(
        get_provider_rules(tables["intake_rules"]), tables.files("ledger")
    )


class FolderIntakeRun:
    """State of one folder intake run: the providers, the ledger and the files selected for ingestion."""

    def __init__(
        self,
        tables: InputTables,
        store: TableStore,
        run_date: date,
        week_parser: WeekParser = folder_week,
        retake_changed: bool = False,
        drive: ScannedDrive | None = None,
        ledger_root: str | None = None,
    ):
        self.tables = tables
        self.store = store
        self.run_date = run_date
        self._retake_changed = retake_changed
        self.files = drive.files() if drive else tables.files("drop")
        rules = get_provider_rules(tables["intake_rules"])
        if ledger_root:
            self._news = ledgers.read_updates_from_folders(store, rules, ledger_root)
        else:
            self._news = ledgers.read_updates_from_table(store, tables.files("ledger"))
        self.providers, self._new_entries = materialize_all(
            providers=folder_intake.with_ledger_flag(rules, self._news.files),
            ledger=self._news.entries,
        )
        self._drive = drive

        self._progress = IntakeProgress(
            store, self.files.select("file_id", "folder", "file_name"), self._watchers()
        )
        provider_files = folder_intake.with_watching_providers(
            self._progress.due, self.providers
        )
        entry_keys = provider_files.withColumnRenamed("clean_name", "entry_name")
        self._ledger = ledgers.lookup_entries(store, entry_keys, self._new_entries)
        self._classified = folder_intake.with_verdict(provider_files, self._ledger)
        self._checksums: ChecksumCache | None = None
        self.taken = materialize(
            folder_intake.with_target_name(self._due(), week_parser, run_date),
            "new-files",
        )
        self.ledger_additions = self._new_entries.limit(0)

    def problems(self) -> DataFrame:
        """Return the problems that need manual review; see `folder_intake.problems`."""
        scan_problems = (
            self._drive.problems()
            if self._drive
            else folder_intake.find_empty_folders(self.providers, self.files)
        )
        return folder_intake.problems(self.providers, scan_problems, self.taken)

    def deliver(self, out: Commit) -> Manifest:
        """Write the missing copies, add them to ``manifest`` and their names to ``ledger``, and return them."""
        out.meanwhile(partial(self._record_reading, out))
        delivery_log = DeliveryLog(
            self.store, "manifest", DELIVERED_FILES_LOG, self.taken, ["file_id"]
        )
        extra_columns = (
            "folder",
            "file_name",
            "reason",
            "checksum_activated",
            "ledger_checksum",
        )
        manifest = delivery_log.deliver(
            out,
            folder_intake.plan_copies(self.taken, *extra_columns),
            self.files,
            _COPY_KEY,
        )
        out.meanwhile(
            partial(self._record_names, out, delivery_log.settled, manifest.rows)
        )
        return manifest

    def _record_reading(self, out: Commit) -> None:
        self._news.progress_log.add(out, self._news.progress, self._new_entries)
        if self._checksums:
            self._checksums.record(out)

    def _record_names(
        self, out: Commit, previous_copies: DataFrame, copies: DataFrame
    ) -> None:
        """Add names to the ledger once all their copies have succeeded, in any run; leave the rest pending."""
        previous_copies = previous_copies.join(
            self.taken, ["provider", "file_id"], "semi"
        )
        all_copies = previous_copies.unionByName(copies.select(previous_copies.columns))
        self.ledger_additions = self._judged_up_to(
            folder_intake.ledger_additions(all_copies)
        )
        ledgers.LEDGER_LOG.add(
            out,
            self.ledger_additions.unionByName(self._new_entries),
            self.taken,
            self._new_entries,
        )
        entry_keys = self.taken.withColumnRenamed("clean_name", "entry_name")
        self._progress.record(
            out, entry_keys.join(self.ledger_additions, ENTRY_KEY, "anti")
        )

    def _watchers(self) -> DataFrame:
        """Return all inputs that affect how a folder's files are classified, apart from names added to the ledger."""
        watched_folders = folder_intake.get_watched_folders(self.providers)
        ledger_files = self._news.files
        if not self._retake_changed:
            return watched_folders
        ledger_hashes = ledger_files.groupBy(F.col("folder").alias("provider")).agg(
            F.bit_xor(F.xxhash64(*ledger_files.columns))
        )
        return watched_folders.join(ledger_hashes, "provider", "left")

    def _due(self) -> DataFrame:
        new_files = self._classified.where(F.col("verdict") == "new").withColumn(
            "reason", F.lit("new")
        )
        if not self._retake_changed:
            return new_files
        unchecked_files = materialize(
            folder_intake.get_unchecked_known_files(self._classified, self._ledger),
            "known-files",
        )
        if "sha256" in self.files.columns:
            checksums = semi_join_recent(
                self.files.select("file_id", "sha256"), unchecked_files, "file_id"
            )
        else:
            self._checksums = ChecksumCache(self.store, self.files, unchecked_files)
            checksums = self._checksums.rows
        changed_files = (
            unchecked_files.join(checksums, "file_id")
            .where(folder_intake.is_changed())
            .drop("sha256")
        )
        return new_files.unionByName(
            changed_files.withColumn("reason", F.lit("changed"))
        )

    def _judged_up_to(self, additions: DataFrame) -> DataFrame:
        """With ``retake_changed``, set each entry's ``file_id`` to the highest seen for its name, delivered or not."""
        if not self._retake_changed:
            return additions
        files_by_name = self._classified.groupBy(
            "provider", F.col("clean_name").alias("entry_name")
        )
        return additions.drop("file_id").join(
            files_by_name.agg(F.max("file_id").alias("file_id")), ENTRY_KEY
        )


def _ingest(run: FolderIntakeRun, find_rows: RowFinder) -> DataFrame:
    with run.store.commit() as out:
        out.meanwhile(lambda: out.replace("problems", run.problems()))
        manifest = run.deliver(out)
        delivered = delivery.get_successful_copies(manifest.rows)
        out.meanwhile(
            lambda: out.replace(
                "run_summary",
                folder_intake.summarize(run.providers, run.taken, delivered),
            )
        )
        expected_rows = tracker.with_tracker_tab_and_label(
            delivered.select("provider", "file_id", *delivery.TARGET_KEY), run.run_date
        )
        DeliveryTracker(run.tables, run.store).tick(out, expected_rows, find_rows)
    return manifest.stored.result()
