"""Streaming ingestion of files and mail. No watermark is used, so late-arriving files are still processed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import mail_week
from tallydock.operators import folder_intake, mail_intake
from tallydock.operators.delivery import TARGET_KEY
from tallydock.operators.joins import anti_join_history
from tallydock.operators.keys import with_surrogate_ids
from tallydock.plans.intake.folders import get_active_providers
from tallydock.plans.intake.mail import HANDLED_MESSAGES_TABLE, handled_messages
from tallydock.runtime.scratch import materialize, materialize_all, releasing_scratch
from tallydock.runtime.sizing import with_join_hint
from tallydock.settings import RUN_DATE
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.folders import (
    PATH_COLUMNS,
    SCAN_PROBLEMS,
    has_no_problem,
    select_scan_problems,
    read_listed_files,
)
from tallydock.sources.ledger import read_ledger_files
from tallydock.sources.mail import ATTACHMENT_KEY, read_attachments
from tallydock.sources.mail_folder import read_new_messages
from tallydock.sources.rules import get_sender_rules
from tallydock.sources.tables import InputTables, filter_by_area
from tallydock.streaming.listings import read_listing_stream
from tallydock.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_listing_stream,
    run_stream,
)

_INGESTED_SCHEMA = "provider string, clean_name string, file_id bigint"
_COPY_SCHEMA = "message_id bigint, attachment_no int, destination string, sender string, target_name string, payload binary"
_PENDING_SCHEMA = f"{_COPY_SCHEMA}, week_year int, week_no int"
_DELIVERIES_SCHEMA = f"{_COPY_SCHEMA}, delivered_on date"


@releasing_scratch
def stream_new_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    drive_root: str | None = None,
    output_root: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append new files to ``taken_files`` exactly once per provider and file name.

    That table also serves as the deduplication state. Deduplication runs on metadata only, so it never
    shuffles payloads, however often a name is resent. Rules and ledger files are read once, at stream
    startup. Returns all files ingested so far.

    If ``drive_root`` is set, the provider folders under it are monitored instead of the file table. Hidden and empty
    files are included, and listing or read errors are recorded in ``scan_problems``. A file is ingested as soon as it
    is discovered, so set ``spark.tallydock.settleSeconds`` unless senders move completed files into place.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    dedup_keys = ["provider", "clean_name"]
    ledger_entries_df = read_ledger_files(tables.files("ledger"))
    providers_df, ledger_df = materialize_all(
        providers=get_active_providers(tables), ledger=ledger_entries_df
    )

    def filter_new_files(files_df: DataFrame) -> DataFrame:
        new_df = folder_intake.classify_files(
            files_df.drop("payload"), providers_df, ledger_df
        ).where(F.col("verdict") == "new")
        deduped_df = materialize(
            new_df.groupBy(dedup_keys).agg(F.min("file_id").alias("file_id")),
            "first-files",
        )
        if store.has("taken_files"):
            deduped_df = materialize(
                anti_join_history(
                    deduped_df, store.read("taken_files", _INGESTED_SCHEMA), dedup_keys
                ),
                "untaken",
            )
        return files_df.join(with_join_hint(deduped_df), "file_id")

    def ingest_batch(files_df: DataFrame, commit: Commit) -> None:
        commit.append("taken_files", filter_new_files(files_df))

    def ingest_listing(listing_df: DataFrame) -> None:
        ingested_df = store.read("taken_files", _INGESTED_SCHEMA)
        keyed_df = materialize(
            with_surrogate_ids(
                listing_df.where(has_no_problem()),
                "file_id",
                PATH_COLUMNS,
                above=[ingested_df],
            ),
            "numbered",
        )
        loaded_df = materialize(
            read_listed_files(filter_new_files(keyed_df), drive_root, store.root),
            "new-files",
        )
        if not loaded_df.where(has_no_problem()).isEmpty():
            with store.commit() as commit:
                commit.append(
                    "taken_files", loaded_df.where(has_no_problem()).drop("problem")
                )
        store.update(SCAN_PROBLEMS, select_scan_problems(listing_df, loaded_df))

    if drive_root:
        listings_df = read_listing_stream(
            spark, drive_root, folder_intake.get_watched_folders(providers_df)
        )
        run_listing_stream(listings_df, store, "drop_folders", ingest_listing, pace)
    else:
        run_stream(
            filter_by_area(tables.stream("share_files", pace.max_batch_bytes), "drop"),
            store,
            "drop_files",
            ingest_batch,
            pace,
        )
    return store.read("taken_files", _INGESTED_SCHEMA)


@releasing_scratch
def stream_new_messages(
    spark: SparkSession,
    tables_dir: str,
    *,
    mail_folder: str | None = None,
    output_root: str | None = None,
    run_dates: Sequence[date] = (RUN_DATE, RUN_DATE + timedelta(weeks=1)),
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest unseen mail, deferring attachments for future weeks until a run in which they are due.

    Calls `run_mail_stream` once per run date, by default for this week and the next. Returns all attachments
    routed so far with their delivery date, which is null while pending. If ``mail_folder`` is set, its
    ``.eml`` files are monitored instead of the message table.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    for run_date in run_dates:
        run_mail_stream(tables, store, run_date, pace, mail_folder)
    pending_df = store.read("pending", _PENDING_SCHEMA)
    routed_df = store.read("deliveries", _DELIVERIES_SCHEMA).unionByName(
        pending_df, allowMissingColumns=True
    )
    return routed_df.select(*ATTACHMENT_KEY, *TARGET_KEY, "delivered_on")


def run_mail_stream(
    tables: InputTables,
    store: TableStore,
    run_date: date,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    mail_folder: str | None = None,
) -> None:
    """Append attachments of unseen mail to ``deliveries``, or to ``pending`` if they belong to a future week.

    The stream never rereads a message, so each run first delivers the ``pending`` attachments that are now due,
    even if no mail has arrived. ``run_date`` is fixed for the run, so restart a long-running stream weekly.
    """
    is_due = mail_intake.is_due(run_date)
    rules_df = materialize(get_sender_rules(tables["intake_rules"]), "sender-rules")

    def mark_delivered(copies_df: DataFrame) -> DataFrame:
        return copies_df.drop("week_year", "week_no", "deferred").withColumn(
            "delivered_on", F.lit(run_date)
        )

    def route_batch(messages_df: DataFrame, commit: Commit) -> None:
        attachments_df = mail_intake.with_reporting_week(
            read_attachments(messages_df), mail_week, run_date
        )
        routed_df = mail_intake.with_routes(attachments_df, rules_df)
        copies_df = mail_intake.plan_attachment_copies(
            routed_df, "payload", "week_year", "week_no", "deferred"
        )
        copies_df = materialize(copies_df, "mail-copies")
        commit.append("deliveries", mark_delivered(copies_df.where(~F.col("deferred"))))
        commit.append("pending", copies_df.where("deferred").drop("deferred"))

    def route_listing(listing_df: DataFrame) -> None:
        messages_df, problems_df = read_new_messages(
            listing_df, handled_messages(store), mail_folder, store.root
        )
        if not messages_df.isEmpty():
            with store.commit() as commit:
                commit.append(HANDLED_MESSAGES_TABLE, messages_df.select("message_id"))
                route_batch(messages_df, commit)
        store.update(SCAN_PROBLEMS, problems_df)

    if store.has("pending"):
        pending_df = store.read("pending", _PENDING_SCHEMA)
        with store.commit("release") as commit:
            commit.append("deliveries", mark_delivered(pending_df.where(is_due)))
            commit.replace("pending", pending_df.where(~is_due))
    if mail_folder:
        run_listing_stream(
            read_listing_stream(store.spark, mail_folder),
            store,
            "stored_mail",
            route_listing,
            pace,
        )
    else:
        run_stream(
            mail_intake.filter_unseen(
                tables.stream("mail_messages", pace.max_batch_bytes)
            ),
            store,
            "mail",
            route_batch,
            pace,
        )
