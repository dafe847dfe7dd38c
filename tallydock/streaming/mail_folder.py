"""Incremental weekly mail ingestion from a folder of ``.eml`` files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydock.plans.intake.mail import (
    DELIVERED_ATTACHMENTS_LOG,
    MailIntakeRun,
    handled_messages,
)
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.settings import RUN_DATE
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import SCAN_PROBLEMS
from tallydock.sources.mail_folder import read_new_messages
from tallydock.sources.rules import get_sender_rules
from tallydock.sources.tables import InputTables
from tallydock.streaming.listings import read_listing_stream
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_listing_stream


@releasing_scratch
def ingest_mail_folder(
    spark: SparkSession,
    tables_dir: str,
    *,
    mail_folder: str,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest each ``.eml`` file once, extract and deliver its attachments, and release deferred ones that are due.

    The rules are the only input table read. A message is identified by its file name, and is skipped if its ID is in
    ``handled_messages``. Every run checks the pending attachments, even if no mail has arrived. ``run_date`` is fixed
    for the run, so restart a long-running stream weekly. When attachments share a target, the latest run date takes
    precedence, then the highest message ID. Unreadable files are recorded in ``scan_problems`` and retried. The other
    output tables are the same as for `ingest_mail_full`.

    Returns all files currently in the destinations, each with the date of the run that delivered it.
    """
    store = TableStore(spark, output_root)
    rules_df = materialize(
        get_sender_rules(InputTables(spark, tables_dir)["intake_rules"]), "sender-rules"
    )
    has_checked_pending = False

    def ingest_listing(listing_df: DataFrame) -> None:
        nonlocal has_checked_pending
        messages_df, problems_df = read_new_messages(
            listing_df, handled_messages(store), mail_folder, store.root
        )
        if not has_checked_pending or not messages_df.isEmpty():
            MailIntakeRun(store, messages_df, rules_df, run_date).deliver_unpacked(
                precedence=["accepted_on"]
            )
        store.update(SCAN_PROBLEMS, problems_df)
        has_checked_pending = True

    run_listing_stream(
        read_listing_stream(spark, mail_folder),
        store,
        "mail_folder",
        ingest_listing,
        pace,
    )
    return DELIVERED_ATTACHMENTS_LOG.current(store).drop("member_no", "accepted_on")
