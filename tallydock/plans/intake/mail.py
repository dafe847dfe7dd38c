"""Mail intake: route the attachments of unseen messages by sender rules and deliver them by reporting week.

A run writes to ``<output_root>/files/<destination>/<target_name>`` before it publishes its tables.
``handled_messages`` prevents a message from being processed twice, and ``pending_attachments`` holds
attachments that could not be delivered yet. The next run retries those and writes only the missing copies.
A message that cannot be fully decoded goes to ``garbled_messages``; its valid attachments are still processed.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import WeekParser, basic_mail_week, mail_week
from tallydock.operators import delivery, mail_intake, tracker
from tallydock.operators.joins import anti_join_processed, fetch_payloads
from tallydock.plans.intake.checklist import DeliveryTracker
from tallydock.plans.intake.deliveries import DeliveryLog, Manifest
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.settings import RUN_DATE
from tallydock.sinks.keyed_log import KeyedLog
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.archives import unpack_archives
from tallydock.sources.mail import (
    ATTACHMENT_KEY,
    select_message_payloads,
    read_attachments_and_defects,
)
from tallydock.sources.rules import get_sender_rules
from tallydock.sources.tables import InputTables

HANDLED_MESSAGES_TABLE = "handled_messages"
DELIVERED_ATTACHMENTS_LOG = KeyedLog(
    "delivered_attachments",
    """destination string, target_name string, sender string, message_id bigint, attachment_no int, member_no int,
    size_bytes bigint, sha256 string, accepted_on date, delivered_on date""",
    delivery.TARGET_KEY,
)

_PENDING_SCHEMA = """
    message_id bigint, attachment_no int, sender string, safe_name string, payload binary,
    week_year int, week_no int, prefix string, deferred boolean, accepted_on date"""


@releasing_scratch
def ingest_mail_full(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver attachments, unpacking archives and deferring attachments for future weeks.

    Also writes ``mail_manifest``, ``delivered_attachments``, ``mail_quarantine``, ``unrouted_attachments``,
    ``mail_summary`` and ``mail_runs``. Returns the files that this run wrote to the destinations.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    run = MailIntakeRun(
        store,
        _get_unhandled_messages(tables, store),
        get_sender_rules(tables["intake_rules"]),
        run_date,
    )
    return (
        run.deliver_unpacked()
        .where(F.col("status") == delivery.DELIVERED)
        .select(*delivery.TARGET_KEY, "sender", *ATTACHMENT_KEY, "size_bytes", "sha256")
    )


@releasing_scratch
def ingest_mail_basic(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver attachments without unpacking or deferring them, and mark tracker rows by sender.

    Also writes ``mail_manifest``, ``delivered_attachments``, ``tracker_ticks``, ``missing_tabs``,
    ``unrouted_attachments``, ``mail_summary`` and ``mail_runs``. Returns this run's copies.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    rules = get_sender_rules(tables["intake_rules"])
    run = MailIntakeRun(
        store,
        _get_unhandled_messages(tables, store),
        rules,
        run_date,
        basic_mail_week,
        defer=False,
    )
    with store.commit() as out:
        manifest = run.deliver(
            out,
            mail_intake.plan_attachment_copies(run.accepted),
            run.accepted,
            ATTACHMENT_KEY,
        )
        out.meanwhile(partial(run.summarize, out, manifest.rows))
        delivered = delivery.get_successful_copies(manifest.rows).select(
            *ATTACHMENT_KEY, "sender", *delivery.TARGET_KEY
        )
        expected_rows = tracker.with_mail_tab(delivered, run_date)
        DeliveryTracker(tables, store).tick(
            out, expected_rows, partial(tracker.rows_naming_sender, rules=rules)
        )
    return manifest.stored.result().select(
        *ATTACHMENT_KEY, "destination", "sender", "target_name", "sha256", "kept"
    )


def handled_messages(store: TableStore) -> DataFrame:
    """Return the ``message_id`` of each processed message, which later runs skip."""
    return store.read(HANDLED_MESSAGES_TABLE, "message_id bigint")


class MailIntakeRun:
    """State of one mail intake run: the attachments of new messages, plus those still pending.

    An attachment's ``accepted_on`` is the date of the first run that does not defer it.
    """

    def __init__(
        self,
        store: TableStore,
        messages: DataFrame,
        rules: DataFrame,
        run_date: date,
        week_parser: WeekParser = mail_week,
        *,
        defer: bool = True,
    ):
        self._store = store
        self._messages = messages
        self._run_date = run_date
        self._pending = store.read("pending_attachments", _PENDING_SCHEMA)

        is_deferred = F.col("deferred")
        incoming = mail_intake.with_reporting_week(
            read_attachments_and_defects(messages), week_parser, run_date
        )
        incoming = incoming.withColumn("deferred", is_deferred & F.lit(defer)).drop(
            "attachment_name", "week_rule"
        )
        carried_over = self._pending.withColumn(
            "deferred", is_deferred & ~mail_intake.is_due(run_date)
        )
        routed = mail_intake.with_routes(
            incoming.unionByName(carried_over, allowMissingColumns=True), rules
        )
        column_updates = {
            "payload": F.when(mail_intake.is_routed() | is_deferred, F.col("payload")),
            "accepted_on": F.when(
                ~is_deferred, F.coalesce("accepted_on", F.lit(run_date))
            ),
        }
        self._parts = materialize(routed.withColumns(column_updates), "attachments")
        self._attachments = self._parts.dropna(subset="attachment_no").drop("defect")
        self.accepted = self._attachments.where(~is_deferred)

    def deliver_unpacked(self, precedence: Sequence[str] = ()) -> DataFrame:
        """Unpack and `deliver` the accepted attachments, commit the run, and return its manifest."""
        members = unpack_archives(
            self.accepted.where(mail_intake.is_routed()), "safe_name", self._store.root
        )
        with self._store.commit() as out:
            out.append("mail_quarantine", mail_intake.get_quarantined_members(members))
            copies = mail_intake.plan_member_copies(members, "accepted_on")
            manifest = self.deliver(
                out, copies, members, mail_intake.MEMBER_KEY, precedence
            )
            self.summarize(
                out, manifest.rows, members.where(F.col("status") == "corrupt")
            )
        return manifest.stored.result()

    def deliver(
        self,
        out: Commit,
        copies: DataFrame,
        payloads: DataFrame,
        file_key: list[str],
        precedence: Sequence[str] = (),
    ) -> Manifest:
        """Write the missing copies, record handled messages and pending attachments, and return the manifest."""
        out.meanwhile(partial(self._record_messages, out))
        delivery_log = DeliveryLog(
            self._store,
            "mail_manifest",
            DELIVERED_ATTACHMENTS_LOG,
            self.accepted,
            file_key,
        )
        dated_copies = copies.withColumn("delivered_on", F.lit(self._run_date))
        manifest = delivery_log.deliver(
            out, dated_copies, payloads, [*file_key, "destination"], precedence
        )
        out.meanwhile(partial(self._record_pending, out, manifest.rows))
        return manifest

    def summarize(
        self,
        out: Commit,
        manifest: DataFrame,
        corrupt_archives: DataFrame | None = None,
    ) -> None:
        """Write this run's counts to ``mail_summary``, and append them to ``mail_runs`` with the run date."""
        failed_count = delivery.get_failed_copies(manifest).agg(F.count("*")).scalar()
        summary = mail_intake.summarize(
            self._messages, self._attachments, corrupt_archives
        )
        summary = summary.withColumn("failed_copies", failed_count)
        out.replace("mail_summary", summary)
        out.append(
            "mail_runs", summary.select(F.lit(self._run_date).alias("run_date"), "*")
        )

    def _record_messages(self, out: Commit) -> None:
        out.append(HANDLED_MESSAGES_TABLE, self._messages.select("message_id"))
        out.append(
            "unrouted_attachments", mail_intake.get_unrouted_attachments(self.accepted)
        )
        defects = self._parts.dropna(subset="defect").select(
            "message_id", "sender", "defect"
        )
        out.append(
            "garbled_messages",
            fetch_payloads(
                select_message_payloads(self._messages), defects, ["message_id"]
            ),
        )

    def _record_pending(self, out: Commit, manifest: DataFrame) -> None:
        to_retry = self.accepted.join(
            delivery.get_failed_copies(manifest), ATTACHMENT_KEY, "semi"
        )
        pending = self._attachments.where("deferred").unionByName(to_retry)
        out.replace("pending_attachments", pending.select(self._pending.columns))


def _get_unhandled_messages(tables: InputTables, store: TableStore) -> DataFrame:
    return anti_join_processed(
        mail_intake.filter_unseen(tables["mail_messages"]),
        handled_messages(store),
        "message_id",
    )
