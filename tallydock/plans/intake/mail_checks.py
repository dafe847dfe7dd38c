"""Dry runs and diagnostics for the mailbox. These jobs do not deliver any files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import mail_week
from tallydock.functions.payloads import build_fingerprint_columns
from tallydock.functions.periods import production_week_id
from tallydock.operators import mail_intake
from tallydock.operators.mail_intake import MEMBER_KEY
from tallydock.runtime.scratch import materialize
from tallydock.settings import RUN_DATE
from tallydock.sinks.store import TableStore
from tallydock.sources.archives import is_corrupt, unpack_archives
from tallydock.sources.mail import ATTACHMENT_KEY, read_attachments, read_message_parts
from tallydock.sources.rules import get_sender_rules
from tallydock.sources.tables import InputTables


def extract_mail_attachments(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Decode all messages, seen or unseen, into the ``attachments`` table, and return it without payloads."""
    attachments = read_attachments(InputTables(spark, tables_dir)["mail_messages"])
    selected = attachments.select(
        *ATTACHMENT_KEY, "sender", "attachment_name", "safe_name", "payload"
    )
    with TableStore(spark, output_root).commit() as out:
        write_future = out.replace(
            "attachments", selected.withColumns(build_fingerprint_columns())
        )
    return write_future.result().drop("payload")


def unpack_mail_attachments(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Unpack all attachments into ``unpacked_files``, and write corrupt or unsafe members to ``mail_quarantine``.

    A file's content is stored in ``payload`` or, for large files, in its ``payload_file``. Returns every
    member's status, with size and checksum for the valid ones.
    """
    store = TableStore(spark, output_root)
    is_ok = F.col("status") == "ok"
    attachments = read_attachments(InputTables(spark, tables_dir)["mail_messages"])
    members = unpack_archives(
        materialize(attachments, "attachments"), "safe_name", store.root
    )
    with store.commit() as out:
        out.replace("unpacked_files", members.where(is_ok).drop("status"))
        out.replace("mail_quarantine", mail_intake.get_quarantined_members(members))
    fingerprint_columns = (
        F.when(is_ok, F.col(name)).alias(name) for name in build_fingerprint_columns()
    )
    return members.select(*MEMBER_KEY, "out_name", "status", *fingerprint_columns)


def attachment_week_prefixes(
    spark: SparkSession, tables_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each unseen attachment's reporting week, and whether it is deferred to a later run."""
    with_weeks = mail_intake.with_reporting_week(
        list_unseen_attachments(InputTables(spark, tables_dir)), mail_week, run_date
    )
    return with_weeks.select(
        *ATTACHMENT_KEY, "safe_name", "week_rule", "week_no", "prefix", "deferred"
    )


def unrouted_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unseen attachments that intake would skip because no rule matches their sender or name."""
    tables = InputTables(spark, tables_dir)
    rules = get_sender_rules(tables["intake_rules"])
    return mail_intake.get_unrouted_attachments(
        mail_intake.with_routes(list_unseen_attachments(tables), rules)
    )


def mail_run_summary(
    spark: SparkSession, tables_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize a full mail intake in one row: senders, attachments, routes, deferrals and corrupt archives."""
    tables = InputTables(spark, tables_dir)
    messages = mail_intake.filter_unseen(tables["mail_messages"])
    attachments = (
        read_attachments(messages)
        .withColumn("is_corrupt", is_corrupt("safe_name"))
        .drop("payload")
    )
    with_weeks = mail_intake.with_reporting_week(attachments, mail_week, run_date)
    routed = materialize(
        mail_intake.with_routes(with_weeks, get_sender_rules(tables["intake_rules"])),
        "attachments",
    )
    corrupt_archives = routed.where(
        ~F.col("deferred") & mail_intake.is_routed() & F.col("is_corrupt")
    )
    return mail_intake.summarize(messages, routed, corrupt_archives)


def sender_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate messages and attachments by sender and production week, to help identify inactive senders."""
    messages = InputTables(spark, tables_dir)["mail_messages"].select(
        "message_id",
        production_week_id("received_at").alias("production_week_id"),
        F.unhex(F.sha2("raw_message", 256)).alias("digest"),
        "raw_message",
    )
    is_first_part = F.coalesce("attachment_no", F.lit(1)) == 1
    return (
        read_message_parts(messages)
        .groupBy("sender", "production_week_id")
        .agg(
            F.count_if(is_first_part).alias("message_count"),
            F.count_distinct("digest").alias("distinct_messages"),
            F.count("attachment_no").alias("attachment_count"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias(
                "attachment_bytes"
            ),
        )
    )


def list_unseen_attachments(tables: InputTables) -> DataFrame:
    """Return the attachments of unseen messages without decoding their payloads."""
    return read_attachments(
        mail_intake.filter_unseen(tables["mail_messages"]), with_payload=False
    ).drop("payload")
