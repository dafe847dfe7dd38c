"""Update the tracker with the files that the intakes would ingest, and report outstanding deliveries.

These jobs plan the intake but deliver nothing. Each ``tick_`` job appends its rows to ``tracker_ticks``, writes
``missing_tabs``, and returns every row of the updated tracker, with ``ticked`` set on the rows that it marked.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.name_weeks import (
    WeekParser,
    basic_folder_week,
    basic_mail_week,
    folder_week,
)
from tallydock.operators import folder_intake, mail_intake, tracker
from tallydock.plans.intake.checklist import DeliveryTracker, RowFinder
from tallydock.plans.intake.folder_checks import find_new_drop_files
from tallydock.plans.intake.mail_checks import list_unseen_attachments
from tallydock.runtime.scratch import materialize
from tallydock.settings import RUN_DATE
from tallydock.sinks.store import TableStore
from tallydock.sources.rules import get_sender_rules
from tallydock.sources.tables import InputTables


def tick_tracker_exact(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """For the full folder intake, mark the first row whose label exactly matches each delivering provider."""
    tables = InputTables(spark, tables_dir)
    return _update_tracker(
        tables,
        output_root,
        _folder_deliveries(tables, folder_week, run_date),
        tracker.rows_with_label,
    )


def tick_tracker_contains(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """For the basic folder intake, mark the first row whose label contains each delivering provider."""
    tables = InputTables(spark, tables_dir)
    expected_rows = _folder_deliveries(tables, basic_folder_week, run_date)
    return _update_tracker(
        tables, output_root, expected_rows, tracker.rows_containing_label
    )


def tick_tracker_by_sender(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """For the basic mail intake, mark every row that mentions a delivering sender and one of its patterns."""
    tables = InputTables(spark, tables_dir)
    rules = get_sender_rules(tables["intake_rules"])
    expected_rows = _mail_deliveries(tables, rules, run_date)
    return _update_tracker(
        tables,
        output_root,
        expected_rows,
        partial(tracker.rows_naming_sender, rules=rules),
    )


def publish_tracker(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write a full tracker snapshot with all ticks applied to ``tracker_rows``, for readers that cannot merge them."""
    store = TableStore(spark, output_root)
    with store.commit("publish_tracker") as out:
        write_future = out.replace(
            "tracker_rows",
            DeliveryTracker(InputTables(spark, tables_dir), store).rows(),
        )
    return write_future.result()


def missing_deliveries(
    spark: SparkSession, tables_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the deliveries still outstanding after folder and mail intake, and how long each has been outstanding."""
    tables = InputTables(spark, tables_dir)
    tracker_rows = tables["tracker_rows"]
    rules = get_sender_rules(tables["intake_rules"])
    folder_matches = tracker.rows_with_label(
        tracker_rows, _folder_deliveries(tables, folder_week, run_date)
    )
    mail_matches = tracker.rows_naming_sender(
        tracker_rows, _mail_deliveries(tables, rules, run_date), rules
    )
    return tracker.get_outstanding_deliveries(
        tracker.tick(tracker_rows, folder_matches.union(mail_matches)), run_date
    )


def _folder_deliveries(
    tables: InputTables, week_parser: WeekParser, run_date: date
) -> DataFrame:
    copies = folder_intake.plan_copies(
        find_new_drop_files(tables, week_parser, run_date)
    )
    return tracker.with_tracker_tab_and_label(copies, run_date)


def _mail_deliveries(
    tables: InputTables, rules: DataFrame, run_date: date
) -> DataFrame:
    with_weeks = mail_intake.with_reporting_week(
        list_unseen_attachments(tables), basic_mail_week, run_date
    )
    copies = materialize(
        mail_intake.plan_attachment_copies(mail_intake.with_routes(with_weeks, rules)),
        "mail-copies",
    )
    return tracker.with_mail_tab(copies, run_date)


def _update_tracker(
    tables: InputTables,
    output_root: str | None,
    expected_rows: DataFrame,
    find_rows: RowFinder,
) -> DataFrame:
    store = TableStore(tables.spark, output_root)
    delivery_tracker = DeliveryTracker(tables, store)
    previous_rows = delivery_tracker.rows().select(
        "row_id", "tab_name", "received", "highlighted"
    )
    with store.commit() as out:
        ticks_future = delivery_tracker.tick(out, expected_rows, find_rows)
    return tracker.tick(previous_rows, ticks_future.result().select("row_id"))
