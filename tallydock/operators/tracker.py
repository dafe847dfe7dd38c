"""Match deliveries to the tracker, a checklist of expected deliveries with one tab per week (``24W33``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import MONTHLY_PREFIX
from tallydock.functions.periods import get_production_week
from tallydock.functions.text import extract_or_null, folded, has_text
from tallydock.operators.containment import join_contained
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize

# Monthly files have a separate row, labelled with the provider's name and this suffix.
_MONTHLY_LABEL_SUFFIX = " - mensuel"


def with_tracker_tab_and_label(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Add the ``tab_name`` and ``label`` under which each folder delivery is expected."""
    target_name = F.col("target_name")
    is_monthly = target_name.startswith(MONTHLY_PREFIX)
    week_from_name = extract_or_null(target_name, r"52(\d\d)__")
    week = F.coalesce(
        F.when(~is_monthly, week_from_name),
        F.lit(f"{get_production_week(run_date).number:02}"),
    )
    label = F.concat(
        "provider", F.when(is_monthly, _MONTHLY_LABEL_SUFFIX).otherwise("")
    )
    return deliveries.withColumns(
        {"tab_name": _tab_name(week, run_date), "label": label}
    )


def with_mail_tab(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Add the ``tab_name`` of each mail delivery, whose target name always starts with a week id."""
    return deliveries.withColumn(
        "tab_name", _tab_name(F.substring("target_name", 7, 2), run_date)
    )


def rows_with_label(tracker: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ``row_id`` of the first row in each delivery's tab whose label equals the delivery's."""
    tracker_rows = tracker.withColumnRenamed("row_label", "label")
    delivery_keys = deliveries.select("tab_name", "label").distinct()
    return (
        _first_row_per_label(tracker_rows, "label")
        .join(delivery_keys, ["tab_name", "label"])
        .select("row_id")
    )


def rows_containing_label(tracker: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ``row_id`` of the first row in each delivery's tab whose label contains the delivery's."""
    delivery_keys = materialize(
        deliveries.select("tab_name", "label").distinct(), "labels"
    )
    candidates = join_contained(
        _first_row_per_label(tracker, "row_label"), "row_label", delivery_keys, "label"
    )
    return _first_row_per_label(
        candidates.join(delivery_keys, ["tab_name", "label"], "semi"), "label"
    ).select("row_id")


def rows_naming_sender(
    tracker: DataFrame, deliveries: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the ``row_id`` of every row in a delivery's tab containing its sender and any of the sender's patterns."""
    senders = deliveries.select("tab_name", "sender").distinct().join(rules, "sender")
    sender_patterns = F.transform("rules.pattern", folded).alias("own_patterns")
    sender_lookup = materialize(
        senders.select("tab_name", folded("sender").alias("address"), sender_patterns),
        "senders",
    )
    normalized_rows = tracker.select(
        "row_id",
        "tab_name",
        *(
            folded(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("senders", "patterns")
        ),
    )
    return (
        join_contained(normalized_rows, "senders", sender_lookup, "address")
        .join(sender_lookup, ["tab_name", "address"])
        .where(
            F.exists(
                "own_patterns", lambda pattern: F.col("patterns").contains(pattern)
            )
        )
        .select("row_id")
    )


def tick(tracker: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Mark the given tracker rows as received and highlighted, and add a ``ticked`` flag identifying them."""
    flagged_rows = tracker.join(
        row_ids.distinct().withColumn("ticked", F.lit(True)), "row_id", "left"
    )
    flags = {flag: F.coalesce("ticked", flag) for flag in ("received", "highlighted")}
    return flagged_rows.withColumns(flags).fillna(False, "ticked")


def get_deliveries_without_tab(deliveries: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the deliveries whose week has no tab in the tracker."""
    return skew_join(
        deliveries, tracker.select("tab_name").distinct(), "tab_name", "anti"
    )


def get_outstanding_deliveries(tracker: DataFrame, run_date: date) -> DataFrame:
    """Return the labelled rows that are due by the production week but not received.

    ``weeks_overdue`` is each row's delay; ``weeks_outstanding`` counts the weeks in which its label is missing.
    """
    current_week = get_production_week(run_date).number
    week_no = extract_or_null(
        "tab_name", rf"^{_tab_year_prefix(run_date)}(\d\d)\z"
    ).cast("int")
    missing = tracker.where(
        has_text("row_label")
        & (week_no <= current_week)
        & ~F.col("received").eqNullSafe(True)
    )
    missing = materialize(
        missing.select("row_id", "row_label", week_no.alias("week_no")), "outstanding"
    )
    week_counts = missing.groupBy("row_label").agg(
        F.count_distinct("week_no").cast("int").alias("weeks_outstanding")
    )
    return skew_join(missing, week_counts, "row_label").select(
        *missing.columns,
        (current_week - F.col("week_no")).alias("weeks_overdue"),
        "weeks_outstanding",
    )


def _first_row_per_label(rows: DataFrame, label_column: str) -> DataFrame:
    return rows.groupBy("tab_name", label_column).agg(F.min("row_id").alias("row_id"))


def _tab_name(week: Column, run_date: date) -> Column:
    return F.concat(F.lit(_tab_year_prefix(run_date)), week)


def _tab_year_prefix(run_date: date) -> str:
    return f"{get_production_week(run_date).year % 100:02}W"
