"""Assign mail attachments to reporting weeks and route them to destinations."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.name_weeks import WeekParser, is_future_week, build_week_prefix
from tallydock.functions.periods import get_production_week
from tallydock.operators.joins import skew_join
from tallydock.sources.mail import ATTACHMENT_KEY

MEMBER_KEY = [*ATTACHMENT_KEY, "member_no"]


def filter_unseen(messages: DataFrame) -> DataFrame:
    """Return the messages that the mailbox has not flagged as seen."""
    return messages.where(~F.col("seen"))


def with_reporting_week(
    attachments: DataFrame, parse_week: WeekParser, run_date: date
) -> DataFrame:
    """Add ``week_rule``, ``week_year``, ``week_no``, ``prefix`` and ``deferred`` (week not yet in production)."""
    week = F.col("week")
    return attachments.withColumn(
        "week", parse_week(F.col("safe_name"), run_date)
    ).select(
        *attachments.columns,
        "week.week_rule",
        (week["years_ahead"] + get_production_week(run_date).year).alias("week_year"),
        "week.week_no",
        build_week_prefix(week, run_date).alias("prefix"),
        is_future_week(week, run_date).alias("deferred"),
    )


def is_due(run_date: date) -> Column:
    """Return whether the production week has reached a deferred attachment's reporting week."""
    production_week = get_production_week(run_date)
    return (F.col("week_year") < production_week.year) | (
        F.col("week_no") <= production_week.number
    )


def with_routes(attachments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``routes``: the destinations of the sender's rules whose pattern occurs in the file name.

    The column is null for an unknown sender. ``rules`` has one row per sender, so the join does not fan out.
    """
    routes = F.filter(
        "rules", lambda rule: F.col("safe_name").contains(rule["pattern"])
    )["destination"]
    return skew_join(attachments, rules, "sender", "left").select(
        *attachments.columns, routes.alias("routes")
    )


def is_routed() -> Column:
    """Return whether an attachment has at least one route."""
    return F.coalesce(F.size("routes") > 0, F.lit(False))


def get_unrouted_attachments(attachments: DataFrame) -> DataFrame:
    """Return the attachments without a route, with a ``reason`` of unknown_sender or no_pattern."""
    reason = F.when(F.col("routes").isNull(), "unknown_sender").otherwise("no_pattern")
    return attachments.where(~is_routed()).select(
        *ATTACHMENT_KEY, "sender", "safe_name", reason.alias("reason")
    )


def plan_attachment_copies(attachments: DataFrame, *extra_columns: str) -> DataFrame:
    """Plan one copy of each attachment per distinct destination, without extracting archives."""
    target_name = F.concat("prefix", "safe_name").alias("target_name")
    return attachments.select(
        *ATTACHMENT_KEY, _explode_destinations(), "sender", target_name, *extra_columns
    )


def plan_member_copies(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Plan one copy of each valid extracted file per distinct destination. Tar members get no prefix."""
    prefix = F.when(F.col("safe_name").endswith(".tar.gz"), "").otherwise(
        F.col("prefix")
    )
    target_name = F.concat(prefix, "out_name").alias("target_name")
    return members.where(F.col("status") == "ok").select(
        *MEMBER_KEY, _explode_destinations(), "sender", target_name, *extra_columns
    )


def get_quarantined_members(members: DataFrame) -> DataFrame:
    """Return the corrupt archives and the members with unsafe paths, including their payloads."""
    quarantined = members.where(F.col("status").isin("corrupt", "unsafe"))
    return quarantined.select(
        *MEMBER_KEY,
        "sender",
        "safe_name",
        "out_name",
        "status",
        "payload",
        "payload_file",
    )


def summarize(
    messages: DataFrame,
    attachments: DataFrame,
    corrupt_attachments: DataFrame | None = None,
) -> DataFrame:
    """Return one row of counts for a run: messages, attachments and, if it extracts archives, corrupt attachments."""
    is_accepted = ~F.col("deferred")
    metric_dfs = [
        messages.agg(F.count("*").alias("unseen_messages")),
        attachments.agg(
            F.count_if(is_accepted).alias("accepted_attachments"),
            F.count_if("deferred").alias("deferred_attachments"),
            F.count_distinct(F.when(is_accepted, F.col("sender"))).alias("senders"),
            F.sum(F.when(is_accepted, F.array_size("routes"))).alias("routes"),
            F.count_if(is_accepted & ~is_routed()).alias("unrouted_attachments"),
        ),
    ]
    if corrupt_attachments is not None:
        metric_dfs.append(
            corrupt_attachments.agg(F.count("*").alias("corrupt_attachments"))
        )
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metrics.columns)
    )


def _explode_destinations() -> Column:
    return F.explode(F.array_distinct("routes")).alias("destination")
