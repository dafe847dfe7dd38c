"""Lookups in the calendar table, which has one row per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_weeks(calendar: DataFrame) -> DataFrame:
    """Return ``(week_index, week_id)``, numbering weeks consecutively even across year boundaries."""
    sorted_weeks = calendar.agg(
        F.sort_array(F.collect_set("week_id")).alias("week_ids")
    )
    return sorted_weeks.select(F.posexplode("week_ids").alias("week_index", "week_id"))


def get_week_start_days(calendar: DataFrame) -> DataFrame:
    """Return ``(week_id, day_id)`` with the first day of each week, on which weekly figures are booked."""
    return calendar.groupBy("week_id").agg(F.min("day_id").alias("day_id"))


def get_month_booking_days(calendar: DataFrame) -> DataFrame:
    """Return ``(month_id, day_id)`` for the months that map to exactly one day."""
    days_by_month = calendar.where(F.col("month_id").isNotNull()).groupBy("month_id")
    day_counts = days_by_month.agg(
        F.min("day_id").alias("day_id"), F.count("*").alias("day_count")
    )
    return day_counts.where(F.col("day_count") == 1).drop("day_count")
