"""Period codes and week arithmetic.

A week id is ``YYYY52WW`` (ISO year and week) and a month id is ``YYYY12MM``; the middle digits only
identify the period type. The *production week* of a date is the ISO week before the one containing it.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import extract_or_null, match_or_null

_SECONDS_PER_DAY = 86_400


class Week(NamedTuple):
    """An ISO week."""

    year: int
    number: int


def get_production_week(run_date: date) -> Week:
    """Return the week being reported on the run date, i.e. the previous ISO week."""
    year, week_no, _ = (run_date - timedelta(weeks=1)).isocalendar()
    return Week(year, week_no)


def production_week_id(moment: Column | str) -> Column:
    """Return the production week id for a timestamp's UTC date, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    prior_week_date = F.date_from_unix_date(epoch_days - 7)
    iso_year = F.extract(F.lit("YEAROFWEEK"), prior_week_date)
    return iso_year * 10_000 + 5200 + F.weekofyear(prior_week_date)


def extract_period_year(period_id: Column) -> Column:
    """Extract the year (the first four digits) from a period code."""
    return F.substring(period_id.cast("string"), 1, 4).try_cast("int")


def week_ordinal(week_id: Column) -> Column:
    """Return a sequential week index assuming 52-week years, so week 53 equals the next year's week 1."""
    return extract_period_year(week_id) * 52 + week_id % 100


def weeks_since_release(week_id: Column, release_week: Column) -> Column:
    """Return the number of weeks from release to sale; negative before release."""
    return week_ordinal(week_id) - week_ordinal(release_week)


def is_full_week_id(week_id: Column) -> Column:
    """Check that the week id has all eight digits; catalogues also contain 0 and year-only values."""
    return week_id.between(10_000_000, 99_999_999)


def week_id_from_text(year_and_week: Column) -> Column:
    """Convert YYYYWW text to a week id, e.g. ``'202433'`` to 20245233; null unless the text is six digits."""
    digits = match_or_null(year_and_week, r"^[1-9]\d{5}\z")
    return F.overlay(digits, F.lit("52"), 5, 0).cast("int")


def month_id_from_file_name(file_name: Column | str) -> Column:
    """Extract the month id from a name such as ``20241203_shop.CSV``; null if the name does not match."""
    return extract_or_null(
        file_name, r"(?is)^(20\d\d12(?:0[1-9]|1[0-2]))_.*\.csv\z"
    ).cast("int")


def is_weekly_file_name(file_name: Column) -> Column:
    """Check whether the name looks like ``20245233_sales.csv``. The week number is not validated."""
    return file_name.rlike(r"(?s)^20\d\d52\d\d_.*\.csv\z")
