"""Parse the reporting week from a file name.

Providers encode the week in many formats. Each format has a rule that returns either null or a
``struct(week_rule, week_no, years_ahead)``, and each ingestion type tries its own list of rules
in order. Weeks are assigned to the production year regardless of the year in the name, and week
numbers are not validated: ``SALES2024`` parses as week 20.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.periods import get_production_week
from tallydock.functions.text import extract_or_null, match_or_null

WeekParser = Callable[[Column, date], Column]

MONTHLY_PREFIX = "_MONTHLY_"

# Supported week and date formats in file names.
_WEEK_TOKEN_PATTERN = r"[WS](\d{1,2})"
_WEEK_OR_SEM_TOKEN_PATTERN = r"(?:W|S|SEM)(\d{1,2})"
_SALES_WEEK_PATTERN = r"Sales\s(\d{1,2})"
_WEEK_RANGE_PATTERN = r"\d{6}_\d{6}"
_DAY_RANGE_PATTERN = r"\d\d\.\d\d\sau\s(\d\d\.\d\d)"
_US_DATE_PATTERN = r"\d\d-\d\d-\d\d"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d(?!\d)"
_COMPACT_DATE_PATTERN = r"\d{4}[01]\d[0-3]\d"
_ANY_DATE_PATTERN = r"\d{4}-?[01]\d-?[0-3]\d|\d\d-?[01]\d-?(?:19|20)\d\d"


def folder_week(name: Column, run_date: date) -> Column:
    """Parse a drop-folder file's week using the full rule set; null if no rule matches."""
    return F.coalesce(
        _extract_week_number("token", name, _WEEK_TOKEN_PATTERN),
        _parse_week_range_end(name),
        _parse_day_range_week(name, run_date),
        F.when(~name.rlike(_DAY_RANGE_PATTERN), _parse_us_date_week(name)),
        _parse_any_date_week(name),
    )


def basic_folder_week(name: Column, run_date: date) -> Column:
    """Parse a drop-folder file's week from ``W12``, ``Sales 12`` or a full date; null if none matches."""
    return F.coalesce(
        _extract_week_number("token", name, _WEEK_TOKEN_PATTERN),
        _extract_week_number("sales", name, _SALES_WEEK_PATTERN),
        _parse_any_date_week(name),
    )


def mail_week(name: Column, run_date: date) -> Column:
    """Parse an attachment's week using the full rule set, defaulting to the production week."""
    return F.coalesce(
        _extract_week_number("token", name, _WEEK_TOKEN_PATTERN),
        _parse_week_range_end(name),
        _parse_day_range_week(name, run_date),
        _parse_us_date_week(name),
        _parse_iso_date_week(name),
        _parse_compact_date_week(name),
        _get_default_week(run_date),
    )


def basic_mail_week(name: Column, run_date: date) -> Column:
    """Parse an attachment's week from ``W12``, ``SEM12`` or YYYYMMDD, defaulting to the production week."""
    return F.coalesce(
        _extract_week_number("token", name, _WEEK_OR_SEM_TOKEN_PATTERN),
        _parse_compact_date_week(name),
        _get_default_week(run_date),
    )


def build_week_prefix(week: Column, run_date: date) -> Column:
    """Build the ``YYYY52WW__`` prefix for a delivered file's name; null if the week is null."""
    year = week["years_ahead"] + get_production_week(run_date).year
    padded_week_no = F.lpad(week["week_no"].cast("string"), 2, "0")
    return F.concat(year.cast("string"), F.lit("52"), padded_week_no, F.lit("__"))


def build_cadence_prefix(cadence: Column, run_date: date) -> Column:
    """Build the prefix for an undated ``Weekly`` or ``Monthly`` file; null for any other cadence."""
    weekly_prefix = build_week_prefix(_get_default_week(run_date), run_date)
    return F.when(cadence == "Weekly", weekly_prefix).when(
        cadence == "Monthly", MONTHLY_PREFIX
    )


def is_future_week(week: Column, run_date: date) -> Column:
    """Check whether the week number is later than the production week's.

    Matches of the ``compact`` rule (YYYYMMDD) are usually the send date, so they never defer a file.
    """
    return (week["week_no"] > get_production_week(run_date).number) & (
        week["week_rule"] != "compact"
    )


def _build_week_match(
    rule: str, week_no: Column, years_ahead: Column | int = 0
) -> Column:
    week = F.struct(
        F.lit(rule).alias("week_rule"),
        week_no.alias("week_no"),
        F.lit(years_ahead).alias("years_ahead"),
    )
    return F.when(week_no.isNotNull(), week)


def _get_default_week(run_date: date) -> Column:
    return _build_week_match("default", F.lit(get_production_week(run_date).number))


def _extract_week_number(rule: str, text: Column, pattern: str) -> Column:
    return _build_week_match(rule, extract_or_null(text, pattern).cast("int"))


def _parse_week_range_end(name: Column) -> Column:
    """Parse ``202428_202430`` as week 30. Both ends of the range must be in the same year."""
    end_week = extract_or_null(
        F.regexp_extract(name, _WEEK_RANGE_PATTERN, 0), r"^(\d{4})\d\d_\1(\d\d)", 2
    )
    return _build_week_match("range", end_week.cast("int"))


def _parse_day_range_week(name: Column, run_date: date) -> Column:
    """Parse ``01.07 au 07.07`` as the week containing 7 July of the run date's year."""
    end_date = F.regexp_replace(
        F.regexp_extract(name, _DAY_RANGE_PATTERN, 1),
        r"(..)\.(..)",
        f"{run_date.year}-$2-$1",
    )
    return _build_week_match("span", F.weekofyear(_parse_strict_iso_date(end_date)))


def _parse_us_date_week(name: Column) -> Column:
    """Parse an MM-DD-YY export date and return the previous week, which is the one the export covers."""
    export_date = F.regexp_replace(
        F.regexp_extract(name, _US_DATE_PATTERN, 0), "(..)-(..)-(..)", "20$3-$1-$2"
    )
    return _build_week_match(
        "us_date", F.weekofyear(_parse_strict_iso_date(export_date)) - 1
    )


def _parse_iso_date_week(name: Column) -> Column:
    return _build_week_match(
        "iso_date",
        F.weekofyear(
            _parse_strict_iso_date(F.regexp_extract(name, _ISO_DATE_PATTERN, 0))
        ),
    )


def _parse_compact_date_week(name: Column) -> Column:
    return _parse_first_valid_date_week(
        "compact", name, _COMPACT_DATE_PATTERN, _parse_year_first_date
    )


def _parse_any_date_week(name: Column) -> Column:
    """Parse the week from a year-first or day-first date. Undelimited dates are year-first only from 2023 on."""

    def parse_date(text: Column) -> Column:
        may_start_with_year = text.contains("-") | (text >= "2023")
        return F.coalesce(
            F.when(may_start_with_year, _parse_year_first_date(text)),
            _parse_day_first_date(text),
        )

    return _parse_first_valid_date_week("date", name, _ANY_DATE_PATTERN, parse_date)


def _parse_first_valid_date_week(
    rule: str, name: Column, pattern: str, parse_date: Callable[[Column], Column]
) -> Column:
    """Return the week of the first match that is a valid date. Late December may fall in next year's week 1."""

    def to_week_match(parsed_date: Column) -> Column:
        week_no = F.weekofyear(parsed_date)
        return _build_week_match(
            rule, week_no, ((F.month(parsed_date) == 12) & (week_no == 1)).cast("int")
        )

    matches = F.regexp_extract_all(name, F.lit(pattern), 0)
    return F.aggregate(
        matches,
        F.lit(None).cast("date"),
        lambda acc, text: F.coalesce(acc, parse_date(text)),
        to_week_match,
    )


def _parse_year_first_date(text: Column) -> Column:
    return _parse_strict_iso_date(
        F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )


def _parse_day_first_date(text: Column) -> Column:
    return _parse_strict_iso_date(
        F.regexp_replace(
            match_or_null(text, r"^\d\d(-?)\d\d\1\d{4}\z"),
            r"(..)-?(..)-?(....)",
            "$3-$2-$1",
        )
    )


def _parse_strict_iso_date(text: Column) -> Column:
    """Parse a date in exactly YYYY-MM-DD format; a plain cast would be too lenient."""
    return match_or_null(text, r"^(?!0000)\d{4}-(0[1-9]|1[0-2])-[0-3]\d\z").try_cast(
        "date"
    )
