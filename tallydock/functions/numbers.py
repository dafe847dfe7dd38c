"""Parse, aggregate and format amounts. Monetary values and volumes are exact decimals with scale 4."""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import match_or_null, replace_all

AMOUNT_TYPE = "decimal(18,4)"
TOTAL = "decimal(38,4)"

_PLAIN_NUMBER_PATTERN = r"^[+-]?\d{1,13}(\.\d+)?\z"
_SCIENTIFIC_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a signed number with up to 13 integer digits, rounding half away from zero; null if invalid."""
    return match_or_null(text, _PLAIN_NUMBER_PATTERN).cast(AMOUNT_TYPE)


def parse_french_amount(text: Column) -> Column:
    """Like `parse_amount`, for French-formatted numbers such as ``1 234,50``."""
    return parse_amount(replace_all(text, {",": ".", " ": ""}))


def parse_finite(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null if invalid or not finite."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_rounded_amount(text: Column) -> Column:
    """Parse a number below 10^13 in decimal or scientific notation, rounding exactly to `AMOUNT_TYPE`."""
    # The intermediate decimal(38,25) cast limits the value to 13 integer digits.
    return (
        match_or_null(text, _SCIENTIFIC_NUMBER_PATTERN)
        .try_cast("decimal(38,25)")
        .cast(AMOUNT_TYPE)
    )


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or null if all values are null."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, treating nulls as 0."""
    return coalesce_to_zero(F.sum(amount))


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null total with 0, e.g. after an outer join."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage_of(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage; 0 if the denominator is 0 or null."""
    return F.coalesce(
        F.when(numerator != 0, ratio(numerator, denominator) * 100), F.lit(0.0)
    )


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Build an ``isin`` predicate for thousands of integers, avoiding several JVM calls per literal."""
    return (
        F.expr(f"{column} IN ({', '.join(map(str, sorted(values)))})")
        if values
        else F.lit(False)
    )


def format_fixed_point(number: Column | str, decimal_places: int) -> Column:
    """Format a double with a fixed number of decimal places, rounding half up; null stays null."""
    return F.when(F.isnotnull(number), F.format_string(f"%.{decimal_places}f", number))


def format_decimal_comma(number: Column) -> Column:
    """Format a decimal or numeric string with a comma as the decimal separator."""
    # With ANSI mode off, a plain cast would render small decimals in scientific notation.
    return replace_all(number.try_cast("string"), {".": ","})
