"""Column expressions for trimming, matching and quoting strings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in `trim` only strips spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(trimmed(text) != "", F.lit(False))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return F.lower(trimmed(text))


def match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it matches the pattern, otherwise null.

    Casting the result is much cheaper than a failing ``try_cast``, which throws internally for every invalid row.
    """
    return F.when(text.rlike(pattern), text)


def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def real_code(code: Column) -> Column:
    """Return the code, or null if it is a placeholder (empty or all zeros)."""
    return match_or_null(code, "[^0]")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def lookup_value(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the text in the mapping; null if the key is missing."""
    keys, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), text)


def normalize_spelling(text: Column | str, spellings: Mapping[str, str]) -> Column:
    """Map the text to its canonical spelling; unmapped values pass through unchanged."""
    return F.coalesce(lookup_value(text, spellings), text)


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each literal key with its value, applying the replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def csv_field(text: Column) -> Column:
    """Escape the text as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), replace_all(text, {'"': '""'}), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
