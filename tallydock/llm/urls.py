"""URL parsing functions that accept any string, unlike Spark's ``parse_url``, which fails on spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"(?s)^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[^/?#]*)?([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercased host, or an empty string if the URL is null or has no host."""
    return F.lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path and query string without the fragment. The result always starts with a slash."""
    return F.concat(F.lit("/"), F.regexp_replace(_extract_url_part(url, 3), "^/", ""))


def surt_key(url: Column) -> Column:
    """Return a SURT key, which sorts the pages of a domain together.

    For example, ``http://News.Example.org/A#b`` becomes ``org,example,news)/A``. The scheme, default port,
    leading ``www.`` and fragment are dropped.
    """
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\.|\.$", ""), r"\.")
    port = F.regexp_replace(_extract_url_part(url, 2), "^:(80|443)?$", "")
    return F.concat(
        F.array_join(F.reverse(labels), ","), port, F.lit(")"), extract_path(url)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
