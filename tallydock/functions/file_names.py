"""Column expressions for sanitizing provider file names and building output file names."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import extract_or_null, replace_all


def clean_name(file_name: Column | str) -> Column:
    """Remove non-ASCII characters to get the name under which a drop-folder file is recorded."""
    return F.regexp_replace(file_name, r"\P{ASCII}", "")


def safe_name(attachment_name: Column | str) -> Column:
    """Replace every character except letters, numbers, ``.``, ``_``, ``-`` and space with ``_``."""
    return F.regexp_replace(attachment_name, r"[^\p{L}\p{N}._ -]", "_")


def archive_kind(name: Column) -> Column:
    """Return the archive extension (``zip``, ``tar.gz`` or ``gz``), or null for any other file."""
    return extract_or_null(name, r"\.(zip|tar\.gz|gz)\z")


def strip_wrapper_extensions(name: Column) -> Column:
    """Strip the ``.gz`` compression extension or the ``.dat`` extension added by mail gateways."""
    return (
        F.when(name.endswith(".gz"), replace_all(name, {".gz": ""}))
        .when(name.endswith(".dat"), F.rtrim(replace_all(name, {".dat": ""})))
        .otherwise(name)
    )


def escapes_folder(path: Column) -> Column:
    """Check for path traversal: an absolute path or a ``..`` segment."""
    return path.rlike(r"^/|(^|/)\.\.(/|\z)")


def format_run_timestamp(run_time: datetime) -> str:
    """Format the run time to the minute, as used in archived file names."""
    return f"{run_time:%Y%m%d%H%M}"


def build_timestamped_name(file_name: Column, run_time: datetime) -> Column:
    """Build a timestamped CSV name, e.g. ``sales.csv`` becomes ``sales_202408210600.csv``."""
    return F.concat(
        replace_all(file_name, {".csv": ""}),
        F.lit(f"_{format_run_timestamp(run_time)}.csv"),
    )


def build_timestamped_original_name(file_name: Column, run_time: datetime) -> Column:
    """Insert the timestamp before the extension so the format stays identifiable: ``sales_202408210600.xlsx``."""
    return F.regexp_replace(
        file_name, r"(?=\.[^.]*\z)", f"_{format_run_timestamp(run_time)}"
    )
