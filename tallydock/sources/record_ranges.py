"""Split large delimited files on record boundaries, allowing for line breaks inside quoted fields.

Whether a line break ends a record depends on all preceding input. Right after one, however, the parser is in one
of two states: between records or inside quotes. Each line-aligned range is therefore scanned independently for both
states, and a prefix scan over the results resolves each range's actual start state and preceding record count.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import repartition_by_cost
from tallydock.runtime.tasks import flat_map
from tallydock.sources.payloads import open_payload, get_range_bytes

# Possessive quantifiers prevent backtracking, so matching stays linear and long fields cannot overflow the stack.
INSIDE_QUOTES = r'(?:[^"]++|"")*+'

_LINE_BREAK = re.compile(rb"\r\n?|\n")
_RANGES_PER_TASK = 4
_LOOKAHEAD_BYTES = 2**12
# Result of parsing a range from one start state: first record offset, number of records starting in it, and end state.
_PARSE_RESULT_SCHEMA = (
    "struct<first_byte: bigint, records: bigint, ends_inside: boolean>"
)


def build_field_pattern(separator: str) -> str:
    """Build a regex that matches one raw field and behaves the same in Java and Python."""
    return rf'(?:"{INSIDE_QUOTES}"?+)?+[^{re.escape(separator)}\r\n]*+'


def plan_file_splits(large_files_df: DataFrame, separator: str) -> DataFrame:
    """Return materialized splits of about one range each: file columns, ``first_row_no``, ``start`` and ``end``.

    A file containing invalid UTF-8 yields a single split with a null ``start``.
    """
    step = get_range_bytes(large_files_df.sparkSession)
    range_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(step)
    )
    ranges_df = large_files_df.select("*", F.explode(range_starts).alias("range_start"))
    scanned_df = flat_map(
        repartition_by_cost(
            ranges_df, F.lit(1 / _RANGES_PER_TASK), "file_id", "range_start"
        ),
        partial(_scan_range, separator, step),
        arguments=["payload_file", "range_start", "size_bytes"],
        keep=ranges_df.columns,
        returns=f"is_utf8 boolean, from_between {_PARSE_RESULT_SCHEMA}, from_inside {_PARSE_RESULT_SCHEMA}",
    )

    # Window partitions stay small: one narrow row per range, or 256 rows per GiB by default.
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("range_start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # A range either resets the state (same end state for both start states) or propagates it, possibly flipped.
    # A range's start state is therefore the parity of the flips since the last reset.
    flips_state = F.col("from_between.ends_inside")
    resets_state = F.expr("from_between.ends_inside = from_inside.ends_inside")
    flips_before_reset = F.coalesce(
        F.max(F.when(resets_state, F.col("flips"))).over(preceding_window), F.lit(0)
    )
    starts_in_quotes = (F.col("flips") - flips_before_reset) % 2 == 1
    splits_df = (
        scanned_df.withColumn("flips", F.count_if(flips_state).over(preceding_window))
        .withColumn(
            "reading",
            F.when(starts_in_quotes, F.col("from_inside")).otherwise(
                F.col("from_between")
            ),
        )
        .withColumn(
            "first_row_no",
            (
                F.coalesce(F.sum("reading.records").over(preceding_window), F.lit(0))
                + 1
            ).cast("int"),
        )
        .withColumn(
            "start",
            F.when(
                F.bool_and("is_utf8").over(file_window), F.col("reading.first_byte")
            ),
        )
        .where(
            (F.col("range_start") == 0)
            | (F.col("start").isNotNull() & (F.col("reading.records") > 0))
        )
        .withColumn(
            "end", F.coalesce(F.lead("start").over(ordered_window), "size_bytes")
        )
    )
    return materialize(
        splits_df.select(*large_files_df.columns, "first_row_no", "start", "end").drop(
            "size_bytes"
        ),
        "pieces",
    )


def read_splits(splits_df: DataFrame) -> DataFrame:
    """Read each split's bytes into ``payload``, replacing its file path and offset columns."""
    location_columns = ["payload_file", "start", "end"]
    return flat_map(
        repartition_by_cost(
            splits_df, F.lit(1 / _RANGES_PER_TASK), "file_id", "first_row_no"
        ),
        _read_split,
        arguments=location_columns,
        keep=[column for column in splits_df.columns if column not in location_columns],
        returns="payload binary",
    )


def _read_split(payload_file: str, start: int | None, end: int) -> list[tuple]:
    if start is None:
        return [(None,)]
    with open_payload(None, payload_file) as file:
        return [(file.read(end - file.seek(start)),)]


def _scan_range(
    separator: str, step: int, payload_file: str, range_start: int, size: int
) -> Iterator[tuple]:
    """Parse the lines starting in a range from both start states. Yield nothing if no line starts in the range."""
    range_end = min(range_start + step, size)
    with open_payload(None, payload_file) as file:
        start = _find_line_start(file, range_start, range_end)
        if start >= range_end > 0:
            return
        end = _find_line_start(file, range_end, size)
        lines = file.read(end - file.seek(start))
    field_pattern = build_field_pattern(separator)
    separator_pattern = re.escape(separator)
    rest_of_record = re.match(
        rf"{field_pattern}(?:{separator_pattern}{field_pattern})*+(?:\r\n?|\n)?".encode(),
        b'"' + lines,
    )
    record_count, ends_in_quotes = _count_records(b'"' + lines, separator_pattern)
    unquoted_result = start, *_count_records(
        lines if start else lines.removeprefix(BOM_UTF8), separator_pattern
    )
    yield _is_utf8(lines), unquoted_result, (
        start + rest_of_record.end() - 1,
        record_count - 1,
        ends_in_quotes,
    )


def _find_line_start(file: BinaryIO, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, capped at ``limit``."""
    if position == 0:
        return 0
    for offset in range(position - 1, limit, _LOOKAHEAD_BYTES):
        file.seek(offset)
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        match = _LINE_BREAK.search(file.read(_LOOKAHEAD_BYTES + 1))
        if match and match.start() < _LOOKAHEAD_BYTES:
            return min(offset + match.end(), limit)
    return limit


def _count_records(lines: bytes, separator_pattern: str) -> tuple[int, bool]:
    """Return the number of records starting in these lines, and whether the last one is unterminated."""
    opening_quote = rf'"(?:(?<=^")|(?<=[\r\n]")|(?<={separator_pattern}"))'
    masked = re.sub(rf'{opening_quote}{INSIDE_QUOTES}"?'.encode(), b"_", lines)
    is_unterminated = masked[-1:] not in b"\r\n"
    return (
        masked.count(b"\n")
        + masked.count(b"\r")
        - masked.count(b"\r\n")
        + is_unterminated,
        is_unterminated,
    )


def _is_utf8(lines: bytes) -> bool:
    try:
        lines.decode()
    except UnicodeDecodeError:
        return False
    return True
