"""Parse the raw bytes of delimited files into numbered records.

Spark's CSV source is unsuitable here: provider files have preamble lines, differing column counts
and order-dependent records. Parsing uses two regular expressions in the JVM instead. A file within
the range size is parsed in its own row, with no shuffle and no Python. A larger file is first
divided into record-aligned splits, which are distributed across tasks.

A record ends at LF, CRLF or CR. A field that starts with a quote extends to its closing quote, or to
the end of the file, and any text after the closing quote is appended. All other quotes are literal.
"""

import re
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import replace_all
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import repartition_if_small
from tallydock.sources.payloads import split_files_by_size
from tallydock.sources.record_ranges import (
    INSIDE_QUOTES,
    plan_file_splits,
    build_field_pattern,
    read_splits,
)


@dataclass(frozen=True)
class DelimitedFiles:
    """Delimited files as splits, each with ``first_row_no`` and ``records``, an ``array<struct<row_no, fields>>``.

    Records are numbered from 1, and an empty line is a record with no fields. A non-UTF-8 file is a single split
    with null records. Values derived from specific records, such as a header, propagate to all splits of the file.
    """

    separator: str
    # Single-split files, with their parsed records.
    small: DataFrame
    # Split locations for the remaining files, or None if there are none.
    large: DataFrame | None

    @classmethod
    def of(cls, files_df: DataFrame, separator: str) -> Self:
        """Create an instance from a DataFrame with ``file_id``, ``payload`` and optionally ``payload_file``."""
        small_df, large_df = split_files_by_size(files_df)
        small_df = _parse_records(
            repartition_if_small(small_df, "file_id").withColumn(
                "first_row_no", F.lit(1)
            ),
            separator,
        )
        return cls(
            separator,
            small_df,
            None if large_df is None else plan_file_splits(large_df, separator),
        )

    def pieces(self) -> DataFrame:
        """Return one row per split."""
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self._read(self.large))
        )

    def with_earliest(self, name: str, value_expr: Column) -> Self:
        """Add each file's first non-null ``value_expr``. Later splits are read only if the first split yields null."""
        large_df = self.large
        is_first_split = F.col("first_row_no") == 1
        if large_df is not None:
            projection = ["file_id", "first_row_no", value_expr.alias(name)]
            first_splits_df = materialize(
                self._read(large_df.where(is_first_split)).select(projection),
                "file-tops",
            )
            later_splits_df = skew_join(
                large_df.where(~is_first_split),
                first_splits_df.where(F.isnull(name)).select("file_id"),
                "file_id",
            )
            candidates_df = first_splits_df.union(
                self._read(later_splits_df).select(projection)
            ).dropna()
            large_df = self._joined(
                candidates_df.groupBy("file_id").agg(
                    F.min_by(name, "first_row_no").alias(name)
                )
            )
        return replace(
            self, small=self.small.withColumn(name, value_expr), large=large_df
        )

    def with_map(
        self, name: str, map_expr: Column, max_row_column: str, *, last_wins: bool
    ) -> Self:
        """Add ``map_expr`` merged over the splits up to ``max_row_column``, keeping each key's first or last value."""
        large_df = self.large
        agg_fn = F.max_by if last_wins else F.min_by
        if large_df is not None:
            splits_df = self._read(
                large_df.where(F.col("first_row_no") <= F.col(max_row_column))
            )
            entries_df = splits_df.select(
                "file_id", "first_row_no", F.explode_outer(map_expr)
            ).dropna(subset="key")
            deduplicated_df = entries_df.groupBy("file_id", "key").agg(
                agg_fn("value", "first_row_no").alias("value")
            )
            merged_map = F.map_from_entries(
                F.collect_list(F.struct("key", "value"))
            ).alias(name)
            large_df = self._joined(deduplicated_df.groupBy("file_id").agg(merged_map))
        return replace(
            self, small=self.small.withColumn(name, map_expr), large=large_df
        )

    def _read(self, splits_df: DataFrame) -> DataFrame:
        return _parse_records(read_splits(splits_df), self.separator)

    def _joined(self, per_file_df: DataFrame) -> DataFrame:
        return materialize(
            skew_join(self.large, per_file_df, "file_id", "left"), "pieces"
        )


def is_utf8(payload: Column) -> Column:
    """Return whether the payload is valid UTF-8."""
    return F.is_valid_utf8(payload.cast("string"))


def read_records(files_df: DataFrame, separator: str) -> DataFrame:
    """Return ``(file_id, row_no, field_values)`` for each record, skipping empty lines."""
    records_df = (
        DelimitedFiles.of(files_df, separator)
        .pieces()
        .select("file_id", F.inline_outer("records"))
    )
    return records_df.where(F.array_size("fields") > 0).withColumnRenamed(
        "fields", "field_values"
    )


def _parse_records(splits_df: DataFrame, separator: str) -> DataFrame:
    payload = F.col("payload")
    first_row_no = F.col("first_row_no")
    text = payload.cast("string")
    text = F.when(
        first_row_no == 1, F.regexp_replace(text, r"^\x{FEFF}", "")
    ).otherwise(text)
    field_pattern = build_field_pattern(separator)
    separator_pattern = re.escape(separator)
    lines = F.regexp_extract_all(
        text,
        F.lit(
            rf"(?!\z)({field_pattern}(?:{separator_pattern}{field_pattern})*+)(?:\r\n|\r|\n|\z)"
        ),
        1,
    )
    records = F.transform(
        lines,
        lambda line, index: F.struct(
            (index + first_row_no).alias("row_no"),
            _fields(line, separator).alias("fields"),
        ),
    )
    return splits_df.withColumn("records", F.when(is_utf8(payload), records)).drop(
        "payload"
    )


def _fields(line: Column, separator: str) -> Column:
    separator_pattern = re.escape(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line),
        F.lit(f"{separator_pattern}({build_field_pattern(separator)})"),
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), F.transform(raw_fields, _unquote_field))
        .otherwise(F.split(line, separator_pattern))
    )


def _unquote_field(field: Column) -> Column:
    quoted_pattern = f'^"({INSIDE_QUOTES})"?'
    unescaped = replace_all(F.regexp_extract(field, quoted_pattern, 1), {'""': '"'})
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, quoted_pattern, "")),
    ).otherwise(field)
