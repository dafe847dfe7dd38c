"""Header detection and field-to-column mapping for provider files.

These functions operate on the ``records`` array of each file chunk, so layouts can vary per file without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import lookup_value, trimmed
from tallydock.sources.delimited import DelimitedFiles


def find_first_record(predicate: Callable[[Column], Column]) -> Column:
    """Return the first of a chunk's ``records`` that satisfies the predicate. Later records are not evaluated."""
    return F.aggregate(
        "records",
        F.lit(None).cast("struct<row_no: int, fields: array<string>>"),
        lambda acc, record: F.coalesce(acc, F.when(predicate(record), record)),
    )


def normalize_heading(text: Column) -> Column:
    """Trim and uppercase a heading for comparison."""
    return F.upper(trimmed(text))


def with_header_bindings(
    files: DelimitedFiles, headings: Mapping[str, Sequence[str]], *, last_wins: bool
) -> DataFrame:
    """Return the file chunks with ``bindings``, a map from each matched field to its ``struct(col_no, heading)``.

    Records 1 through ``header_row_no`` are searched in row-major order. The map is null if the file has no header.
    """
    field_by_heading = {
        heading: field for field, aliases in headings.items() for heading in aliases
    }

    def build_entry(text: Column, col_no: Column) -> Column:
        binding = F.struct(col_no.alias("col_no"), text.alias("heading"))
        return F.struct(
            lookup_value(normalize_heading(text), field_by_heading).alias("field"),
            binding.alias("binding"),
        )

    def put_if_absent(acc: Column, entry: Column) -> Column:
        updated = F.map_concat(acc, F.create_map(entry["field"], entry["binding"]))
        return F.when(~F.map_contains_key(acc, entry["field"]), updated).otherwise(acc)

    header_records = F.slice("records", 1, _header_position())
    entries = F.flatten(
        F.transform(
            header_records, lambda record: F.transform(record["fields"], build_entry)
        )
    )
    empty_bindings = F.create_map().cast(
        "map<string, struct<col_no: int, heading: string>>"
    )
    ordered_entries = F.reverse(entries) if last_wins else entries
    bindings = F.aggregate(ordered_entries, empty_bindings, put_if_absent)
    return files.with_map(
        "bindings", bindings, "header_row_no", last_wins=last_wins
    ).pieces()


def detect_layout_error(field_count: int) -> Column:
    """Return a file's layout error, ``unreadable`` or ``missing_header``, or null if ``bindings`` covers all fields."""
    has_all_fields = (F.size("bindings") == field_count).eqNullSafe(True)
    return F.when(F.col("records").isNull(), "unreadable").when(
        ~has_all_fields, "missing_header"
    )


def field_positions(fields: Sequence[str]) -> Column:
    """Return a struct of the fields' column indexes, to attach to each of the file's records."""
    return F.struct(
        *(F.col(f"bindings.{field}.col_no").alias(field) for field in fields)
    )


def explode_records_from_header(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with ``row_no`` and ``fields``, starting at the header.

    A file with a ``layout_fault`` yields a single row in which both are null.
    """
    is_valid = F.col("layout_fault").isNull()
    records_from_header = F.slice(
        "records", F.greatest(_header_position(), F.lit(1)), F.array_size("records")
    )
    records = chunks.select("*", F.inline_outer(F.when(is_valid, records_from_header)))
    return records.where(
        F.col("row_no").isNotNull() | (~is_valid & (F.col("first_row_no") == 1))
    )


def get_field_text(col_no: Column) -> Column:
    """Return the trimmed field at ``col_no``, or an empty string if the record has too few fields."""
    return F.coalesce(trimmed(F.get("fields", col_no)), F.lit(""))


def list_bindings(chunks: DataFrame, field_names: Mapping[str, str]) -> DataFrame:
    """Return one row per file and field, matched or not. ``field_names`` maps each field to its display name."""
    entries = [
        F.struct(
            F.lit(name).alias("field_name"), F.col(f"bindings.{field}").alias("binding")
        )
        for field, name in field_names.items()
    ]
    exploded = chunks.where(F.col("first_row_no") == 1).select(
        "file_id", "header_row_no", F.inline(F.array(entries))
    )
    return exploded.select("file_id", "field_name", "header_row_no", "binding.*")


def _header_position() -> Column:
    """Return the header's 1-based index in a chunk's ``records``; less than 1 if it is in an earlier chunk."""
    return F.col("header_row_no") - F.col("first_row_no") + 1
