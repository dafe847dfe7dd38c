"""Parse and validate the manually maintained routing rules.

Rules are JSON documents, and each edit appends a new entry. An owner's *active* rule is its latest valid
entry, so a malformed edit falls back to the previous version instead of blocking ingestion.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# String fields are declared as variant, because the string type would silently accept any JSON value.
_FOLDER_RULE_SCHEMA = """struct<
    default_prefix: variant,
    patterns: array<struct<pattern: variant, prefix: variant>>,
    checksum_activated: boolean,
    requires_manual_config: boolean,
    paths: array<struct<source_path: variant, destination_folders: array<variant>>>
>"""
_MAIL_RULE_SCHEMA = "array<struct<pattern: variant, destination: variant>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def get_provider_rules(entries: DataFrame) -> DataFrame:
    """Return the active rule for each provider.

    Columns: ``provider, rule_id, default_prefix, checksum_activated``,
    ``patterns: array<struct<pattern, cadence>>`` and ``paths: array<struct<source_path, destinations>>``.
    """

    def to_pattern_struct(item: Column) -> Column:
        return F.struct(
            item["pattern"].alias("pattern"), item["prefix"].alias("cadence")
        )

    def to_path_struct(item: Column) -> Column:
        destinations = F.array_compact(
            F.coalesce(item["destination_folders"], F.array())
        )
        return F.struct(
            item["source_path"].alias("source_path"), destinations.alias("destinations")
        )

    return _get_latest_valid_rules(_parse_folder_entries(entries)).select(
        F.col("rule_owner").alias("provider"),
        "rule_id",
        "entry.default_prefix",
        F.coalesce("entry.checksum_activated", F.lit(False)).alias(
            "checksum_activated"
        ),
        F.transform(
            _filter_complete_items("entry.patterns", "pattern"), to_pattern_struct
        ).alias("patterns"),
        F.transform(
            _filter_complete_items("entry.paths", "source_path"), to_path_struct
        ).alias("paths"),
    )


def get_sender_rules(entries: DataFrame) -> DataFrame:
    """Return each sender's active rules: ``sender, rule_id, rules: array<struct<pattern, destination>>``."""
    return _get_latest_valid_rules(_parse_mail_entries(entries)).select(
        F.col("rule_owner").alias("sender"),
        "rule_id",
        _filter_complete_items("entry", "pattern", "destination").alias("rules"),
    )


def find_malformed_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Return the invalid ``folder`` or ``mail`` entries, with a ``reason`` of "null" or "malformed"."""
    parsed_df = {"folder": _parse_folder_entries, "mail": _parse_mail_entries}[kind](
        entries
    )
    reason = F.when(F.col("rule_json").isNull(), "null").otherwise("malformed")
    return parsed_df.where(F.col("entry").isNull()).select(
        "rule_id", "rule_owner", "rule_json", reason.alias("reason")
    )


def _parse_folder_entries(entries: DataFrame) -> DataFrame:
    def has_valid_types(entry: Column) -> Column:
        patterns = entry["patterns"]
        paths = entry["paths"]
        destinations = F.flatten(F.array_compact(paths["destination_folders"]))
        default_prefix = F.array(entry["default_prefix"])
        return _all_strings_or_null(
            default_prefix,
            patterns["pattern"],
            patterns["prefix"],
            paths["source_path"],
            destinations,
        )

    return _parse_entries(entries, "folder", _FOLDER_RULE_SCHEMA, has_valid_types)


def _parse_mail_entries(entries: DataFrame) -> DataFrame:
    def has_valid_types(entry: Column) -> Column:
        return F.forall(entry, F.isnotnull) & _all_strings_or_null(
            entry["pattern"], entry["destination"]
        )

    return _parse_entries(entries, "mail", _MAIL_RULE_SCHEMA, has_valid_types)


def _parse_entries(
    entries: DataFrame, kind: str, schema: str, validator: Callable[[Column], Column]
) -> DataFrame:
    """Parse entries of one kind into ``entry``, which is null unless the JSON passes the schema and validator."""
    # The parser stops after the first value, so append a sentinel field to detect trailing content.
    wrapped_json = F.concat(F.lit('{"entry":'), "rule_json", F.lit(',"closed":true}'))
    document = F.from_json(
        wrapped_json,
        f"entry {schema}, closed boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    entry = F.col("entry")
    is_valid = F.col("closed") & F.col("damage").isNull() & validator(entry)
    return (
        entries.where(F.col("rule_kind") == kind)
        .select("*", F.inline(F.array(document)))
        .withColumn(
            "entry", F.when(is_valid, entry.cast(schema.replace("variant", "string")))
        )
    )


def _all_strings_or_null(*arrays: Column) -> Column:
    values = F.array_compact(F.flatten(F.array_compact(F.array(*arrays))))
    return F.forall(
        values, lambda value: F.schema_of_variant(value).isin("STRING", "VOID")
    )


def _get_latest_valid_rules(parsed_df: DataFrame) -> DataFrame:
    aggregations = [
        F.max("rule_id").alias("rule_id"),
        F.max_by("entry", "rule_id").alias("entry"),
    ]
    return (
        parsed_df.where(F.col("entry").isNotNull())
        .groupBy("rule_owner")
        .agg(*aggregations)
    )


def _filter_complete_items(array_column: str, *required_fields: str) -> Column:
    """Keep the array elements whose required fields are all non-null. A null array becomes empty."""
    complete_items = F.filter(
        array_column,
        lambda item: F.forall(
            F.array(*(item[name] for name in required_fields)), F.isnotnull
        ),
    )
    return F.coalesce(complete_items, F.array())
