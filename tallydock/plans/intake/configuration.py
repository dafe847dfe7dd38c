"""Read the intake routing rules and ledgers as flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.sinks.store import TableStore
from tallydock.sources.ledger import read_ledger_files
from tallydock.sources.rules import (
    find_malformed_entries,
    get_provider_rules,
    get_sender_rules,
)
from tallydock.sources.tables import InputTables


def read_provider_rules(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Return the active rules, one row per provider, source folder and destination, and write ``malformed_rules``."""
    entries = InputTables(spark, tables_dir)["intake_rules"]
    with TableStore(spark, output_root).commit() as commit:
        commit.replace("malformed_rules", find_malformed_entries(entries, "folder"))
    return (
        get_provider_rules(entries)
        .select("*", F.inline_outer("paths"))
        .select(
            "provider",
            "source_path",
            F.explode_outer("destinations").alias("destination"),
            "rule_id",
            "default_prefix",
            "checksum_activated",
            F.col("patterns.pattern").alias("patterns"),
            F.transform(
                "patterns.cadence", lambda cadence: F.coalesce(cadence, F.lit(""))
            ).alias("pattern_cadences"),
        )
        .distinct()
    )


def read_sender_rules(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Return one row per sender and active mail rule, and write ``malformed_rules``."""
    entries = InputTables(spark, tables_dir)["intake_rules"]
    with TableStore(spark, output_root).commit() as commit:
        commit.replace("malformed_rules", find_malformed_entries(entries, "mail"))
    rules = get_sender_rules(entries).select(
        "*", F.posexplode("rules").alias("index", "rule")
    )
    return rules.select(
        "sender", (F.col("index") + 1).alias("rule_no"), "rule_id", "rule.*"
    )


def read_intake_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest entry for each file name across all providers' ledger files."""
    return read_ledger_files(InputTables(spark, tables_dir).files("ledger"))
