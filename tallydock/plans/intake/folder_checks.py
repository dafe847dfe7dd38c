"""Dry runs and diagnostics for the drop folders. These jobs do not deliver any files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import clean_name
from tallydock.functions.name_weeks import WeekParser, folder_week, build_week_prefix
from tallydock.functions.payloads import build_fingerprint_columns
from tallydock.operators import folder_intake
from tallydock.operators.joins import skew_join
from tallydock.plans.intake.drive import ScannedDrive
from tallydock.plans.intake.folders import get_active_providers
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.settings import RUN_DATE
from tallydock.sinks.store import TableStore
from tallydock.sources.ledger import read_ledger_files
from tallydock.sources.tables import InputTables


def classify_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each drop file as new, known, unmatched or unwatched, as a dry run of folder intake."""
    return _classified(InputTables(spark, tables_dir)).select(
        "file_id", "provider", "clean_name", "verdict"
    )


def changed_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the files that a provider changed after ingestion, based on their checksum in the ledger."""
    changed_files = _classified(InputTables(spark, tables_dir)).where(
        folder_intake.is_changed()
    )
    return changed_files.select(
        "provider", "file_id", "clean_name", "ledger_checksum", "sha256"
    )


def drop_week_prefixes(
    spark: SparkSession, tables_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the reporting week parsed from each drop file's name, the matching rule and the resulting prefix."""
    files = (
        InputTables(spark, tables_dir)
        .files("drop")
        .withColumn("clean_name", clean_name("file_name"))
    )
    return files.withColumn("week", folder_week(F.col("clean_name"), run_date)).select(
        "file_id",
        "week.week_rule",
        "week.week_no",
        build_week_prefix(F.col("week"), run_date).alias("prefix"),
    )


def folder_run_summary(
    spark: SparkSession, tables_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize what a full folder intake would ingest and copy, per provider (including idle ones) and in total."""
    tables = InputTables(spark, tables_dir)
    new_files = find_new_drop_files(tables, folder_week, run_date, "size_bytes")
    return folder_intake.summarize(
        get_active_providers(tables),
        new_files,
        folder_intake.plan_copies(new_files, "size_bytes"),
    )


def duplicate_drop_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the drop files that duplicate an earlier payload, which a name-based ledger would ingest twice."""
    files = (
        InputTables(spark, tables_dir)
        .files("drop")
        .where(F.octet_length("payload") > 0)
    )
    fingerprints = materialize(
        files.withColumns(build_fingerprint_columns()).select(
            "sha256",
            "size_bytes",
            "file_id",
            "folder",
            clean_name("file_name").alias("clean_name"),
        ),
        "fingerprints",
    )
    checksum_groups = fingerprints.groupBy("sha256").agg(
        F.min(F.struct("file_id", "folder", "clean_name")).alias("original"),
        F.count("*").alias("group_size"),
    )
    return (
        skew_join(
            fingerprints, checksum_groups.where(F.col("group_size") > 1), "sha256"
        )
        .where(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_file_id"),
            "group_size",
            "sha256",
            "size_bytes",
            (F.col("folder") == F.col("original.folder")).alias("same_folder"),
            (F.col("clean_name") != F.col("original.clean_name")).alias("renamed"),
        )
    )


@releasing_scratch
def scan_provider_folders(
    spark: SparkSession,
    tables_dir: str,
    *,
    drive_root: str,
    output_root: str | None = None
) -> DataFrame:
    """Load the providers' folders under ``drive_root`` into the ``drop_files`` table.

    The scan includes hidden and empty files and is not recursive. Writes ``missing_folders``, lists all
    other errors in ``scan_problems``, and returns each file's size and checksum.
    """
    drive = ScannedDrive(TableStore(spark, output_root))
    drive.scan(InputTables(spark, tables_dir), drive_root)
    return drive.present()


def find_new_drop_files(
    tables: InputTables, week_parser: WeekParser, run_date: date, *extra_columns: str
) -> DataFrame:
    """Return the files that are new according to the providers' ledger files, with target names and destinations."""
    new_files = _classified(tables).where(F.col("verdict") == "new")
    named_files = folder_intake.with_target_name(new_files, week_parser, run_date)
    columns = (
        "provider",
        "file_id",
        "destinations",
        "clean_name",
        "week_rule",
        "target_name",
        *extra_columns,
    )
    return materialize(named_files.select(*columns), "new-files")


def _classified(tables: InputTables) -> DataFrame:
    """Return all drop files with their ``verdict``. Payloads are read only if a caller uses their fingerprint."""
    files = (
        tables.files("drop").withColumns(build_fingerprint_columns()).drop("payload")
    )
    return folder_intake.classify_files(
        files, get_active_providers(tables), read_ledger_files(tables.files("ledger"))
    )
