"""Detect new files in drop folders and route them to destinations, based on file names alone."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.file_names import clean_name
from tallydock.functions.name_weeks import (
    WeekParser,
    build_cadence_prefix,
    build_week_prefix,
)
from tallydock.operators.delivery import FAILED
from tallydock.operators.joins import skew_join
from tallydock.sources.folders import MISSING_FOLDER
from tallydock.sources.ledger import ENTRY_KEY

_SUMMARY_COUNTS = ("new_files", "copies", "copied_bytes")


def with_ledger_flag(providers: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Add ``has_ledger``. Nothing is ingested for a provider without a ledger, since every file would look new."""
    ledger_flags = ledger_files.select(
        F.col("folder").alias("provider"), F.lit(True).alias("has_ledger")
    ).distinct()
    return providers.join(ledger_flags, "provider", "left").fillna(False, "has_ledger")


def get_watched_folders(providers: DataFrame) -> DataFrame:
    """Return one row per provider and ``folder``, with the distinct ``destinations`` configured for that folder."""
    folders = providers.withColumn(
        "folder", F.explode(F.array_distinct("paths.source_path"))
    )
    folder_paths = F.filter(
        "paths", lambda path: path["source_path"] == F.col("folder")
    )
    return folders.withColumn(
        "destinations", F.array_distinct(F.flatten(folder_paths["destinations"]))
    ).drop("paths")


def classify_files(
    files: DataFrame, providers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per file and provider watching it, with a ``verdict``.

    The verdict is unwatched, no_ledger, no_pattern, known or new. Rows also include the provider's
    settings, ``clean_name``, the first ``matched`` pattern and the ``ledger_checksum``.
    """
    return with_verdict(with_watching_providers(files, providers), ledger)


def with_watching_providers(files: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the ledger lookup keys, each file's ``clean_name`` and providers (first step of `classify_files`)."""
    return files.withColumn("clean_name", clean_name("file_name")).join(
        get_watched_folders(providers), "folder", "left"
    )


def with_verdict(provider_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match files against the patterns and the ledger, and add ``verdict`` (second step of `classify_files`)."""
    name = F.col("clean_name")
    ledger_entries = ledger.select(
        "provider",
        F.col("entry_name").alias("clean_name"),
        F.col("checksum").alias("ledger_checksum"),
        F.lit(True).alias("is_known"),
    )
    verdict = (
        F.when(F.col("provider").isNull(), "unwatched")
        .when(~F.col("has_ledger"), "no_ledger")
        .when((F.size("patterns") > 0) & F.col("matched").isNull(), "no_pattern")
        .when(F.col("is_known"), "known")
        .otherwise("new")
    )
    return (
        provider_files.withColumn(
            "matched",
            F.get(F.filter("patterns", lambda item: name.contains(item["pattern"])), 0),
        )
        .transform(skew_join, ledger_entries, ["provider", "clean_name"], "left")
        .withColumn("verdict", verdict)
        .drop("patterns", "is_known")
    )


def is_changed() -> Column:
    """Return whether a classified file is known, has checksums enabled, and its ``sha256`` differs from the ledger."""
    checksum_differs = ~F.col("sha256").eqNullSafe(F.col("ledger_checksum"))
    return (
        (F.col("verdict") == "known") & F.col("checksum_activated") & checksum_differs
    )


def get_unchecked_known_files(
    classified_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the known files with checksums enabled that are newer than their ledger entry's ``file_id`` watermark.

    Once a correction is recorded, all other files with that name differ from the ledger and must not be re-ingested.
    """
    watermarks = ledger.select(
        "provider",
        F.col("entry_name").alias("clean_name"),
        F.col("file_id").alias("judged"),
    )
    known_files = classified_files.where(
        (F.col("verdict") == "known") & F.col("checksum_activated")
    )
    known_files = skew_join(known_files, watermarks, ["provider", "clean_name"])
    return known_files.where(
        F.coalesce(F.col("file_id") > F.col("judged"), F.lit(True))
    ).drop("judged")


def with_target_name(
    files: DataFrame, parse_week: WeekParser, run_date: date
) -> DataFrame:
    """Add ``week_rule`` and ``target_name`` to classified files.

    A name without a week falls back to the provider's cadence. If that is ``Undefined``, the matched pattern's
    cadence is used, or else no prefix. An unknown cadence gives a null target name, which rejects the file.
    """
    week = F.col("week")
    default_prefix = F.col("default_prefix")
    use_pattern_cadence = default_prefix == "Undefined"
    cadence = F.when(use_pattern_cadence, F.col("matched.cadence")).otherwise(
        default_prefix
    )
    prefix = F.coalesce(
        build_week_prefix(week, run_date),
        build_cadence_prefix(cadence, run_date),
        F.when(use_pattern_cadence, ""),
    )
    return (
        files.withColumn("week", parse_week(F.col("clean_name"), run_date))
        .withColumn("week_rule", F.coalesce(week["week_rule"], F.lit("cadence")))
        .withColumn("target_name", F.concat(prefix, "clean_name"))
        .drop("week")
    )


def plan_copies(named_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per provider, accepted file and destination."""
    return named_files.where(F.col("target_name").isNotNull()).select(
        "provider",
        "file_id",
        F.explode("destinations").alias("destination"),
        "clean_name",
        "week_rule",
        "target_name",
        *extra_columns,
    )


def ledger_additions(manifest: DataFrame) -> DataFrame:
    """Build ledger entries from a manifest. Names with a failed copy are excluded so that they are retried."""
    checksum = F.when(F.col("checksum_activated"), F.col("sha256"))
    entries = (
        manifest.withColumnRenamed("clean_name", "entry_name")
        .groupBy(ENTRY_KEY)
        .agg(
            F.max_by(checksum, "file_id").alias("checksum"),
            F.max("file_id").alias("file_id"),
            F.bool_and(F.col("status") != FAILED).alias("is_complete"),
        )
    )
    return entries.where("is_complete").drop("is_complete")


def find_empty_folders(providers: DataFrame, files: DataFrame) -> DataFrame:
    """Return a scan problem per watched folder with no files, as a file table cannot tell empty from missing."""
    empty_folders = (
        get_watched_folders(providers)
        .select("folder")
        .subtract(files.select("folder").distinct())
    )
    return empty_folders.withColumns(
        {"file_name": F.lit(None).cast("string"), "problem": F.lit(MISSING_FOLDER)}
    )


def problems(
    providers: DataFrame, scan_problems: DataFrame, named_files: DataFrame
) -> DataFrame:
    """Return the problems that need manual review, as ``(provider, problem, folder, file_name, file_id)``."""

    def build_report(
        df: DataFrame, problem: Column | str, *detail_columns: str
    ) -> DataFrame:
        return df.select("provider", F.lit(problem).alias("problem"), *detail_columns)

    provider_scan_problems = skew_join(
        scan_problems, get_watched_folders(providers), "folder"
    )
    routing_problem = F.when(F.col("target_name").isNull(), "unknown_cadence").when(
        F.size("destinations") == 0, "no_destination"
    )
    reports = (
        build_report(providers.where(~F.col("has_ledger")), "missing_ledger"),
        build_report(provider_scan_problems, F.col("problem"), "folder", "file_name"),
        build_report(
            named_files.where(routing_problem.isNotNull()),
            routing_problem,
            "folder",
            "file_name",
            "file_id",
        ),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def summarize(
    providers: DataFrame, named_files: DataFrame, copies: DataFrame
) -> DataFrame:
    """Summarize each provider, even idle ones, plus a total row with a null provider. Copies need ``size_bytes``."""
    one = F.lit(1)
    copy_metrics = copies.select(
        "provider",
        one.alias("copies"),
        F.col("size_bytes").alias("copied_bytes"),
        "destination",
    )
    metrics = (
        providers.select("provider", "has_ledger")
        .unionByName(
            named_files.select("provider", one.alias("new_files")),
            allowMissingColumns=True,
        )
        .unionByName(copy_metrics, allowMissingColumns=True)
    )
    counts = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _SUMMARY_COUNTS]
    # collect_set is safe here: a provider's destinations are bounded by its own rules.
    destinations = F.sort_array(F.collect_set("destination")).alias("destinations")
    per_provider = metrics.groupBy("provider").agg(
        F.max("has_ledger").alias("has_ledger"), *counts, destinations
    )
    return per_provider.unionByName(metrics.agg(*counts), allowMissingColumns=True)
