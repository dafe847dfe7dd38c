"""Status tracking for the files in an upload batch. A batch stops at its first invalid file."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import fetch_payloads, skew_join
from tallydock.operators.ordered import with_running
from tallydock.runtime.sizing import with_join_hint
from tallydock.sources.payloads import get_payload_columns

DONE, ERR, TODO = "DONE", "ERR", "TODO"

# Columns that identify the file a row belongs to.
FILE_COLUMNS = ("file_id", "batch_id", "folder", "file_name")


class CheckedFeed(NamedTuple):
    """Validated provider files: one validation result per file, plus the lines of all files."""

    verdicts: DataFrame
    lines: DataFrame

    def sound(self) -> "CheckedFeed":
        """Filter to valid files, regardless of the other files in their batch."""
        return self.only(self.verdicts.where(F.col("fault").isNull()))

    def loadable(self) -> "CheckedFeed":
        """Filter to valid files that are not preceded by an invalid file in their batch."""
        return self.only(self.verdicts.where(F.col("status") == DONE))

    def only(self, file_results: DataFrame) -> "CheckedFeed":
        """Filter to the files in the given materialized validation results."""
        return CheckedFeed(
            file_results,
            self.lines.join(
                with_join_hint(file_results.select("file_id")), "file_id", "semi"
            ),
        )


def with_batch_status(file_results: DataFrame) -> DataFrame:
    """Add ``stop_file_id``, the batch's first invalid file, and the ``status`` derived from it."""
    first_failures = (
        file_results.where(F.col("fault").isNotNull())
        .groupBy("batch_id")
        .agg(F.min("file_id").alias("stop_file_id"))
    )
    file_id = F.col("file_id")
    stop_file_id = F.col("stop_file_id")
    status = (
        F.when(file_id == stop_file_id, ERR)
        .when(file_id > stop_file_id, TODO)
        .otherwise(DONE)
    )
    return skew_join(file_results, first_failures, "batch_id", "left").withColumn(
        "status", status
    )


def with_run_numbers(file_results: DataFrame) -> DataFrame:
    """Add ``run_no``, the run that processes the file, assuming each run removes the invalid file that stopped it."""
    is_invalid = F.col("fault").isNotNull().cast("bigint")
    with_error_count = with_running(
        file_results,
        "run_no",
        F.sum,
        is_invalid,
        group=["batch_id"],
        position="file_id",
    )
    return with_error_count.withColumn(
        "run_no", (F.col("run_no") - is_invalid + 1).cast("int")
    )


def get_rejected_files(file_results: DataFrame) -> DataFrame:
    """Return each invalid file with its rejection reason and first failing row number, if any."""
    return file_results.where(F.col("fault").isNotNull()).select(
        *FILE_COLUMNS,
        F.col("fault_row_no").alias("row_no"),
        F.col("fault").alias("reason")
    )


def get_quarantined_files(file_results: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rejected files with their original name and payload, so they can be repaired or sent back.

    ``file_results`` must be materialized. See `get_rejected_files`.
    """
    originals = files.select("file_id", "file_name", *get_payload_columns(files))
    return fetch_payloads(
        originals, get_rejected_files(file_results).drop("file_name"), ["file_id"]
    )


def with_archive_paths(
    file_results: DataFrame,
    loaded_folder: str,
    loaded_name: Column,
    timestamped_name: Column,
) -> DataFrame:
    """Add each file's archive folder and name. All files of a stopped batch go to ``error`` with a status prefix."""
    is_stopped = F.col("stop_file_id").isNotNull()
    return file_results.withColumns(
        {
            "archive_folder": F.concat_ws(
                "/", "folder", F.when(is_stopped, "error").otherwise(loaded_folder)
            ),
            "archive_name": F.when(
                is_stopped, F.concat_ws("_", "status", timestamped_name)
            ).otherwise(loaded_name),
        }
    )
