"""Read filesystem folders into a DataFrame of files.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, fails on
a missing folder and takes its paths from a list rather than a DataFrame. This module lists and reads
on the executors instead. Folders can change during a scan, so failures become rows with a ``problem``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import semi_join_keys
from tallydock.runtime.filesystem import SharedFolder, StorageError, is_plain_name
from tallydock.runtime.sizing import repartition_by_cost
from tallydock.runtime.tasks import flat_map
from tallydock.sources.payloads import (
    CONTENT_SCHEMA,
    NO_CONTENT,
    store_payload,
    get_range_bytes,
)

MISSING_FOLDER = "missing_folder"
# Table where jobs write the `select_scan_problems` output for their latest scan.
SCAN_PROBLEMS = "scan_problems"

# A file modified within this many seconds is treated as still being written. Defaults to 0.
SETTLE_SETTING = "spark.tallydock.settleSeconds"

LISTING_SCHEMA = (
    "file_name string, size_bytes bigint, modified_at bigint, problem string"
)
PATH_COLUMNS = ["folder", "file_name"]
# A file's content is assumed to be unchanged if all of these columns match.
VERSION_COLUMNS = [*PATH_COLUMNS, "size_bytes", "modified_at"]

_CHANGING_FILE = "changing_file"
_FOLDERS_PER_TASK = 64
_BYTES_PER_TASK = 64 * 2**20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**16


def load_folder_config(
    spark: SparkSession, source: DataFrame | str, *settings: str
) -> DataFrame:
    """Load one row per ``folder`` with the given settings, from a DataFrame or a CSV file with a header.

    Missing setting columns are null, except that ``position`` defaults to line order for a CSV file. Duplicate
    folders are deduplicated by keeping the row whose settings sort first.
    """
    if isinstance(source, str):
        source = spark.read.csv(source, header=True, escape='"', multiLine=True)
        has_position = "position" in source.columns
        position = (
            F.col("position").cast("bigint")
            if has_position
            else F.monotonically_increasing_id()
        )
        source = source.withColumn("position", position)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in settings
        if name not in source.columns
    }
    by_folder = (
        source.withColumns(missing_columns).dropna(subset="folder").groupBy("folder")
    )
    return by_folder.agg(F.min(F.struct("folder", *settings)).alias("first")).select(
        "first.*"
    )


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List each ``folder`` non-recursively as ``(folder, file_name, size_bytes, modified_at, problem)`` rows.

    A folder that does not exist under the root, or cannot be listed, yields a row with a null file name.
    """
    listing_df = _flat_map_paths(
        partition_folders(folders_df), ["folder"], folder_entries, root, LISTING_SCHEMA
    )
    return with_modified_timestamps(listing_df)


def with_modified_timestamps(entries_df: DataFrame) -> DataFrame:
    """Convert `folder_entries` modification times to timestamps and flag files that may still be being written."""
    listing_df = entries_df.withColumn("modified_at", F.timestamp_micros("modified_at"))
    if not (
        settle_seconds := int(entries_df.sparkSession.conf.get(SETTLE_SETTING, "0"))
    ):
        return listing_df
    is_recent = F.timestamp_diff(
        "SECOND", "modified_at", F.current_timestamp()
    ).between(-settle_seconds, settle_seconds)
    return listing_df.withColumn(
        "problem", F.coalesce("problem", F.when(is_recent, _CHANGING_FILE))
    )


def partition_folders(folders_df: DataFrame) -> DataFrame:
    """Deduplicate the ``folder`` values and repartition them into one batch per listing task."""
    return repartition_by_cost(
        folders_df.select("folder").dropna().distinct(),
        F.lit(1 / _FOLDERS_PER_TASK),
        "folder",
    )


def get_latest_versions(
    ingested_df: DataFrame, listing_df: DataFrame, *columns: str
) -> DataFrame:
    """For each path in a materialized listing, return ``columns`` from its ingested row with the highest ``file_id``.

    Files that are no longer listed are filtered out during the scan, so a long history does not increase the shuffle.
    """
    matched_df = semi_join_keys(
        ingested_df.select(*PATH_COLUMNS, "file_id", *columns), listing_df, PATH_COLUMNS
    )
    return (
        matched_df.groupBy(PATH_COLUMNS)
        .agg(F.max_by(F.struct(*columns), "file_id").alias("latest"))
        .select(*PATH_COLUMNS, "latest.*")
    )


def find_changed_files(listing_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return files in a materialized listing that are new or whose `VERSION_COLUMNS` changed since last ingested."""
    return listing_df.where(has_no_problem()).join(
        get_latest_versions(ingested_df, listing_df, "size_bytes", "modified_at"),
        VERSION_COLUMNS,
        "anti",
    )


def read_listed_files(listing_df: DataFrame, root: str, keep_in: str) -> DataFrame:
    """Read the files in a materialized listing, adding the `CONTENT_SCHEMA` columns or a ``problem`` on failure.

    Work is distributed per file, regardless of folder size. A file larger than the range size is hashed while being
    streamed to a copy under ``keep_in``, so there is no size limit and downstream steps see exactly the hashed bytes.
    A file whose size no longer matches the listing is still being written and is deferred to the next run.
    """
    files_df = repartition_by_cost(
        listing_df.where(has_no_problem()).drop("problem"),
        estimate_read_cost(F.col("size_bytes")),
        *PATH_COLUMNS,
    )
    read_file = partial(
        _read_file_content, keep_in, get_range_bytes(listing_df.sparkSession)
    )
    files_df = files_df.withColumnRenamed("size_bytes", "listed_bytes")
    problem = F.coalesce(
        "problem", F.when(F.col("size_bytes") != F.col("listed_bytes"), _CHANGING_FILE)
    )
    contents_df = _flat_map_paths(
        files_df, PATH_COLUMNS, read_file, root, f"{CONTENT_SCHEMA}, problem string"
    )
    return contents_df.withColumn("problem", problem).drop("listed_bytes")


def estimate_read_cost(size_bytes: Column) -> Column:
    """Estimate the cost of reading ``size_bytes`` from one file, as a fraction of a task."""
    return (size_bytes + _FILE_OPEN_COST_BYTES) / _BYTES_PER_TASK


def classify_read_error(error: StorageError) -> str:
    """Return the ``problem`` code for a listed file that could not be read."""
    return (
        "vanished_file"
        if isinstance(error.__cause__, FileNotFoundError)
        else "unreadable_file"
    )


def has_no_problem() -> Column:
    """Return whether a row is a file that was listed or read successfully."""
    return F.col("problem").isNull()


def select_scan_problems(*dfs: DataFrame) -> DataFrame:
    """Return ``(folder, file_name, problem)`` for every listing or read failure."""
    problem_dfs = (
        df.where(~has_no_problem()).select(*PATH_COLUMNS, "problem") for df in dfs
    )
    return reduce(lambda acc, df: acc.union(df), problem_dfs)


def _flat_map_paths(
    df: DataFrame,
    path_columns: list[str],
    func: Callable[..., Iterable[tuple]],
    root: str,
    returns: str,
) -> DataFrame:
    drive = SharedFolder(root)
    return flat_map(
        df,
        partial(func, drive),
        arguments=path_columns,
        keep=df.columns,
        returns=returns,
        threads=drive.threads,
    )


def folder_entries(drive: SharedFolder, folder: str) -> Iterator[tuple]:
    """Yield one folder's `list_folders` rows on an executor, with times in microseconds. ``.`` denotes the root."""
    try:
        if folder != "." and not all(map(is_plain_name, folder.split("/"))):
            raise FileNotFoundError(folder)
        for name, size, modified_ns in drive.list_files(folder):
            sanitized_name = name.encode(errors="replace").decode()
            yield sanitized_name, size, modified_ns // 1000, (
                None if sanitized_name == name else "unreadable_file"
            )
    except (FileNotFoundError, NotADirectoryError):
        yield None, None, None, MISSING_FOLDER
    except OSError:
        yield None, None, None, "unreadable_folder"


def _read_file_content(
    keep_in: str, room: int, drive: SharedFolder, folder: str, file_name: str
) -> list[tuple]:
    try:
        with drive.open(folder, file_name) as file:
            return [(*store_payload(file, room, keep_in), None)]
    except StorageError as error:
        return [(*NO_CONTENT, classify_read_error(error))]
