"""Archive provider files after a load, under timestamped paths that reflect their batch status.

``archive`` is a table of payloads, so files whose new names collide are all retained, and
``archive_manifest`` maps original names to new ones. Each file is archived only once. Both jobs
return the full manifest stored under their output root.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import format_run_timestamp, build_timestamped_name
from tallydock.operators import retail_feed, video_feed
from tallydock.operators.batches import with_archive_paths, with_batch_status
from tallydock.operators.joins import fetch_payloads
from tallydock.runtime.scratch import materialize
from tallydock.settings import (
    RETAIL_LAYOUT,
    RUN_TIME,
    VIDEO_LAYOUT,
    RetailLayout,
    VideoLayout,
)
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables


def archive_retail_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    layout: RetailLayout = RETAIL_LAYOUT,
) -> DataFrame:
    """Archive retail files: successful batches under ``Loaded``, failed batches under ``error``."""
    tables = InputTables(spark, tables_dir)
    files = tables.files("retail")
    statuses = with_batch_status(
        retail_feed.validate(files, tables["calendar_days"], layout)
    )
    archive_name = build_timestamped_name(F.col("file_name"), run_time)
    return _archive_files(
        files,
        with_archive_paths(statuses, "Loaded", archive_name, archive_name),
        TableStore(spark, output_root),
    )


def archive_vod_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Archive operator files: successful batches under ``loaded`` with a timestamp prefix, failed ones under ``error``."""
    tables = InputTables(spark, tables_dir)
    files = tables.files("video")
    statuses = with_batch_status(
        video_feed.validate(
            files, tables["video_sources"], tables["calendar_days"], layout
        )
    )
    loaded_name = F.concat(F.lit(f"{format_run_timestamp(run_time)}_"), "file_name")
    paths = with_archive_paths(
        statuses,
        "loaded",
        loaded_name,
        build_timestamped_name(F.col("file_name"), run_time),
    )
    return _archive_files(files, paths, TableStore(spark, output_root))


def _archive_files(files: DataFrame, paths: DataFrame, store: TableStore) -> DataFrame:
    paths = paths.select(
        "file_id", "folder", "file_name", "archive_folder", "archive_name"
    )
    pending = materialize(
        paths.join(store.read("archive_manifest", "file_id bigint"), "file_id", "anti"),
        "places",
    )
    payloads = fetch_payloads(files.select("file_id", "payload"), pending, ["file_id"])
    with store.commit() as commit:
        archive_future = commit.append(
            "archive",
            payloads.withColumn("size_bytes", F.octet_length("payload").cast("bigint")),
        )
        manifest = archive_future.result().drop("payload")
        commit.append("archive_manifest", manifest)
    return store.read("archive_manifest", manifest.schema).drop("folder", "file_name")
