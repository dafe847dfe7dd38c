"""End-to-end weekly operator load from source folders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import format_run_timestamp
from tallydock.functions.numbers import coalesce_to_zero
from tallydock.operators import video_feed
from tallydock.operators.joins import semi_join_recent
from tallydock.operators.video_star import MEASURES
from tallydock.plans.pickup import FilePickup, read_archived_files
from tallydock.plans.video.load import restate, stage
from tallydock.plans.video.warehouse import VideoWarehouse
from tallydock.runtime.scratch import releasing_scratch
from tallydock.settings import RUN_TIME, VIDEO_LAYOUT, VideoLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import SCAN_PROBLEMS, load_folder_config
from tallydock.sources.tables import InputTables

_FILE_NAME_PATTERN = r"(?i)\.csv\z"


@releasing_scratch
def load_operator_folders(
    spark: SparkSession,
    tables_dir: str,
    *,
    drive_root: str,
    folders: DataFrame | str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Ingest, validate and stage weekly operator files, overwrite their weeks in the warehouse, and archive them.

    ``folders`` is a DataFrame or CSV file listing each ``folder`` under ``drive_root``, its ``operator`` (defaults
    to the folder) and its ``position`` (in a CSV file, defaults to the line number). Files are ordered by position,
    then name. Each folder is one batch and stops at its first invalid file. If several loaded files cover the same
    week, the last one takes precedence.

    Each file is processed once, even if it is not loaded; rewrite it to have it reprocessed. A single commit
    publishes the tables of `load_vod_week` and `merge_vod_staging`, plus ``archived_files``, which records each
    file's location in ``archive/``. ``scan_problems`` lists missing folders.

    Returns the files processed by this run, with the count and measure totals of their facts in the warehouse.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    warehouse = VideoWarehouse(tables, store)
    processed_files = read_archived_files(store).limit(0)
    folder_config = load_folder_config(spark, folders, "position", "operator")
    folder_config = folder_config.select(
        "folder", F.coalesce("operator", "folder").alias("owner"), "position"
    )
    pickup = FilePickup(
        store,
        drive_root,
        folder_config,
        _FILE_NAME_PATTERN,
        order=["position", "owner", "folder"],
    )
    if not pickup.is_idle():
        feed = video_feed.check_files(
            pickup.files, tables["video_sources"], tables["calendar_days"], layout
        )
        archive_name = F.concat(
            F.lit(f"{format_run_timestamp(run_time)}_"), "file_name"
        )
        with store.commit() as commit:
            stage(commit, feed, layout)
            restate(commit, warehouse, feed, layout, refill=True)
            processed_files = pickup.archive(
                commit, feed.verdicts, "loaded", archive_name, run_time
            )
    store.update(SCAN_PROBLEMS, pickup.problems)

    sums = (F.sum(measure).alias(measure) for measure in MEASURES)
    facts = semi_join_recent(warehouse.traced_facts(), processed_files, "file_id")
    return processed_files.join(
        facts.groupBy("file_id").agg(F.count("*").alias("facts"), *sums),
        "file_id",
        "left",
    ).select(
        "folder",
        F.col("owner").alias("operator"),
        "file_name",
        "fault",
        "status",
        F.coalesce("facts", F.lit(0)).alias("live_facts"),
        *(coalesce_to_zero(measure).alias(measure) for measure in MEASURES),
    )
