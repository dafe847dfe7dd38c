"""Load files from a provider's drop folder into the video staging table in one job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import delivery, video_feed
from tallydock.operators.delivery import TARGET_KEY
from tallydock.operators.joins import fetch_payloads
from tallydock.operators.keys import with_surrogate_ids
from tallydock.plans.intake.folders import FolderIntakeRun
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.runtime.sizing import repartition_if_small
from tallydock.settings import RUN_DATE, VIDEO_LAYOUT, VideoLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables

# Deliveries to `video/<operator>` are that operator's weekly files.
_VIDEO_DESTINATION = "video/"


@releasing_scratch
def intake_to_vod_staging(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    run_date: date = RUN_DATE,
    layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Run folder intake, then validate and stage the files delivered to video destinations.

    Each delivery is validated independently. Valid ones are appended to ``staging`` and invalid ones to
    ``quarantine`` in the same commit as the ledger, so no file is marked as processed without being loaded.
    Returns each of this run's video deliveries with its validation error or its control totals.
    """
    tables = InputTables(spark, tables_dir)
    intake_run = FolderIntakeRun(tables, TableStore(spark, output_root), run_date)
    payloads = intake_run.files.select("file_id", "payload")
    with intake_run.store.commit() as commit:
        deliveries = _video_deliveries(intake_run.deliver(commit).rows)
        delivered_files = fetch_payloads(
            repartition_if_small(payloads, "file_id"), deliveries, ["file_id"]
        ).select(
            F.col("delivery_id").alias("file_id"),
            F.col("delivery_id").alias("batch_id"),
            F.substr("destination", F.lit(len(_VIDEO_DESTINATION) + 1)).alias("folder"),
            F.col("target_name").alias("file_name"),
            "payload",
        )
        feed = video_feed.check_files(
            delivered_files, tables["video_sources"], tables["calendar_days"], layout
        )

        def join_deliveries(df: DataFrame) -> DataFrame:
            return deliveries.join(
                df.withColumnRenamed("file_id", "delivery_id"), "delivery_id"
            ).drop("delivery_id")

        commit.append(
            "staging",
            join_deliveries(video_feed.staging_rows(feed.sound().lines, layout)),
        )
        validation_results = feed.verdicts.select(
            "file_id", "fault", "fault_row_no", *video_feed.CONTROL_TOTALS
        )
        delivery_results = commit.append(
            "video_deliveries", join_deliveries(validation_results)
        ).result()
        invalid_deliveries = delivery_results.where(F.col("fault").isNotNull()).drop(
            *video_feed.CONTROL_TOTALS
        )
        commit.append(
            "quarantine", fetch_payloads(payloads, invalid_deliveries, ["file_id"])
        )
    return delivery_results.drop("fault_row_no").withColumnRenamed(
        "titled_rows", "staged_rows"
    )


def _video_deliveries(manifest: DataFrame) -> DataFrame:
    """Return deliveries to video destinations, each with a surrogate id since one file can have several targets."""
    is_video = (F.col("status") == delivery.DELIVERED) & F.col(
        "destination"
    ).startswith(_VIDEO_DESTINATION)
    targets = manifest.where(is_video).select(*TARGET_KEY, "file_id").distinct()
    return materialize(
        with_surrogate_ids(targets, "delivery_id", TARGET_KEY), "video-deliveries"
    )
