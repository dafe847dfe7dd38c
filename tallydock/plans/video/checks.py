"""Pre-load checks for the operators' video files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, coalesce_to_zero
from tallydock.functions.text import folded
from tallydock.operators import batches, video_feed
from tallydock.operators.near_match import nearest_within_one_edit
from tallydock.operators.video_feed import WEEK_SLICE
from tallydock.operators.video_merge import get_replaced_facts
from tallydock.plans.video.load import check_video_area
from tallydock.runtime.scratch import materialize
from tallydock.settings import VIDEO_LAYOUT, VideoLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables


def validate_vod_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Validate every weekly file, report its weeks, sources and control totals, and write the ``rejects`` table."""
    tables = InputTables(spark, tables_dir)
    validation_results = video_feed.validate(
        tables.files("video"), tables["video_sources"], tables["calendar_days"], layout
    )
    with TableStore(spark, output_root).commit() as out:
        out.replace("rejects", batches.get_rejected_files(validation_results))
    return batches.with_batch_status(validation_results).select(
        "file_id",
        "fault",
        "status",
        "week_ids",
        "source_ids",
        *video_feed.CONTROL_TOTALS,
    )


def unknown_vod_platforms(
    spark: SparkSession, tables_dir: str, *, layout: VideoLayout = VIDEO_LAYOUT
) -> DataFrame:
    """List platform names that match no source or multiple sources, so that a source or alias can be added."""
    tables = InputTables(spark, tables_dir)
    platform_stats = (
        video_feed.read_lines(tables.files("video"), layout)
        .where("is_record")
        .groupBy("platform")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    return (
        platform_stats.join(
            video_feed.platform_sources(tables["video_sources"]), "platform", "left"
        )
        .where(F.col("source_id").isNull())
        .fillna(0, "source_count")
        .select(
            "platform", "source_count", "record_count", "file_count", "first_file_id"
        )
    )


def vod_restatement_diff(
    spark: SparkSession, tables_dir: str, *, layout: VideoLayout = VIDEO_LAYOUT
) -> DataFrame:
    """Compare the latest valid file's totals for each week and source with the facts it would replace."""

    def aggregate_totals(
        df: DataFrame, group_keys: list[str], prefix: str
    ) -> DataFrame:
        return df.groupBy(group_keys).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("sales_volume").alias(f"{prefix}_volume"),
            F.sum("sales_value").alias(f"{prefix}_value"),
        )

    tables = InputTables(spark, tables_dir)
    valid_lines = check_video_area(tables, layout).sound().lines
    latest_files = video_feed.week_owners(valid_lines)
    file_keys = [*WEEK_SLICE, "file_id"]
    warehouse_keys = ["source_id", "day_id"]
    new_totals = aggregate_totals(video_feed.titled(valid_lines), file_keys, "new")
    old_totals = aggregate_totals(
        get_replaced_facts(
            tables["video_facts"], tables["video_products"], latest_files
        ),
        warehouse_keys,
        "old",
    )
    return (
        latest_files.join(new_totals, file_keys, "left")
        .join(old_totals, warehouse_keys, "left")
        .fillna(0, ["old_rows", "new_rows"])
        .select(
            *file_keys,
            "old_rows",
            "new_rows",
            *(
                coalesce_to_zero(name).alias(name)
                for name in ("old_volume", "new_volume", "old_value", "new_value")
            ),
            (coalesce_to_zero("new_value") - coalesce_to_zero("old_value"))
            .cast(TOTAL)
            .alias("value_change"),
        )
    )


def match_staged_titles(
    spark: SparkSession, tables_dir: str, *, layout: VideoLayout = VIDEO_LAYOUT
) -> DataFrame:
    """Fuzzy-match titles in valid files to catalogue products within edit distance 1, ignoring case and padding."""
    tables = InputTables(spark, tables_dir)
    records = video_feed.titled(check_video_area(tables, layout).sound().lines)
    titles = records.groupBy(F.col("title").alias("source_title")).agg(
        F.count("*").alias("record_count")
    )
    titles = materialize(
        titles.withColumn("text", F.lower("source_title")), "staged-titles"
    )

    products = tables["video_products"].select(
        "product_id", F.col("title").alias("catalogue_title")
    )
    catalogue = products.select(
        folded("catalogue_title").alias("text"), F.col("product_id").alias("id")
    )
    matches = nearest_within_one_edit(
        titles.select("text").distinct(), catalogue.where(F.col("text") != "")
    )
    matched_products = matches.withColumnRenamed("id", "product_id").join(
        products, "product_id"
    )
    return titles.join(matched_products, "text", "left").select(
        "source_title", "record_count", "product_id", "catalogue_title", "distance"
    )
