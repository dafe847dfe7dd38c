"""Streaming loads of provider files.

Each file is validated independently, and invalid files go to ``quarantine`` without failing the stream. The latest
valid file supplies the data for a period, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import total
from tallydock.operators import retail_feed, video_feed
from tallydock.operators.batches import get_quarantined_files
from tallydock.operators.slices import owned_rows
from tallydock.operators.video_feed import WEEK_SLICE
from tallydock.operators.video_star import MEASURES
from tallydock.plans.retail.monthly_facts import MonthlyFacts
from tallydock.settings import RETAIL_LAYOUT, VIDEO_LAYOUT, RetailLayout, VideoLayout
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.tables import InputTables, filter_by_area
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_stream

_WEEK_CLAIMS_SCHEMA = "week_id int, source_id bigint, file_id bigint"
_TITLE_SALES_SCHEMA = """
    week_id int, source_id bigint, title string, file_id bigint, record_count bigint,
    sales_volume decimal(38,4), sales_value decimal(38,4)"""


def stream_retail_loads(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    layout: RetailLayout = RETAIL_LAYOUT,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Load retail files into ``monthly_facts``, overwriting a month's data when it is resent.

    Returns the current file, counts and totals for each source and month.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    monthly_facts = MonthlyFacts(store)

    def load_batch(files_df: DataFrame, commit: Commit) -> None:
        feed = retail_feed.check_files(files_df, tables["calendar_days"], layout)
        commit.append("quarantine", get_quarantined_files(feed.verdicts, files_df))
        monthly_facts.load(commit, feed)

    run_stream(
        filter_by_area(tables.stream("share_files", pace.max_batch_bytes), "retail"),
        store,
        "retail_files",
        load_batch,
        pace,
    )
    return monthly_facts.totals()


def stream_vod_slices(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    layout: VideoLayout = VIDEO_LAYOUT,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update ``title_sales`` per week and platform as operator files and corrections arrive.

    A correction replaces a platform's entire week, so titles missing from it are dropped.
    Returns the current rows.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)

    def load_batch(files_df: DataFrame, commit: Commit) -> None:
        feed = video_feed.check_files(
            files_df, tables["video_sources"], tables["calendar_days"], layout
        )
        valid_lines_df = feed.sound().lines
        sales_df = (
            video_feed.titled(valid_lines_df)
            .groupBy(*WEEK_SLICE, "title", "file_id")
            .agg(
                F.count("*").alias("record_count"),
                *(total(measure).alias(measure) for measure in MEASURES),
            )
        )
        commit.append("title_sales", sales_df)
        commit.append("week_claims", video_feed.week_claims(valid_lines_df))
        commit.append("quarantine", get_quarantined_files(feed.verdicts, files_df))

    run_stream(
        filter_by_area(tables.stream("share_files", pace.max_batch_bytes), "video"),
        store,
        "video_files",
        load_batch,
        pace,
    )
    week_claims_df = store.read("week_claims", _WEEK_CLAIMS_SCHEMA)
    return owned_rows(
        store.read("title_sales", _TITLE_SALES_SCHEMA), week_claims_df, WEEK_SLICE
    )
