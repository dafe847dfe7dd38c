"""Jobs that inspect retail and video files of any layout, valid or not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import retail_feed, video_feed
from tallydock.operators.batches import FILE_COLUMNS
from tallydock.operators.feed_headers import list_bindings
from tallydock.settings import RETAIL_LAYOUT, VIDEO_LAYOUT, RetailLayout, VideoLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.delimited import is_utf8, read_records
from tallydock.sources.tables import InputTables


def read_delimited_rows(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    retail_layout: RetailLayout = RETAIL_LAYOUT,
    video_layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Return every file's records in order, including the preamble, and write ``undecodable_files``."""
    tables = InputTables(spark, tables_dir)
    retail_files = tables.files("retail")
    video_files = tables.files("video")
    with TableStore(spark, output_root).commit() as out:
        out.replace(
            "undecodable_files",
            retail_files.union(video_files)
            .where(~is_utf8(F.col("payload")))
            .select(*FILE_COLUMNS),
        )
    return read_records(retail_files, retail_layout.separator).union(
        read_records(video_files, video_layout.separator)
    )


def bind_feed_headers(
    spark: SparkSession,
    tables_dir: str,
    *,
    retail_layout: RetailLayout = RETAIL_LAYOUT,
    video_layout: VideoLayout = VIDEO_LAYOUT,
) -> DataFrame:
    """Map each required field to its source column in every file, and report missing fields."""
    tables = InputTables(spark, tables_dir)
    retail_fields = retail_feed.locate_fields(tables.files("retail"), retail_layout)
    video_fields = video_feed.locate_fields(tables.files("video"), video_layout)
    retail_field_names = {field: field for field in retail_layout.headings}
    return list_bindings(retail_fields, retail_field_names).union(
        list_bindings(video_fields, video_layout.headings)
    )
