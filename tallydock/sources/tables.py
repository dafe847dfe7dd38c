"""Read the input tables, Parquet files or folders named ``<table>.parquet``, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "video_facts": """
        fact_id bigint, product_id bigint, source_id bigint, day_id bigint, country_id int,
        sales_volume decimal(18,4), sales_value decimal(18,4)""",
    "video_products": """
        product_id bigint, title string, distributor string, nationality string, release_week int,
        channel string, display_category string, external_code string, genre string,
        license_type string""",
    "video_sources": "source_id bigint, source_name string",
    "calendar_days": "day_id bigint, week_id int, month_id int",
    "retail_facts": """
        fact_id bigint, day_id bigint, outlet_id bigint, product_id bigint, currency_code string,
        load_id bigint, sales_volume decimal(18,4), sales_value decimal(18,4),
        stock_volume decimal(18,4)""",
    "retail_products": """
        product_id bigint, source_name string, product_code string, product_name string,
        material_code string, ean string, exclusive_code string, load_id bigint, disabled int,
        auto_disabled int""",
    "retail_outlets": """
        outlet_id bigint, source_name string, outlet_code string, outlet_name string,
        load_id bigint, disabled int""",
    "share_files": """
        file_id bigint, batch_id bigint, area string, folder string, file_name string,
        modified_at timestamp, payload binary""",
    "retail_workbooks": """
        file_id bigint, batch_id bigint, folder string, file_name string, modified_at timestamp, payload binary""",
    "sheet_cells": """
        workbook_id bigint, sheet_name string, row_no int, col_no int, cell_text string,
        cell_kind string""",
    "intake_rules": "rule_id bigint, rule_kind string, rule_owner string, rule_json string",
    "mail_messages": "message_id bigint, received_at timestamp, seen boolean, raw_message binary",
    "tracker_rows": """
        row_id bigint, tab_name string, received boolean, highlighted boolean, senders string,
        row_label string, patterns string""",
}


@dataclass(frozen=True)
class InputTables:
    """Read-only access to the folder of input tables."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def files(self, area: str) -> DataFrame:
        """Return the files in one area of the shared drive: drop, ledger, workbook, retail or video."""
        return filter_by_area(self["share_files"], area)

    def stream(self, name: str, max_batch_bytes: int) -> DataFrame:
        """Read the table as a stream of its existing and newly added Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default Spark ignores files a week older than the newest, but late-arriving files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob: the file source requires a folder or a glob, and a small table may be a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def filter_by_area(share_files_df: DataFrame, area: str) -> DataFrame:
    """Return the ``share_files`` rows for the given area."""
    return share_files_df.where(F.col("area") == area).drop("area", "modified_at")
