"""Pre-load checks for retail files."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import batches, retail_feed, retail_star
from tallydock.operators.slices import slice_owners
from tallydock.settings import RETAIL_LAYOUT, RetailLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables


def validate_retail_files(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    layout: RetailLayout = RETAIL_LAYOUT
) -> DataFrame:
    """Validate every monthly file, report where each batch would stop, and write the ``rejects`` table."""
    tables = InputTables(spark, tables_dir)
    validation_results = retail_feed.validate(
        tables.files("retail"), tables["calendar_days"], layout
    )
    with TableStore(spark, output_root).commit() as out:
        out.replace("rejects", batches.get_rejected_files(validation_results))
    return batches.with_batch_status(validation_results).select(
        "file_id", "month_id", "day_id", "fault", "status"
    )


def retail_restatement_diff(
    spark: SparkSession, tables_dir: str, *, layout: RetailLayout = RETAIL_LAYOUT
) -> DataFrame:
    """Preview the sales that reloading the latest valid file per source and month would add, remove or change."""
    tables = InputTables(spark, tables_dir)
    feed = retail_feed.check_files(
        tables.files("retail"), tables["calendar_days"], layout
    )
    file_months = retail_feed.month_claims(feed.verdicts)
    return retail_star.sales_differences(
        retail_feed.readings(
            feed.lines, slice_owners(file_months, retail_star.FACT_SLICE)
        ),
        file_months,
        tables["retail_facts"],
        tables["retail_products"],
        tables["retail_outlets"],
    )
