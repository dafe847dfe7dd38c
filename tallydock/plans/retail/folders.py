"""Retail load that reads directly from the retailers' source folders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import build_timestamped_original_name
from tallydock.operators import retail_feed, retail_star
from tallydock.operators.sheet_csv import WORKBOOK_ENDING, as_csv_files
from tallydock.plans.pickup import FilePickup, read_archived_files
from tallydock.plans.retail.load import coded_facts, loading
from tallydock.plans.retail.warehouse import RetailWarehouse
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.settings import RETAIL_LAYOUT, RUN_TIME, RetailLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import SCAN_PROBLEMS, load_folder_config
from tallydock.sources.tables import InputTables

_FILE_NAME_PATTERN = r"(?i)\.(csv|xlsx?)\z"


@releasing_scratch
def load_retailer_folders(
    spark: SparkSession,
    tables_dir: str,
    *,
    drive_root: str,
    folders: DataFrame | str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    layout: RetailLayout = RETAIL_LAYOUT,
) -> DataFrame:
    """Load the CSV and Excel files in the retailers' folders, then audit and archive them.

    ``folders`` is a DataFrame or CSV path listing each ``folder`` under ``drive_root``, its ``source_name`` (defaults
    to the folder) and its ``currency_code`` (defaults to the layout's). Files are ordered by folder, then name. Each
    folder is one batch and stops at its first invalid file. The last file loaded per source and month takes precedence.

    Each file is processed once, even if it is not loaded; rewrite it to have it reprocessed. In addition to the tables
    of `load_retail_month`, this writes ``archive/``, ``archived_files`` and ``scan_problems``, which lists missing
    folders. Returns the warehouse facts after the load, each with its source file name.
    """
    store = TableStore(spark, output_root)
    warehouse = RetailWarehouse(InputTables(spark, tables_dir), store)
    folder_config = load_folder_config(spark, folders, "source_name", "currency_code")
    folder_config = folder_config.select(
        "folder", F.coalesce("source_name", "folder").alias("owner"), "currency_code"
    )
    pickup = FilePickup(
        store, drive_root, folder_config, _FILE_NAME_PATTERN, order=["folder"]
    )
    if not pickup.is_idle():
        _load(warehouse, pickup, layout, run_time)
    store.update(SCAN_PROBLEMS, pickup.problems)
    file_names = read_archived_files(store).select("file_id", "file_name")
    return coded_facts(warehouse).join(file_names, "file_id", "left").drop("file_id")


def _load(
    warehouse: RetailWarehouse,
    pickup: FilePickup,
    layout: RetailLayout,
    run_time: datetime,
) -> None:
    is_workbook = F.col("file_name").rlike(WORKBOOK_ENDING)
    converted_workbooks = materialize(
        as_csv_files(pickup.files.where(is_workbook)), "converted"
    )
    csv_files = pickup.files.where(~is_workbook).unionByName(
        converted_workbooks, allowMissingColumns=True
    )
    feed = retail_feed.check_files(csv_files, warehouse.tables["calendar_days"], layout)
    currency_code = F.coalesce(
        "currency_code", retail_star.source_currency(F.col("owner"), layout)
    )
    with loading(
        warehouse,
        feed,
        pickup.described().select("file_id", currency_code.alias("currency_code")),
    ) as out:
        pickup.archive(
            out,
            feed.verdicts,
            "Loaded",
            build_timestamped_original_name(F.col("file_name"), run_time),
            run_time,
        )
