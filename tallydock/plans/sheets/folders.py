"""Incremental sync of the pivot workbooks in source folders to a single tidy CSV."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import format_fixed_point
from tallydock.operators import pivot_sheets
from tallydock.operators.joins import semi_join_keys
from tallydock.operators.keys import with_surrogate_ids
from tallydock.plans.sheets.workbooks import TIDY_COLUMN_RENAMES, skipped_sheets
from tallydock.runtime.scratch import materialize, new_scratch_folder, releasing_scratch
from tallydock.runtime.sizing import with_join_hint
from tallydock.settings import PIVOT_LAYOUT, PivotLayout
from tallydock.sinks.exports import csv_writer
from tallydock.sinks.store import TableStore
from tallydock.sources.folders import (
    PATH_COLUMNS,
    SCAN_PROBLEMS,
    load_folder_config,
    has_no_problem,
    list_folders,
    select_scan_problems,
    read_listed_files,
)
from tallydock.sources.workbooks import read_workbooks

_LISTING, _ROWS = "tidied_listing", "tidy_rows"


@releasing_scratch
def tidy_folders(
    spark: SparkSession,
    *,
    drive_root: str,
    folders: DataFrame | str,
    output_root: str | None = None,
    layout: PivotLayout = PIVOT_LAYOUT,
) -> DataFrame:
    """Reshape the pivot workbooks in source folders into one sorted, tidy CSV kept in sync with those folders.

    ``folders`` is a DataFrame or CSV path listing each ``folder`` under ``drive_root``. Every file is tried as a
    workbook, regardless of name, and reshaped as in `tidy_workbooks`. A run parses only new or modified files (all
    files if the layout has changed) and drops the rows of deleted files. If nothing has changed, it writes
    nothing. Otherwise it overwrites the ``tidy_csv`` export and the tables ``tidy_rows``, ``skipped_sheets``,
    ``unreadable_files`` and ``scan_problems``. Returns the unrounded rows.
    """
    store = TableStore(spark, output_root)
    layout_hash = hashlib.sha256(repr(layout).encode()).hexdigest()
    listing = list_folders(load_folder_config(spark, folders), drive_root).withColumn(
        "settings", F.lit(layout_hash)
    )
    listing = materialize(listing, "listing")
    if not store.holds(_LISTING, listing):
        _refresh_tables(store, listing, drive_root, layout)
    return store.read(_ROWS).drop("sheet_no", "block_no")


def _refresh_tables(
    store: TableStore, listing: DataFrame, drive_root: str, layout: PivotLayout
) -> None:
    unchanged_files = materialize(
        listing.intersect(store.read(_LISTING, listing.schema)), "unchanged"
    )
    changed_files = materialize(
        with_surrogate_ids(
            listing.join(unchanged_files, PATH_COLUMNS, "anti"), "file_id", PATH_COLUMNS
        ),
        "fresh",
    )
    read_results = materialize(
        read_listed_files(
            changed_files, drive_root, new_scratch_folder(store.spark, "large-files")
        ),
        "workbooks",
    )
    workbooks = read_workbooks(
        read_results.where(has_no_problem()),
        lambda sheet_no, name: not layout.is_summary(name),
    )
    sheets = pivot_sheets.parse_pivot_sheets(workbooks.cells, layout)
    tidy_rows = pivot_sheets.pivot_measures(
        pivot_sheets.melt_blocks(sheets, layout), F.avg
    ).withColumnsRenamed(TIDY_COLUMN_RENAMES)

    def merge_with_unchanged(table_name: str, updates: DataFrame) -> DataFrame:
        new_rows = updates.join(
            with_join_hint(changed_files.select("file_id", *PATH_COLUMNS)), "file_id"
        )
        new_rows = new_rows.select(*PATH_COLUMNS, *updates.drop("file_id").columns)
        return new_rows.union(
            semi_join_keys(
                store.read(table_name, new_rows.schema), unchanged_files, PATH_COLUMNS
            )
        )

    with store.commit() as out:
        out.replace(
            _LISTING,
            listing.join(read_results.where(~has_no_problem()), PATH_COLUMNS, "anti"),
        )
        out.replace(SCAN_PROBLEMS, select_scan_problems(listing, read_results))
        out.replace(
            "unreadable_files",
            merge_with_unchanged("unreadable_files", workbooks.unreadable),
        )
        out.replace(
            "skipped_sheets",
            merge_with_unchanged(
                "skipped_sheets",
                skipped_sheets(pivot_sheets.validate_sheets(sheets, layout)),
            ),
        )
        merged_rows = out.replace(
            _ROWS, merge_with_unchanged(_ROWS, tidy_rows)
        ).result()
        sorted_rows = merged_rows.orderBy(
            *PATH_COLUMNS, "sheet_no", "block_no", "product_label", "sales_year"
        )
        export_rows = sorted_rows.drop("sheet_no", "block_no").withColumn(
            "net_value", format_fixed_point("net_value", 2)
        )
        out.export("tidy_csv", csv_writer(export_rows))
