"""Jobs for the Excel files on the shared drive. Unreadable files are reported and never fail a job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import format_fixed_point
from tallydock.operators import fixed_sheets, pivot_sheets, sheet_csv
from tallydock.runtime.scratch import materialize, releasing_scratch
from tallydock.settings import (
    BRAND_SHEETS,
    FIXED_HEADER_ROW,
    FIXED_YEARS,
    PIVOT_LAYOUT,
    PivotLayout,
)
from tallydock.sinks.exports import csv_writer
from tallydock.sinks.files import safe_file_path, write_lines
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables
from tallydock.sources.workbooks import SHEET_KEY, is_legacy_xls, read_workbooks

TIDY_COLUMN_RENAMES = {"workbook_id": "file_id", "sheet_name": "brand"}


@releasing_scratch
def read_workbook_cells(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Parse all workbooks into ``workbook_cells``, one row per non-empty cell, and write ``unreadable_files``."""
    workbooks = read_workbooks(InputTables(spark, tables_dir).files("workbook"))
    cells = workbooks.cells.where(pivot_sheets.is_filled()).withColumnRenamed(
        "workbook_id", "file_id"
    )
    with TableStore(spark, output_root).commit() as out:
        cells_write = out.replace("workbook_cells", cells)
        out.replace("unreadable_files", workbooks.unreadable)
    return cells_write.result()


def tidy_workbooks(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    layout: PivotLayout = PIVOT_LAYOUT,
    combine: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Reshape pivot workbooks into rows by brand, month, product and year, detecting each header row.

    ``layout`` defines the excluded sheets, the headers and the markers. Duplicate products within a
    month are aggregated with ``combine`` (average by default). Writes the sorted ``tidy_csv`` export,
    ``skipped_sheets`` and ``unreadable_files``.
    """
    files = InputTables(spark, tables_dir).files("workbook")
    workbooks = read_workbooks(
        files, lambda sheet_no, name: not layout.is_summary(name)
    )
    with TableStore(spark, output_root).commit() as out:
        out.replace("unreadable_files", workbooks.unreadable)
        sheets = pivot_sheets.parse_pivot_sheets(workbooks.cells, layout)
        out.replace(
            "skipped_sheets",
            skipped_sheets(pivot_sheets.validate_sheets(sheets, layout)),
        )
        melted = pivot_sheets.melt_blocks(sheets, layout)
        tidy_rows = materialize(
            pivot_sheets.pivot_measures(melted, combine).withColumnsRenamed(
                TIDY_COLUMN_RENAMES
            ),
            "tidy",
        )
        sorted_rows = tidy_rows.orderBy(
            "file_id", "sheet_no", "block_no", "product_label", "sales_year"
        )
        export_rows = sorted_rows.drop("sheet_no", "block_no").withColumn(
            "net_value", format_fixed_point("net_value", 2)
        )
        out.export("tidy_csv", csv_writer(export_rows))
    return tidy_rows.drop("sheet_no", "block_no")


def tidy_workbooks_fixed(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    sheets: Sequence[str] = BRAND_SHEETS,
    header_row: int = FIXED_HEADER_ROW,
    years: Sequence[int] = FIXED_YEARS,
    layout: PivotLayout = PIVOT_LAYOUT,
) -> DataFrame:
    """Reshape the listed brand sheets, which have a fixed header row, into one row per product line and year.

    Duplicate products are not aggregated. Writes the sorted ``tidy_csv`` export, ``skipped_sheets`` and
    ``unreadable_files``.
    """
    workbooks = read_workbooks(
        InputTables(spark, tables_dir).files("workbook"),
        lambda sheet_no, name: name in sheets,
    )
    column_positions = fixed_sheets.locate_columns(workbooks.cells, layout, header_row)
    validation_status = (
        F.when(~F.col("sheet_name").isin(*sheets), "not_listed")
        .when(F.col("label_column").isNull(), "no_label")
        .when(
            F.least(F.size("quantity_columns"), F.size("value_columns")) == 0,
            "no_measures",
        )
        .otherwise("ok")
    )
    sheet_metadata = workbooks.cells.where(F.col("row_no") == 0).join(
        column_positions, SHEET_KEY, "left"
    )
    with TableStore(spark, output_root).commit() as out:
        out.replace("unreadable_files", workbooks.unreadable)
        out.replace(
            "skipped_sheets",
            skipped_sheets(sheet_metadata.withColumn("verdict", validation_status)),
        )
        unioned_rows = fixed_sheets.union_sheet_tables(
            workbooks.cells, column_positions, layout, header_row, years
        )
        tidy_rows = materialize(
            fixed_sheets.unpivot_product_years(unioned_rows, years).withColumnsRenamed(
                TIDY_COLUMN_RENAMES
            ),
            "tidy",
        )
        sheet_order = F.array_position(F.lit(list(sheets)), F.col("brand"))
        out.export(
            "tidy_csv",
            csv_writer(
                tidy_rows.orderBy("file_id", "sales_year", "row_no", sheet_order)
            ),
        )
    return tidy_rows


def convert_workbooks_to_csv(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Convert each workbook's first sheet to CSV, the loaders' input format.

    Writes ``csv/<folder>/<file_id>/<name>.csv`` under the output root, ``unreadable_files``, and a
    ``csv_manifest`` mapping each full name to its path, which falls back to ``<file_id>.csv`` for invalid
    file names. Returns the records, including empty rows. Numbers are written exactly as stored.
    """
    return _convert_to_csv(
        InputTables(spark, tables_dir).files("workbook"), TableStore(spark, output_root)
    )


def convert_legacy_workbooks(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Convert retail files in Excel 97-2003 format to CSV, regardless of file name.

    Otherwise behaves like `convert_workbooks_to_csv`. Numbers are written as the shortest decimal that round-trips.
    """
    return _convert_to_csv(
        InputTables(spark, tables_dir)["retail_workbooks"].where(is_legacy_xls()),
        TableStore(spark, output_root),
    )


def _convert_to_csv(files: DataFrame, store: TableStore) -> DataFrame:
    workbooks = read_workbooks(files, sheet_csv.is_first_tab)
    records = materialize(sheet_csv.csv_records(workbooks.cells), "csv-records")
    csv_name = F.concat(
        F.regexp_replace("file_name", sheet_csv.WORKBOOK_ENDING, ""), F.lit(".csv")
    )
    csv_path = F.coalesce(
        safe_file_path(F.concat_ws("/", "folder", "file_id"), csv_name),
        F.format_string("%d.csv", "file_id"),
    )
    readable_files = files.join(workbooks.unreadable, "file_id", "anti")
    targets = readable_files.select(
        "file_id",
        "folder",
        csv_name.alias("target_name"),
        csv_path.alias("stored_path"),
    )
    lines = targets.join(records, "file_id", "left").withColumnsRenamed(
        {"row_no": "line_no", "csv_record": "line"}
    )
    write_results = materialize(write_lines(lines, f"{store.root}/csv"), "written")
    with store.commit() as out:
        out.replace("csv_manifest", targets.join(write_results, "stored_path"))
        out.replace("unreadable_files", workbooks.unreadable)
    return records


def skipped_sheets(validation_results: DataFrame) -> DataFrame:
    """Return ``(file_id, sheet_name, reason)`` for the sheets whose ``verdict`` is not ``ok``."""
    return validation_results.where(F.col("verdict") != "ok").select(
        F.col("workbook_id").alias("file_id"),
        "sheet_name",
        F.col("verdict").alias("reason"),
    )
