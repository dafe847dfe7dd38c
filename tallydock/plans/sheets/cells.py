"""Jobs for workbooks that have already been parsed into cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import fixed_sheets, pivot_sheets
from tallydock.runtime.scratch import materialize
from tallydock.settings import FIXED_HEADER_ROW, FIXED_YEARS, PIVOT_LAYOUT, PivotLayout
from tallydock.sources.tables import InputTables
from tallydock.sources.workbooks import SHEET_KEY


def screen_sheets(
    spark: SparkSession, tables_dir: str, *, layout: PivotLayout = PIVOT_LAYOUT
) -> DataFrame:
    """Validate every sheet and return its header position and either ``ok`` or the reason it is skipped."""
    return pivot_sheets.validate_sheets(
        _load_pivot_sheets(spark, tables_dir, layout), layout
    )


def sheet_header_columns(
    spark: SparkSession, tables_dir: str, *, layout: PivotLayout = PIVOT_LAYOUT
) -> DataFrame:
    """Flatten each sheet's two header rows into column names such as ``quantity_2023``."""
    cells = InputTables(spark, tables_dir)["sheet_cells"]
    headers = materialize(pivot_sheets.find_headers(cells), "sheet-headers")
    return pivot_sheets.parse_header_columns(cells, headers, layout).drop(
        "header_row_no"
    )


def stack_sheet_tables(
    spark: SparkSession,
    tables_dir: str,
    *,
    layout: PivotLayout = PIVOT_LAYOUT,
    header_row: int = FIXED_HEADER_ROW,
    years: Sequence[int] = FIXED_YEARS,
) -> DataFrame:
    """Read all sheets with a fixed header row, union them by column name and forward-fill the months."""
    cells = InputTables(spark, tables_dir)["sheet_cells"]
    column_positions = fixed_sheets.locate_columns(cells, layout, header_row)
    return fixed_sheets.union_sheet_tables(
        cells, column_positions, layout, header_row, years
    ).drop("label_kind")


def melt_sheet_measures(
    spark: SparkSession, tables_dir: str, *, layout: PivotLayout = PIVOT_LAYOUT
) -> DataFrame:
    """Split sheets into month blocks and unpivot them to one row per product value, with its cell address."""
    melted = pivot_sheets.melt_blocks(
        _load_pivot_sheets(spark, tables_dir, layout), layout
    )
    return melted.select(
        *SHEET_KEY,
        "row_no",
        "col_no",
        "block_no",
        "block_label",
        "product_label",
        "measure_name",
        "sales_year",
        "amount",
    )


def reconcile_sheet_subtotals(
    spark: SparkSession, tables_dir: str, *, layout: PivotLayout = PIVOT_LAYOUT
) -> DataFrame:
    """Reconcile each month's reported subtotal and show the amount tidying would drop for lacking a product code."""
    return pivot_sheets.reconcile_subtotals(
        _load_pivot_sheets(spark, tables_dir, layout), layout
    )


def brand_month_growth(
    spark: SparkSession,
    tables_dir: str,
    *,
    layout: PivotLayout = PIVOT_LAYOUT,
    years: tuple[int, int] = FIXED_YEARS,
) -> DataFrame:
    """Compute year-on-year net sales growth per brand and month, across all shops."""
    return pivot_sheets.compute_yearly_growth(
        _load_pivot_sheets(spark, tables_dir, layout), layout, years
    )


def _load_pivot_sheets(
    spark: SparkSession, tables_dir: str, layout: PivotLayout
) -> pivot_sheets.PivotSheets:
    return pivot_sheets.parse_pivot_sheets(
        InputTables(spark, tables_dir)["sheet_cells"], layout
    )
