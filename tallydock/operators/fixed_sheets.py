"""Parse pivot sheets with a fixed header row.

Captions are ignored: the n-th quantity column and the n-th value column map to the n-th year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.numbers import parse_finite
from tallydock.operators.joins import skew_join
from tallydock.operators.pivot_sheets import SHEET_ROW_KEY, is_filled, with_section
from tallydock.runtime.scratch import materialize
from tallydock.settings import PivotLayout
from tallydock.sources.workbooks import SHEET_KEY


def locate_columns(cells: DataFrame, layout: PivotLayout, header_row: int) -> DataFrame:
    """Materialize the sheets that have a ``label_column``, with their ``quantity_columns`` and ``value_columns``."""

    def match_header(header: str) -> Column:
        return F.when(F.col("cell_text") == header, F.col("col_no"))

    sheet_columns = (
        cells.where(F.col("row_no") == header_row)
        .groupBy(SHEET_KEY)
        .agg(
            F.min(match_header(layout.label_heading)).alias("label_column"),
            F.sort_array(F.collect_list(match_header(layout.quantity_heading))).alias(
                "quantity_columns"
            ),
            F.sort_array(F.collect_list(match_header(layout.value_heading))).alias(
                "value_columns"
            ),
        )
    )
    return materialize(sheet_columns.dropna(subset="label_column"), "sheet-columns")


def union_sheet_tables(
    cells: DataFrame,
    sheet_columns: DataFrame,
    layout: PivotLayout,
    header_row: int,
    years: Sequence[int],
) -> DataFrame:
    """Combine the rows of all sheets under a common schema, forward-filling the month from the preceding month row.

    The month rows themselves are dropped. A month is never filled across sheets.
    """
    col_no = F.col("col_no")
    text = F.col("cell_text")
    kind = F.col("cell_kind")
    data_cells = skew_join(
        cells.where((F.col("row_no") > header_row) & is_filled()),
        sheet_columns,
        SHEET_KEY,
    )
    numeric_value = F.when(kind == "number", parse_finite(text))
    measures = {
        f"{measure}_{year}": F.when(
            col_no == F.get(f"{measure}_columns", index), numeric_value
        )
        for index, year in enumerate(years)
        for measure in ("quantity", "value")
    }
    row_measures = data_cells.groupBy(SHEET_ROW_KEY).agg(
        *(F.max(cell).alias(name) for name, cell in measures.items())
    )
    labels = data_cells.where(col_no == F.col("label_column")).select(
        *SHEET_ROW_KEY, text.alias("label"), kind
    )
    return (
        with_section(
            row_measures.join(labels, SHEET_ROW_KEY, "left"), labels, layout.months
        )
        .where(~F.col("row_no").eqNullSafe(F.col("section.row_no")))
        .select(
            *SHEET_ROW_KEY,
            F.col("label").alias("row_label"),
            kind.alias("label_kind"),
            F.col("section.label").alias("month_name"),
            *measures,
        )
    )


def unpivot_product_years(sheet_rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Unpivot product rows to one row per year, keeping the years that have both measures.

    A product row has a text label containing at least one digit and one non-digit.
    """
    label = F.col("row_label")
    year_structs = [
        F.struct(
            F.lit(year).alias("sales_year"),
            F.col(f"quantity_{year}").alias("quantity"),
            F.col(f"value_{year}").alias("net_value"),
        )
        for year in years
    ]
    return (
        sheet_rows.where(
            (F.col("label_kind") == "text") & label.rlike(r"\d") & label.rlike(r"\D")
        )
        .select("*", F.inline(F.array(year_structs)))
        .dropna(subset=["quantity", "net_value"])
        .select(
            *SHEET_KEY,
            "row_no",
            "sales_year",
            label.alias("product_label"),
            "month_name",
            "quantity",
            "net_value",
        )
    )
