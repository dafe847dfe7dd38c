"""Parse and normalize pivot sheets whose header position is not known in advance.

Each sheet covers one brand: captions, a row of years, the header, then month rows above their
product rows. The input has one row per cell. Each sheet's layout is aggregated into a few metadata
rows that are joined back, so no step needs a whole sheet in one task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.numbers import (
    coalesce_to_zero,
    parse_finite,
    parse_rounded_amount,
    ratio,
    total,
    sum_or_zero,
)
from tallydock.functions.text import (
    contains_any,
    lookup_value,
    match_or_null,
    normalize_spelling,
    trimmed,
)
from tallydock.operators.joins import skew_join
from tallydock.operators.ordered import with_running
from tallydock.runtime.scratch import materialize
from tallydock.settings import PivotLayout
from tallydock.sources.workbooks import SHEET_KEY

SHEET_ROW_KEY = [*SHEET_KEY, "row_no"]

# Product labels look like `101 - Cream`.
_CODED_LABEL_PATTERN = r"^\d+ - "


class PivotSheets(NamedTuple):
    """Parsed sheet components. All but ``headers`` cover only sheets with a valid header and a label column."""

    # One row per sheet: column_count, header_row_no.
    headers: DataFrame
    # One row per column: is_label, plus measure_name and sales_year for measure columns.
    columns: DataFrame
    # One row per labelled row below the header: label, and is_top_row (directly below the header).
    labels: DataFrame
    # One row per numeric cell in a measure column below the header: the cell, measure_name, sales_year.
    figures: DataFrame


def is_filled() -> Column:
    """Return whether a cell is non-empty. Whitespace counts as content."""
    return F.col("cell_text") != ""


def with_section(
    rows: DataFrame, labels: DataFrame, section_labels: Sequence[str]
) -> DataFrame:
    """Add ``section``: the ``row_no`` and ``label`` of the nearest section start at or above each row.

    ``rows`` must have a ``label`` column and include the rows of ``labels`` that match ``section_labels``.
    """
    section_start = F.when(
        F.col("label").isin(*section_labels), F.struct("row_no", "label")
    )
    return with_running(
        rows,
        "section",
        F.max,
        section_start,
        group=SHEET_KEY,
        position="row_no",
        values_from=labels,
    )


def find_headers(cells: DataFrame) -> DataFrame:
    """Return the ``column_count`` and ``header_row_no`` of each sheet.

    The header is the first row after row 1 with no empty cells. If it exists, it is also the first
    row with the highest non-empty cell count, so one pass finds both the width and the header.
    """
    row_stats = cells.groupBy(SHEET_ROW_KEY).agg(
        F.count_if(is_filled()).alias("filled"),
        F.max(F.when(is_filled(), F.col("col_no"))).alias("last_column"),
    )
    row_no = F.col("row_no")
    width = F.max("last_column") + 1
    filled_count = F.when(row_no > 1, F.col("filled"))
    candidate_row_no = F.max_by(row_no, filled_count * 2**32 - row_no)
    return row_stats.groupBy(SHEET_KEY).agg(
        F.coalesce(width, F.lit(0)).alias("column_count"),
        F.when(F.max(filled_count) == width, candidate_row_no).alias("header_row_no"),
    )


def parse_header_columns(
    cells: DataFrame, headers: DataFrame, layout: PivotLayout
) -> DataFrame:
    """Return one row per cell of a valid header: ``heading``, ``caption`` and a name such as ``quantity_2023``.

    Captions come from the row above the header and are forward-filled from left to right.
    """
    text = F.col("cell_text")
    header_row_no = F.col("header_row_no")
    valid_headers = headers.where(~_is_summary(layout) & (header_row_no > 2))
    caption_and_header_rows = valid_headers.withColumn(
        "row_no", F.explode(F.array(header_row_no - 1, header_row_no))
    )
    is_heading = F.col("row_no") == header_row_no
    fill_window = Window.partitionBy(SHEET_KEY).orderBy("col_no", "row_no")
    canonical_name = normalize_spelling(
        text, {layout.label_heading: "product_id", **_measure_names(layout)}
    )
    return (
        cells.where(is_filled())
        .join(caption_and_header_rows, SHEET_ROW_KEY)
        .withColumn(
            "caption",
            F.last(F.when(~is_heading, text), ignorenulls=True).over(fill_window),
        )
        .where(is_heading)
        .select(
            *SHEET_KEY,
            "header_row_no",
            "col_no",
            text.alias("heading"),
            "caption",
            F.concat_ws("_", canonical_name, "caption").alias("composed_name"),
        )
    )


def parse_pivot_sheets(cells: DataFrame, layout: PivotLayout) -> PivotSheets:
    """Detect each sheet's header, classify its columns, and extract its labels and numeric cells."""
    headers = materialize(find_headers(cells), "sheet-headers")
    col_no = F.col("col_no")
    row_no = F.col("row_no")
    header_row_no = F.col("header_row_no")
    label_col_no = F.min(F.when(F.col("heading") == layout.label_heading, col_no)).over(
        Window.partitionBy(SHEET_KEY)
    )
    column_metadata = parse_header_columns(cells, headers, layout).select(
        *SHEET_KEY,
        "header_row_no",
        "col_no",
        (col_no == label_col_no).alias("is_label"),
        lookup_value("heading", _measure_names(layout)).alias("measure_name"),
        match_or_null(F.col("caption"), r"^\d{4}\z").cast("int").alias("sales_year"),
    )
    columns = materialize(column_metadata.dropna(subset="is_label"), "sheet-columns")

    def get_data_cells(selected_columns: DataFrame) -> DataFrame:
        return cells.join(selected_columns, [*SHEET_KEY, "col_no"]).where(
            is_filled() & (row_no > header_row_no)
        )

    labels = get_data_cells(columns.where("is_label")).select(
        *SHEET_ROW_KEY,
        F.col("cell_text").alias("label"),
        (row_no == header_row_no + 1).alias("is_top_row"),
    )
    figures = get_data_cells(_measure_columns(columns)).where(
        F.col("cell_kind") == "number"
    )
    return PivotSheets(
        headers, columns, labels, figures.drop("header_row_no", "is_label", "cell_kind")
    )


def validate_sheets(sheets: PivotSheets, layout: PivotLayout) -> DataFrame:
    """Return each sheet's header metadata and ``verdict``: excluded, no_header, no_label, no_marker or ok."""
    label_columns = sheets.columns.where("is_label").select(*SHEET_KEY, "is_label")
    marker_counts = (
        sheets.labels.where(F.col("label").isin(*layout.markers))
        .groupBy(SHEET_KEY)
        .agg(F.count("*").alias("markers"))
    )
    header_row_no = F.col("header_row_no")
    status = (
        F.when(_is_summary(layout), "excluded")
        .when(header_row_no.isNull() | (header_row_no == 2), "no_header")
        .when(F.col("is_label").isNull(), "no_label")
        .when(F.col("markers").isNull(), "no_marker")
        .otherwise("ok")
    )
    sheet_stats = sheets.headers.join(label_columns, SHEET_KEY, "left").join(
        marker_counts, SHEET_KEY, "left"
    )
    return sheet_stats.select(*sheets.headers.columns, status.alias("verdict"))


def melt_blocks(sheets: PivotSheets, layout: PivotLayout) -> DataFrame:
    """Unpivot to one row per numeric product cell, with its ``amount``, ``block_no`` and ``block_label``.

    Only a marker's first occurrence starts a block. Rows above the first marker form block 0, which
    takes the label directly below the header. Sheets without a marker produce no rows.
    """
    label, row_no = F.col("label"), F.col("row_no")
    is_marker = label.isin(*layout.markers)
    first_occurrences = (
        sheets.labels.where(is_marker | F.col("is_top_row"))
        .groupBy(*SHEET_KEY, "label")
        .agg(F.min("row_no").alias("row_no"), F.max("is_top_row").alias("is_top_row"))
    )
    blocks = first_occurrences.groupBy(SHEET_KEY).agg(
        F.sort_array(F.collect_list(F.when(is_marker, F.struct(row_no, label)))).alias(
            "starts"
        ),
        F.max(F.when(F.col("is_top_row"), label)).alias("top_label"),
    )
    block_label = F.coalesce(
        F.get("starts", F.col("block_no") - 1)["label"], "top_label"
    )
    products = (
        skew_join(
            sheets.labels.where(label.rlike(_CODED_LABEL_PATTERN)),
            blocks.where(F.size("starts") > 0),
            SHEET_KEY,
        )
        .withColumn(
            "block_no",
            F.size(F.filter("starts", lambda start: start["row_no"] <= row_no)),
        )
        .select(
            *SHEET_ROW_KEY,
            "block_no",
            block_label.alias("block_label"),
            label.alias("product_label"),
        )
    )
    amounts = sheets.figures.withColumn(
        "amount", parse_finite(F.col("cell_text"))
    ).drop("cell_text")
    return amounts.dropna(subset="amount").join(products, SHEET_ROW_KEY)


def pivot_measures(
    melted: DataFrame, agg_func: Callable[[Column], Column] = F.avg
) -> DataFrame:
    """Pivot to one row per sheet, month, product and year, aggregating duplicate products with ``agg_func``.

    Retains ``sheet_no`` and ``block_no``, which are the sort keys for exports.
    """

    def aggregate_measure(measure_name: str) -> Column:
        return agg_func(F.when(F.col("measure_name") == measure_name, F.col("amount")))

    return (
        melted.where(F.col("block_label").isNotNull())
        .groupBy(
            *SHEET_KEY,
            F.col("block_label").alias("month_name"),
            "product_label",
            "sales_year",
        )
        .agg(
            aggregate_measure("quantity").alias("quantity"),
            aggregate_measure("value").alias("net_value"),
            F.min("sheet_no").alias("sheet_no"),
            F.min("block_no").alias("block_no"),
        )
    )


def reconcile_subtotals(sheets: PivotSheets, layout: PivotLayout) -> DataFrame:
    """Compare the stated subtotal with the sum of its detail rows, per month row and measure column."""
    amount = F.col("amount")
    label = F.col("label")
    month = F.col("section.label")
    amounts = sheets.figures.select(
        *SHEET_ROW_KEY,
        "col_no",
        parse_rounded_amount(F.col("cell_text")).alias("amount"),
    )
    # Include each marker row in every measure column, even if its subtotal and detail cells have no numbers.
    marker_cells = skew_join(
        sheets.labels.where(label.isin(*layout.markers)),
        _measure_columns(sheets.columns),
        SHEET_KEY,
    )
    cells = amounts.unionByName(
        marker_cells.select(*SHEET_ROW_KEY, "col_no"), allowMissingColumns=True
    )
    cells_with_section = with_section(
        cells.join(sheets.labels, SHEET_ROW_KEY, "left"), sheets.labels, layout.markers
    )

    is_detail = F.col("row_no") > F.col("section.row_no")
    is_uncoded = ~label.rlike(_CODED_LABEL_PATTERN).eqNullSafe(True)
    return (
        cells_with_section.where(month.isin(*layout.months))
        .groupBy(
            *SHEET_KEY,
            F.col("section.row_no").alias("row_no"),
            "col_no",
            month.alias("month_name"),
        )
        .agg(
            total(F.when(~is_detail, amount)).alias("stated"),
            sum_or_zero(F.when(is_detail, amount)).alias("detail_sum"),
            sum_or_zero(F.when(is_detail & is_uncoded, amount)).alias("uncoded_sum"),
        )
        .withColumn("balanced", coalesce_to_zero("stated") == F.col("detail_sum"))
    )


def compute_yearly_growth(
    sheets: PivotSheets, layout: PivotLayout, years: tuple[int, int]
) -> DataFrame:
    """Return the total product net value in both ``years`` and its percentage growth, per brand and month."""
    year = F.col("sales_year")
    month = F.col("section.label")
    products = (
        with_section(sheets.labels, sheets.labels, layout.markers)
        .where(F.col("label").rlike(_CODED_LABEL_PATTERN) & month.isin(*layout.months))
        .select(
            *SHEET_ROW_KEY,
            F.array_position(F.lit(list(layout.months)), month)
            .cast("int")
            .alias("month_no"),
        )
    )
    value_cells = sheets.figures.where(
        (F.col("measure_name") == "value") & year.isin(*years)
    )
    base_value, current_value = (F.col(f"value_{year_no}") for year_no in years)
    return (
        value_cells.withColumn("amount", parse_rounded_amount(F.col("cell_text")))
        .dropna(subset="amount")
        .join(products, SHEET_ROW_KEY)
        .groupBy(trimmed("sheet_name").alias("brand"), "month_no")
        .agg(
            F.count_distinct("workbook_id").alias("workbook_count"),
            *(
                total(F.when(year == year_no, F.col("amount"))).alias(
                    f"value_{year_no}"
                )
                for year_no in years
            ),
        )
        .withColumn(
            "growth_percent",
            F.when(base_value > 0, ratio(current_value - base_value, base_value) * 100),
        )
    )


def _is_summary(layout: PivotLayout) -> Column:
    sheet_name = F.col("sheet_name")
    return sheet_name.isin(*layout.summary_names) | contains_any(
        sheet_name, layout.summary_keywords
    )


def _measure_columns(columns: DataFrame) -> DataFrame:
    return columns.dropna(subset=["measure_name", "sales_year"])


def _measure_names(layout: PivotLayout) -> dict[str, str]:
    return {layout.quantity_heading: "quantity", layout.value_heading: "value"}
