import csv
import re
from dataclasses import replace
from pathlib import Path

import pytest

from tallydock.plans.sheets import cells, workbooks
from tests.support.plain_sheets import (
    RawNumber,
    make_grid_cells,
    make_sheet_xml,
    make_xlsx,
)
from tests.support.tables import make_records, make_share_file, write_tables

HEADINGS = ["Rækkemærkater", "Antal", "Nettobeløb", "Antal", "Nettobeløb"]
HEADER_ROWS = [["Sales"], ["Shop"], [], ["Net"], [None, "2023", None, "2024"], HEADINGS]
BRAND_ROWS = HEADER_ROWS + [
    ["January", 3, 30, 4, 40],
    ["101 - Cream", 1, 10, 4, 40.125],
    ["102 - Soap", 2, 20],
    ["February", 9, 50],
    ["101 - Cream", 2, 10],
    ["101 - Cream", 4, 30],
    ["103 - Oil", 1],
    ["Gift set 5", 1, 5],
    ["999", 1, 5],
    ["Hovedtotal", 12, 80, 4, 40],
]

# Synthetic sheets covering edge cases for every layout rule.
EDGE_CASE_SHEETS = {
    "Corvalle": BRAND_ROWS,
    "Total x": BRAND_ROWS,
    "Delmyr ": HEADER_ROWS
    + [
        ["7 - Before any month", 1, 1],
        ["May", None, 3],
        ["8 - Text", "n/a", RawNumber("1E-3")],
        [None, 1, 1],
        ["June"],
        ["May"],
        ["9 - Huge", RawNumber("1e13"), RawNumber("9999999999999.99996")],
        [3.5, 1, 1],
        [
            "10 - Odd",
            RawNumber("NaN"),
            RawNumber("1e999"),
            RawNumber(".5"),
            RawNumber("-0.00005"),
        ],
        ["Hovedtotal"],
        ["11 - x", 1, 1],
    ],
    "Èlvorra": HEADER_ROWS
    + [[], ["1 - No label above", 1, 1], ["March", 1, 1], ['2 - "a", b\nc', 0, -1]],
    "No marker": HEADER_ROWS + [["1 - Alone", 1, 1]],
    "Fenn&Rokk": [
        *HEADER_ROWS[:5],
        ["Row Labels", "Qty", "Net", "Qty", "Net"],
        ["January", 1, 1, 1, 1],
    ],
    "Aurvel Month": [
        *HEADER_ROWS[:5],
        HEADINGS[:2],
        ["January", 1],
        ["1 - x", 1, None, None, None, None, "note"],
    ],
    "Row two": [[None, "2023"], HEADINGS, ["January"]],
    "Second column": [
        [],
        ["x", None, 2023, "2024 "],
        ["antal", *HEADINGS[:3]],
        ["May", "April"],
        [1, "1 - x", 2, 3],
    ],
    "Empty": [[""]],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    # The last sheet requires forward-filling the month across a large gap between rows.
    sheets = EDGE_CASE_SHEETS | {
        " Brisane month": BRAND_ROWS[:9] + [[]] * 40_000 + [["104 - Far down", 1, 1]]
    }
    cell_rows = [
        (1, name, *cell)
        for name, rows in sheets.items()
        for cell in make_grid_cells(rows)
    ]
    workbook_bytes = make_xlsx(
        {name: make_sheet_xml(rows) for name, rows in sheets.items()}
    )
    payloads = [
        workbook_bytes,
        workbook_bytes[:500],
        b"",
        make_xlsx({"Empty": "", "Corvalle": make_sheet_xml(BRAND_ROWS)}),
    ]
    payloads.append(make_xlsx({"Quotes": make_sheet_xml(EDGE_CASE_SHEETS["Èlvorra"])}))
    return write_tables(
        tmp_path_factory.mktemp("odd_sheets"),
        sheet_cells=make_records(
            "workbook_id sheet_name row_no col_no cell_text cell_kind", *cell_rows
        ),
        share_files=[
            make_share_file(file_id, "workbook", "Shop", "sales.xlsx", payload)
            for file_id, payload in enumerate(payloads)
        ],
    )


def write_single_workbook_tables(folder, sheets, shared_strings=""):
    return write_tables(
        folder,
        share_files=[
            make_share_file(
                1, "workbook", "Shop", "a.xlsx", make_xlsx(sheets, shared_strings)
            )
        ],
    )


def read_exported_rows(root: Path) -> list[list[str]]:
    parts = [
        list(csv.reader(part.open(newline="", encoding="utf-8")))
        for part in sorted(root.rglob("part-*.csv"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


@pytest.mark.parametrize(
    "damaged", ["<row>", '<row><c t="s"><v>5</v></c></row>', '<row r="x"/>']
)
def test_corrupt_sheet_makes_entire_workbook_unreadable(spark, tmp_path, damaged):
    tables_dir = write_single_workbook_tables(
        tmp_path, {"Fine": make_sheet_xml(BRAND_ROWS), "Damaged": damaged}
    )
    assert workbooks.read_workbook_cells(spark, tables_dir).isEmpty()


def test_tidy_workbooks_exports_expected_rows(spark, tmp_path, no_broadcast):
    tables_dir = write_single_workbook_tables(
        tmp_path,
        {
            "Zeta": make_sheet_xml(BRAND_ROWS),
            "Alpha": make_sheet_xml(HEADER_ROWS + [["May"], ["1 - x", None, 1]]),
        },
    )
    workbooks.tidy_workbooks(spark, tables_dir, output_root=str(tmp_path / "out"))
    assert [",".join(row) for row in read_exported_rows(tmp_path / "out")] == [
        "file_id,brand,month_name,product_label,sales_year,quantity,net_value",
        "1,Zeta,January,101 - Cream,2023,1.0,10.00",
        "1,Zeta,January,101 - Cream,2024,4.0,40.13",
        "1,Zeta,January,102 - Soap,2023,2.0,20.00",
        "1,Zeta,February,101 - Cream,2023,3.0,20.00",
        "1,Zeta,February,103 - Oil,2023,1.0,",
        "1,Alpha,May,1 - x,2023,,1.00",
    ]
