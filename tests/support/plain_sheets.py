"""Plain-Python reference parser for pivot sheets, and helpers for building small test workbooks."""

import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from math import isfinite
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape, quoteattr

from tallydock.settings import MONTH_NAMES, PIVOT_LAYOUT
from tests.support.tables import read_files, read_rows

SECTION_MARKERS = (*MONTH_NAMES, "Hovedtotal")
COLUMNS_BY_HEADING = {
    "Rækkemærkater": "product_id",
    "Antal": "quantity",
    "Nettobeløb": "value",
}


class Sheet:
    """A worksheet's non-empty cells, stored as ``cells[row_no, col_no] = (text, kind)``."""

    def __init__(self, workbook_id: int, name: str, cells: dict, sheet_no: int = 0):
        self.key = (workbook_id, name)
        self.name = name
        self.cells = cells
        self.sheet_no = sheet_no
        self.rows = sorted({row for row, _ in cells})
        self.columns = range(max((column + 1 for _, column in cells), default=0))
        self.header = next(
            (
                r
                for r in self.rows
                if r > 1 and all((r, c) in cells for c in self.columns)
            ),
            None,
        )
        self.has_headings = not PIVOT_LAYOUT.is_summary(name) and (self.header or 0) > 2
        label_columns = (
            self.headed(self.header, "Rækkemærkater") if self.has_headings else []
        )
        self.is_regular = bool(label_columns)
        self.body = [
            (r, self.text(r, label_columns[0]))
            for r in self.rows
            if self.is_regular and r > self.header
        ]

    def text(self, row: int, column: int) -> str | None:
        return self.cells.get((row, column), [None])[0]

    def headed(self, row: int, heading: str) -> list[int]:
        return [column for column in self.columns if self.text(row, column) == heading]

    def caption(self, column: int) -> str | None:
        return next(
            filter(
                None, (self.text(self.header - 1, c) for c in range(column, -1, -1))
            ),
            None,
        )

    def measures(self) -> list[tuple[int, str, int]]:
        return [
            (column, COLUMNS_BY_HEADING[heading], int(self.caption(column)))
            for heading in ("Antal", "Nettobeløb")
            for column in self.headed(self.header, heading)
            if re.fullmatch("[0-9]{4}", self.caption(column) or "")
        ]

    def number(self, row: int, column: int | None) -> float | None:
        text, kind = self.cells.get((row, column), ("", None))
        is_number = kind == "number" and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text) if is_number and isfinite(float(text)) else None

    def amount(self, row: int, column: int) -> Decimal | None:
        if (
            self.number(row, column) is None
            or abs(Decimal(self.text(row, column))) >= 10**13
        ):
            return None
        return Decimal(self.text(row, column)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )

    def verdict(self) -> str:
        if PIVOT_LAYOUT.is_summary(self.name):
            return "excluded"
        if not self.is_regular:
            return "no_label" if self.has_headings else "no_header"
        return (
            "ok"
            if any(label in SECTION_MARKERS for _, label in self.body)
            else "no_marker"
        )

    def melted(self) -> list[tuple]:
        seen_markers = []
        section = dict(self.body).get((self.header or 0) + 1)
        records = []
        for row, label in self.body:
            if label in SECTION_MARKERS and label not in seen_markers:
                seen_markers = [*seen_markers, label]
                section = label
            for column, name, year in (
                self.measures() if has_product_code(label) else []
            ):
                if self.number(row, column) is not None:
                    records.append(
                        (
                            row,
                            column,
                            len(seen_markers),
                            section,
                            label,
                            name,
                            year,
                            self.number(row, column),
                        )
                    )
        return records if seen_markers else []

    def months(self) -> list[tuple[int, str, list]]:
        """Return each month row with the (row, label) pairs in its section."""
        sections = []
        for row, label in self.body:
            if label in SECTION_MARKERS:
                sections.append((row, label, []))
            elif sections:
                sections[-1][2].append((row, label))
        return [section for section in sections if section[1] in MONTH_NAMES]

    def stacked(self) -> list[tuple]:
        """Return (row, label, month, four measures, label cell kind) tuples, assuming the header is on row 6."""
        quantity_columns, value_columns = (
            [*self.headed(6, heading), None, None]
            for heading in ("Antal", "Nettobeløb")
        )
        rows, month = [], None
        for label_column in self.headed(6, "Rækkemærkater")[:1]:
            for row in (row for row in self.rows if row > 6):
                label, kind = self.cells.get((row, label_column), (None, None))
                if label in MONTH_NAMES:
                    month = label
                else:
                    columns = (
                        quantity_columns[0],
                        value_columns[0],
                        quantity_columns[1],
                        value_columns[1],
                    )
                    rows.append(
                        (
                            row,
                            label,
                            month,
                            *(self.number(row, column) for column in columns),
                            kind,
                        )
                    )
        return rows


def has_product_code(label: str | None) -> bool:
    return bool(re.match("[0-9]+ - ", label or ""))


@cache
def split_sheets(tables_dir: str) -> list[Sheet]:
    grids = defaultdict(dict)
    for cell in read_rows(tables_dir, "sheet_cells"):
        grid = grids[cell["workbook_id"], cell["sheet_name"]]
        if cell["cell_text"]:
            grid[cell["row_no"], cell["col_no"]] = (
                cell["cell_text"],
                cell["cell_kind"],
            )
    return [Sheet(*key, grid) for key, grid in grids.items()]


@cache
def workbook_sheets(tables_dir: str) -> list[Sheet]:
    sheets = []
    for file in read_files(tables_dir, "workbook"):
        package = io.BytesIO(file["payload"])
        if (
            zipfile.is_zipfile(package)
            and "xl/workbook.xml" in zipfile.ZipFile(package).namelist()
        ):
            sheets += _read_workbook(file["file_id"], zipfile.ZipFile(package))
    return sheets


def _read_workbook(file_id: int, package: zipfile.ZipFile) -> list[Sheet]:
    def find_elements(part, name):
        return (
            parseString(package.read(part)).getElementsByTagName(name)
            if part in package.namelist()
            else []
        )

    def get_text(node, name):
        return "".join(
            child.data
            for element in node.getElementsByTagName(name)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = []
    for sheet_no, tab in enumerate(find_elements("xl/workbook.xml", "sheet")):
        grid = {}
        for cell in find_elements(parts[tab.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t") or "n"
            value = get_text(cell, "v")
            address = cell.getAttribute("r")
            text_by_type = {
                "inlineStr": get_text(cell, "t"),
                "e": "",
                "b": str(value == "1").upper(),
            }
            if text := (
                shared_strings[int(value)]
                if cell_type == "s"
                else text_by_type.get(cell_type, value)
            ):
                grid[int(address[1:]), ord(address[0]) - ord("A")] = (
                    text,
                    "number" if cell_type == "n" else "text",
                )
        sheets.append(Sheet(file_id, tab.getAttribute("name"), grid, sheet_no))
    return sheets


class RawNumber(str):
    """The raw text of a numeric cell."""


def make_grid_cells(rows: list[list]) -> list[tuple[int, int, str, str]]:
    return [
        (
            row_no,
            col_no,
            str(value),
            "number" if isinstance(value, int | float | RawNumber) else "text",
        )
        for row_no, row in enumerate(rows, start=1)
        for col_no, value in enumerate(row)
        if value is not None
    ]


def make_sheet_xml(rows: list[list]) -> str:
    xml_by_row = defaultdict(str)
    for row_no, col_no, text, kind in make_grid_cells(rows):
        content = (
            f"><v>{text}</v>"
            if kind == "number"
            else f' t="inlineStr"><is><t>{escape(text)}</t></is>'
        )
        xml_by_row[row_no] += f'<c r="{chr(ord("A") + col_no)}{row_no}"{content}</c>'
    return "".join(
        f'<row r="{row_no}">{xml}</row>' for row_no, xml in xml_by_row.items()
    )


def make_xlsx(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    tabs_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for part_no, (name, rows_xml) in zip(range(len(sheets), 0, -1), sheets.items()):
            part = f"xl/worksheets/sheet{part_no}.xml"
            tabs_xml += f'<sheet name={quoteattr(name)} r:id="r{part_no}"/>'
            rels_xml += f'<Relationship Id="r{part_no}" Type="{rels_ns}/worksheet" Target="/{part}"/>'
            package.writestr(
                part,
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{tabs_xml}</sheets></workbook>'
        package.writestr("xl/workbook.xml", workbook_xml)
        package.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        package.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>"
        )
    return buffer.getvalue()
