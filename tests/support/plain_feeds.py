"""Plain-Python reference parsers for the retail and video files, used to verify the Spark jobs."""

import csv
import io
import re
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tallydock.settings import RETAIL_LAYOUT, VIDEO_LAYOUT
from tallydock.sources.workbooks import decode_cells
from tests.support.tables import read_files, read_rows

csv.field_size_limit(2**30)


@dataclass
class File:
    file_id: int
    batch_id: int
    folder: str
    file_name: str
    payload: bytes
    header_row_no: int | None = None
    bound: dict = field(default_factory=dict)
    fault: str | None = None
    status: str | None = None
    month_id: int | None = None
    day_id: int | None = None
    is_xlsx: bool = False
    outlets: dict = field(default_factory=dict)
    lines: list = field(default_factory=list)
    # (outlet code, product code, sales volume, sales value, stock volume)
    readings: list = field(default_factory=list)

    @classmethod
    def of(cls, row: dict) -> "File":
        return cls(
            row["file_id"],
            row["batch_id"],
            row["folder"],
            row["file_name"],
            row["payload"],
        )

    @property
    def titled(self) -> list[dict]:
        return [line for line in self.lines if line["TITRE_OEUVRE"]]


def split_records(payload: bytes, separator: str) -> list[list[str]] | None:
    try:
        return list(
            csv.reader(
                io.StringIO(payload.decode("utf-8-sig"), newline=""),
                delimiter=separator,
            )
        )
    except UnicodeDecodeError:
        return None


def get_field(record: list[str], position: int) -> str:
    return record[position].strip() if position < len(record) else ""


def number(text: str) -> Decimal | None:
    if re.fullmatch(r"[+-]?[0-9]{1,13}(\.[0-9]+)?", text):
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return None


def compute_totals(rows: list[dict]) -> tuple:
    return (
        len(rows),
        sum(row["volume"] for row in rows),
        sum(row["value"] for row in rows),
    )


def sum_readings(file: File) -> list:
    return [
        sum(reading[column] or 0 for reading in file.readings) for column in (2, 3, 4)
    ]


def first_true_condition(**conditions: bool) -> str | None:
    return next((name for name, is_true in conditions.items() if is_true), None)


def assign_statuses(files: list[File]) -> list[File]:
    failed_batch_ids = set()
    for file in files:
        file.status = (
            "TODO"
            if file.batch_id in failed_batch_ids
            else "ERR" if file.fault else "DONE"
        )
        if file.fault:
            failed_batch_ids.add(file.batch_id)
    return files


@cache
def retail_files(tables_dir: str) -> list[File]:
    calendar = read_rows(tables_dir, "calendar_days")
    return assign_statuses(
        [
            _parse_retail_file(File.of(row), calendar)
            for row in read_files(tables_dir, "retail")
        ]
    )


def retail_workbooks(tables_dir: str) -> list[File]:
    """Convert each retail workbook to padded CSV using the library's cell decoder, then parse it."""
    files = []
    for row in read_rows(tables_dir, "retail_workbooks"):
        cells, buffer = (
            list(decode_cells(lambda sheet_no, name: sheet_no == 0, row["payload"])),
            io.StringIO(),
        )
        grid = {cell[2:4]: cell[4] for cell in cells if cell[4]}
        rows, columns = (
            range(max((address[axis] for address in grid), default=0) + 1)
            for axis in (0, 1)
        )
        csv.writer(buffer).writerows(
            [grid.get((row_no, col_no)) for col_no in columns] for row_no in rows[1:]
        )
        converted = {
            "file_name": re.sub(r"(?i)\.xlsx?\Z", ".csv", row["file_name"]),
            "payload": b"\xff" if cells[0][-1] else buffer.getvalue().encode(),
        }
        files.append(
            _parse_retail_file(
                File.of(row | converted), read_rows(tables_dir, "calendar_days")
            )
        )
        files[-1].is_xlsx = row["payload"].startswith(b"PK")
    return assign_statuses(files)


def get_latest_retail_files(tables_dir: str) -> list[File]:
    return list(
        {
            (file.folder, file.month_id): file
            for file in retail_files(tables_dir)
            if not file.fault
        }.values()
    )


def _parse_retail_file(file: File, calendar: list[dict]) -> File:
    if name_match := re.fullmatch(
        r"(20[0-9]{2}12(0[1-9]|1[012]))_.*\.csv", file.file_name, re.S | re.I | re.A
    ):
        file.month_id = int(name_match[1])
        day_ids = [
            day["day_id"] for day in calendar if day["month_id"] == file.month_id
        ]
        file.day_id = day_ids[0] if len(day_ids) == 1 else None
    records, outlet_row = split_records(file.payload, ","), None
    for row_no, record in enumerate(records or [], start=1):
        if outlet_row is None and {"DEPARTURES", "AHMEDABAD"} & {
            text.upper() for text in record
        }:
            outlet_row = record
        if outlet_row is not None and get_field(record, 2):
            file.header_row_no = row_no
            break
    if file.header_row_no:
        file.outlets = {
            c: i
            for i, c in enumerate(outlet_row)
            if c.strip().upper() not in ("", "TOTAL", "STOCK")
        }
        for record in records[: file.header_row_no]:
            for position, text in enumerate(record):
                for name, headings in RETAIL_LAYOUT.headings.items():
                    if text.strip().upper() in headings:
                        file.bound.setdefault(name, (position, text))
    for record in records[file.header_row_no :] if len(file.bound) == 7 else []:
        line = {
            name: get_field(record, position)
            for name, (position, _) in file.bound.items()
        }
        if not line["name"]:
            continue
        file.lines.append(line)
        for outlet, position in file.outlets.items():
            stock, volume, value = (
                get_field(record, position + offset) for offset in range(3)
            )
            if re.fullmatch("(ARRIVAL|DEPARTURE)S?", outlet):
                if stock not in ("", "0", "-"):
                    file.readings.append(
                        (outlet, line["code"], None, None, number(stock))
                    )
                if volume not in ("", "0"):
                    file.readings.append(
                        (outlet, line["code"], number(volume), number(value), None)
                    )
    file.fault = first_true_condition(
        bad_name=file.month_id is None,
        bad_month=file.day_id is None,
        unreadable=records is None,
        missing_header=len(file.bound) < 7,
        blank_code=any(not line["code"] for line in file.lines),
        bad_number=any(
            None in reading[2:4] and reading[4] is None for reading in file.readings
        ),
    )
    return file


@cache
def video_files(tables_dir: str) -> list[File]:
    return assign_statuses(
        [
            parse_video_file(File.of(row), tables_dir)
            for row in read_files(tables_dir, "video")
        ]
    )


def get_latest_video_slices(files: list[File]) -> dict[tuple, tuple[File, list[dict]]]:
    """Map each (week, source, first day) slice to its latest file and that file's titled records in the slice."""
    latest_files = {line["slice"]: file for file in files for line in file.lines}
    return {
        key: (file, [line for line in file.titled if line["slice"] == key])
        for key, file in latest_files.items()
    }


@cache
def _load_video_lookups(tables_dir: str) -> tuple[dict, dict]:
    first_days = {
        str(day["week_id"]): day["day_id"]
        for day in reversed(read_rows(tables_dir, "calendar_days"))
    }
    source_ids = {}
    for source in read_rows(tables_dir, "video_sources"):
        source_ids[source["source_name"]] = (
            None if source["source_name"] in source_ids else source["source_id"]
        )
    return first_days, source_ids


def parse_video_file(file: File, tables_dir: str) -> File:
    first_days, source_ids = _load_video_lookups(tables_dir)
    records = split_records(file.payload, ";")
    file.header_row_no = next(
        (
            row_no
            for row_no, record in enumerate(records or [], 1)
            if get_field(record, 4)
        ),
        None,
    )
    for record in records[: file.header_row_no] if file.header_row_no else []:
        for position, text in enumerate(record):
            if text.strip().upper() in VIDEO_LAYOUT.headings.values():
                file.bound[text.strip().upper()] = (position, text)
    for row_no, record in enumerate(records if len(file.bound) == 10 else [], start=1):
        if row_no > file.header_row_no and "".join(record).strip():
            line = {
                heading: get_field(record, position)
                for heading, (position, _) in file.bound.items()
            }
            week = line["SEMAINE"][:4] + "52" + line["SEMAINE"][4:]
            platform = (
                file.folder
                + "_"
                + VIDEO_LAYOUT.shop_spellings.get(line["BOUTIQUE"], line["BOUTIQUE"])
            )
            volume, value = (
                number(line[name].replace(",", ".").replace(" ", ""))
                for name in ("VOLUMES", "CA_TTC")
            )
            key = (
                int(week) if week in first_days else None,
                source_ids.get(platform),
                first_days.get(week),
            )
            file.lines.append(
                line
                | dict(
                    row_no=row_no,
                    platform=platform,
                    slice=key,
                    volume=volume,
                    value=value,
                )
            )
    file.fault = first_true_condition(
        bad_name=not re.fullmatch(
            r"20[0-9]{2}52[0-9]{2}_.*\.csv", file.file_name, re.S
        ),
        unreadable=records is None,
        missing_header=len(file.bound) < 10,
        unknown_platform=any(line["slice"][1] is None for line in file.lines),
        unknown_week=any(line["slice"][0] is None for line in file.lines),
        bad_number=any(None in (line["volume"], line["value"]) for line in file.lines),
    )
    return file
