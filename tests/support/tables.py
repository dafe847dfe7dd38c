"""Helpers for writing small input tables and reading tables without Spark."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallydock.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Create all input tables under the folder. Omitted tables are empty, except for the calendar."""
    tables_path = folder / "tables"
    for name in SCHEMAS:
        add_rows(
            str(tables_path),
            name,
            rows_by_table.get(name, make_calendar() if name == "calendar_days" else []),
        )
    return str(tables_path)


def add_rows(tables_dir: str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    tokens = SCHEMAS[name].split()
    schema = pa.schema(
        zip(
            tokens[::2],
            (_ARROW_TYPES[type_name.removesuffix(",")] for type_name in tokens[1::2]),
        )
    )
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        {
            **row,
            **{
                key: Decimal(str(row[key]))
                for key in decimal_columns
                if row.get(key) is not None
            },
        }
        for row in rows
    ]
    table_path = Path(tables_dir) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        table_path / f"part-{len(list(table_path.iterdir())):04}.parquet",
    )


def make_calendar(
    start_date: date = date(2020, 12, 21), end_date: date = date(2025, 1, 12)
) -> list[dict]:
    """Build daily calendar rows with ISO week IDs. Only the first day of each month has a ``month_id``."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        {
            "day_id": int(f"{day:%Y%m%d}"),
            "week_id": int(f"{day:%G52%V}"),
            "month_id": int(f"{day:%Y12%m}") if day.day == 1 else None,
        }
        for day in days
    ]


def make_share_file(
    file_id: int, area: str, folder: str, name: str, content: str | bytes, batch_id=None
) -> dict:
    """Build a ``share_files`` row. By default, each file gets its own batch."""
    return {
        "file_id": file_id,
        "batch_id": file_id if batch_id is None else batch_id,
        "area": area,
        "folder": folder,
        "file_name": name,
        "modified_at": datetime(2024, 8, 1, tzinfo=UTC),
        "payload": content.encode() if isinstance(content, str) else content,
    }


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@cache
def read_rows(tables_dir: str, name: str) -> list[dict]:
    """Return all rows of a table, ordered by its first column."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def read_files(tables_dir: str, area: str) -> list[dict]:
    """Return the ``share_files`` rows for an area, in arrival order."""
    return [
        file for file in read_rows(tables_dir, "share_files") if file["area"] == area
    ]


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
