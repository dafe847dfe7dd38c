"""Decode Excel files into a table of cells like ``sheet_cells``. Rows are 1-based and columns are 0-based.

The format (.xlsx or .xls) is detected from the file signature, not the extension.
"""

import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import repartition_if_small
from tallydock.runtime.tasks import flat_map
from tallydock.sources import compound_file, xls, xlsx
from tallydock.sources.payloads import open_payload, get_payload_columns

SHEET_KEY = ["workbook_id", "sheet_name"]

# Predicate on a sheet's index and name that selects the sheets to read.
SheetFilter = Callable[[int, str], bool]

_CELL_SCHEMA = "sheet_no int, sheet_name string, row_no int, col_no int, cell_text string, cell_kind string"
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    SyntaxError,
)
_CELL_BATCH_SIZE = 200_000


class Workbooks(NamedTuple):
    """Non-empty cells with their sheet index ``sheet_no``, and ``(file_id, error)`` rows for unreadable files.

    Every sheet also has a placeholder cell in row 0, so that empty and skipped sheets can be listed.
    """

    cells: DataFrame
    unreadable: DataFrame


def read_workbooks(
    files_df: DataFrame, wanted: SheetFilter = lambda sheet_no, name: True
) -> Workbooks:
    """Decode each file's payload once, on the executors. Sheets rejected by ``wanted`` are not decompressed."""
    decoded_df = flat_map(
        repartition_if_small(
            files_df.select(
                F.col("file_id").alias("workbook_id"), *get_payload_columns(files_df)
            ),
            "workbook_id",
        ),
        partial(decode_cells, wanted),
        arguments=get_payload_columns(files_df),
        keep=["workbook_id"],
        returns=f"{_CELL_SCHEMA}, error string",
    )
    materialized_df = materialize(decoded_df, "sheet-cells")
    error = F.col("error")
    unreadable_df = materialized_df.where(error.isNotNull()).select(
        F.col("workbook_id").alias("file_id"), error
    )
    return Workbooks(materialized_df.where(error.isNull()).drop("error"), unreadable_df)


def is_legacy_xls() -> Column:
    """Return whether a row's ``payload`` starts with the Excel 97-2003 file signature."""
    return F.col("payload").substr(1, len(compound_file.SIGNATURE)) == F.lit(
        compound_file.SIGNATURE
    )


def decode_cells(
    wanted: SheetFilter, payload: bytes | None, payload_file: str | None = None
) -> Iterable[tuple]:
    """Return all cells of a workbook in order, or a single error row, but never a partial result.

    A large workbook is therefore validated in one full pass and streamed in a second. It is only sorted in memory if
    it has duplicate or out-of-order cell addresses, which Excel never writes. For duplicates, the last value is kept.
    """
    try:
        cells = _decode_cells(wanted, payload, payload_file)
        buffered_cells = list(islice(cells, _CELL_BATCH_SIZE))
        if len(buffered_cells) == _CELL_BATCH_SIZE:
            if all(
                cell[:4] < next_cell[:4]
                for cell, next_cell in pairwise(chain(buffered_cells, cells))
            ):
                return _decode_cells(wanted, payload, payload_file)
            buffered_cells = _decode_cells(wanted, payload, payload_file)
        return sorted({cell[:4]: cell for cell in buffered_cells}.values())
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [
            (None, None, None, None, None, None, f"{type(error).__name__}: {error}")
        ]


def _decode_cells(
    wanted: SheetFilter, payload: bytes | None, payload_file: str | None
) -> Iterator[tuple]:
    with open_payload(payload, payload_file) as file:
        signature = file.read(len(compound_file.SIGNATURE))
        sheets = (
            xls.read_tabs(signature + file.read())
            if signature == compound_file.SIGNATURE
            else xlsx.read_tabs(file)
        )
        for sheet_no, (name, cells) in enumerate(sheets):
            yield sheet_no, name, 0, 0, None, None, None
            if wanted(sheet_no, name):
                yield from ((sheet_no, name, *cell, None) for cell in cells if cell[2])
