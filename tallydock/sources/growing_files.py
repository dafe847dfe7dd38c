"""Incrementally read the data appended to text files since the previous read."""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.filesystem import SharedFolder, StorageError, iter_chunks
from tallydock.runtime.sizing import repartition_by_cost
from tallydock.runtime.tasks import flat_map
from tallydock.sources.folders import (
    PATH_COLUMNS,
    classify_read_error,
    estimate_read_cost,
)

# A file's size and mtime at the last read, the offset after its last complete line, and a hash of the preceding bytes.
BOOKMARK_SCHEMA = (
    "size_bytes bigint, modified_at timestamp, bytes_read bigint, tail_sha256 string"
)

_TAIL_BYTES = 2**16


def read_appended_lines(
    listing_df: DataFrame, bookmarks_df: DataFrame, root: str
) -> DataFrame:
    """Return new lines and updated bookmarks for the listed files. Files with unchanged size and mtime are not opened.

    Lines are emitted in bounded chunks, each a ``payload`` ending at offset ``bytes_read``, followed by the file's
    bookmark (`BOOKMARK_SCHEMA`) or its ``problem``. An unterminated last line is read, then re-read once it grows.
    A rewritten file is read from the start. A changed file is considered rewritten if it has not grown or if the
    64 KiB before its bookmark differ.
    """
    size = F.col("size_bytes")
    file_version = F.struct("size_bytes", "modified_at")
    previous_df = bookmarks_df.select(
        *PATH_COLUMNS, file_version.alias("then"), "bytes_read", "tail_sha256"
    )
    changed_df = listing_df.join(previous_df, PATH_COLUMNS, "left").where(
        ~file_version.eqNullSafe(F.col("then"))
    )
    changed_df = changed_df.select(
        *PATH_COLUMNS,
        size,
        "modified_at",
        F.when(size > F.col("then.size_bytes"), F.col("bytes_read"))
        .otherwise(0)
        .alias("start"),
        F.col("tail_sha256").alias("expected_tail"),
    )
    return flat_map(
        repartition_by_cost(
            changed_df, estimate_read_cost(size - F.col("start")), *PATH_COLUMNS
        ),
        partial(_read_new_lines, SharedFolder(root)),
        arguments=[*PATH_COLUMNS, "start", "expected_tail"],
        keep=[*PATH_COLUMNS, "size_bytes", "modified_at"],
        returns="payload binary, bytes_read bigint, tail_sha256 string, problem string",
    )


def _read_new_lines(
    drive: SharedFolder, folder: str, name: str, start: int, expected_tail: str | None
) -> Iterator[tuple]:
    try:
        with drive.open(folder, name) as file:
            offset, partial_line = (
                file.seek(
                    start if _compute_tail_digest(file, start) == expected_tail else 0
                ),
                bytearray(),
            )
            for chunk in iter_chunks(file):
                if last_line_end := chunk.rfind(b"\n") + 1:
                    offset += len(partial_line) + last_line_end
                    yield bytes(partial_line) + chunk[
                        :last_line_end
                    ], offset, None, None
                    partial_line.clear()
                partial_line += chunk[last_line_end:]
            if partial_line:
                yield bytes(partial_line), offset + len(partial_line), None, None
            yield None, offset, _compute_tail_digest(file, offset), None
    except StorageError as error:
        yield None, None, None, classify_read_error(error)


def _compute_tail_digest(file: BinaryIO, end: int) -> str:
    start = file.seek(max(end - _TAIL_BYTES, 0))
    return hashlib.sha256(file.read(end - start)).hexdigest()
