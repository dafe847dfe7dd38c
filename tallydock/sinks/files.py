"""Write files from the executors. Each write is atomic, so tasks are safe to retry."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.filesystem import (
    MAX_NAME_BYTES,
    SharedFolder,
    StorageError,
    iter_chunks,
)
from tallydock.runtime.tasks import flat_map
from tallydock.sources.payloads import open_payload

# The object store key length limit, minus headroom for the root prefix.
_MAX_PATH_BYTES = 900


def safe_file_path(folder: Column, name: Column) -> Column:
    """Build a file path relative to a root, or null if the path is invalid or would escape the folder."""
    parts = F.split(F.concat(folder, F.lit("/"), name), "/")
    parts = F.filter(
        parts, lambda part, index: ~part.isin("", ".") | (index == F.size(parts) - 1)
    )
    path = F.array_join(parts, "/")
    all_parts_valid = F.forall(
        parts,
        lambda part: ~part.isin("", ".", "..")
        & (F.octet_length(part) <= MAX_NAME_BYTES),
    )
    return F.when(
        all_parts_valid
        & ~path.contains("\0")
        & (F.octet_length(path) <= _MAX_PATH_BYTES),
        path,
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``payload``, falling back to ``payload_file``, to its ``stored_path`` if it has one.

    Writes are lazy and run when the result is computed. The result has the non-payload columns plus
    ``error``: a failed copy is reported there and does not stop the others.
    """
    folder = SharedFolder(root)
    payload_columns = ["payload", "payload_file"]
    return flat_map(
        files.withColumn(
            "payload", F.when(F.col("stored_path").isNotNull(), F.col("payload"))
        ),
        partial(_copy_payload, folder),
        arguments=["stored_path", *payload_columns],
        keep=[column for column in files.columns if column not in payload_columns],
        returns="error string",
        threads=folder.threads,
    )


def write_lines(lines: DataFrame, root: str) -> DataFrame:
    """Stream each ``line`` to its ``stored_path`` in ``line_no`` order; return each path with its ``error``, if any.

    Null lines are skipped, so use one to create an empty file. Files are never held in memory in full.
    """
    folder = SharedFolder(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        results = (
            (
                path,
                _write_chunks(
                    folder,
                    path,
                    (f"{line}\n".encode() for _, line in file_rows if line is not None),
                ),
            )
            for path, file_rows in groupby(rows, lambda row: row[0])
        )
        for chunk in batched(results, 1000):
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*chunk)],
                ["stored_path", "error"],
            )

    sorted_lines = lines.repartition("stored_path").sortWithinPartitions(
        "stored_path", "line_no"
    )
    return sorted_lines.select("stored_path", "line").mapInArrow(
        write_partition, "stored_path string, error string"
    )


def _copy_payload(
    root: SharedFolder,
    path: str | None,
    payload: bytes | None,
    payload_file: str | None,
) -> list[tuple]:
    return [
        (
            path
            and _write_chunks(
                root, path, _read(payload_file) if payload is None else [payload]
            ),
        )
    ]


def _read(payload_file: str) -> Iterator[bytes]:
    with open_payload(None, payload_file) as file:
        yield from iter_chunks(file)


def _write_chunks(root: SharedFolder, path: str, chunks: Iterable[bytes]) -> str | None:
    try:
        with root.create(path) as file:
            for chunk in chunks:
                file.write(chunk)
    except (OSError, StorageError) as error:
        return str(error)
    return None
