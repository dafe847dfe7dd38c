"""Storage and access helpers for file payloads of any size.

A file no larger than the configured range size is stored inline in the ``payload`` column. A larger file is stored in
a shared folder and referenced by ``payload_file``. Tasks stream it or read byte ranges, and never load it in full.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.runtime.filesystem import SharedFolder, iter_chunks
from tallydock.runtime.scratch import materialize, new_scratch_folder
from tallydock.runtime.tasks import flat_map

RANGE_SETTING = "spark.tallydock.rangeBytes"
RANGE_BYTES = 4 * 2**20

CONTENT_SCHEMA = "payload binary, payload_file string, size_bytes bigint, sha256 string"


class Content(NamedTuple):
    """A file's content columns, matching `CONTENT_SCHEMA`."""

    payload: bytes | None
    payload_file: str | None
    size_bytes: int | None
    sha256: str | None


NO_CONTENT = Content(None, None, None, None)


def get_range_bytes(spark: SparkSession) -> int:
    """Return the range size in bytes configured for this session."""
    return int(spark.conf.get(RANGE_SETTING, str(RANGE_BYTES)))


def get_payload_columns(files_df: DataFrame) -> list[str]:
    """Return the payload columns present in the DataFrame, in the argument order of `open_payload`."""
    return [
        column for column in ("payload", "payload_file") if column in files_df.columns
    ]


def open_payload(payload: bytes | None, payload_file: str | None = None) -> BinaryIO:
    """Open an inline or file-backed payload as a seekable binary stream."""
    if payload_file is None:
        return io.BytesIO(payload)
    parent, _, name = payload_file.rpartition("/")
    return SharedFolder(parent).open(name)


def store_payload(stream: BinaryIO, max_inline_bytes: int, root: str) -> Content:
    """Store the rest of a stream inline if it fits in ``max_inline_bytes``, otherwise as a file under ``root``."""
    head = stream.read(max_inline_bytes + 1)
    return (
        store_inline(head)
        if len(head) <= max_inline_bytes
        else store_as_file(chain([head], iter_chunks(stream)), root)
    )


def store_inline(payload: bytes) -> Content:
    """Return the `Content` for a payload stored inline in its row."""
    return Content(payload, None, len(payload), hashlib.sha256(payload).hexdigest())


def store_as_file(chunks: Iterable[bytes], root: str) -> Content:
    """Write the chunks to a new file under ``root``, computing the checksum in the same pass."""
    name = f"large_payloads/{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with SharedFolder(root).create(name) as file:
        for chunk in chunks:
            digest.update(chunk)
            file.write(chunk)
        return Content(None, f"{root}/{name}", file.tell(), digest.hexdigest())


def describe_payload(payload: bytes | None, payload_file: str | None = None) -> Content:
    """Return a payload's `Content`, including its size and checksum, without moving the data."""
    if payload_file is None:
        return store_inline(payload)
    with open_payload(None, payload_file) as file:
        digest = hashlib.file_digest(file, "sha256")
        return Content(None, payload_file, file.tell(), digest.hexdigest())


def split_files_by_size(files_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the small files with their inline ``payload``, and the materialized large files (None if there are none).

    Large files have ``payload_file`` and ``size_bytes``. Inline payloads above the range size spill to scratch files.
    """
    spark = files_df.sparkSession
    payload_columns = get_payload_columns(files_df)
    metadata_columns = [
        column for column in files_df.columns if column not in Content._fields
    ]
    is_large = F.coalesce(
        F.octet_length("payload") > get_range_bytes(spark), F.lit(False)
    )
    if "payload_file" in payload_columns:
        is_large |= F.col("payload_file").isNotNull()
    if not files_df.where(is_large).count():
        return files_df.select(*metadata_columns, "payload"), None
    spill_to_file = partial(
        _ensure_payload_file, new_scratch_folder(spark, "large-values")
    )
    large_df = flat_map(
        files_df.where(is_large),
        spill_to_file,
        arguments=payload_columns,
        keep=metadata_columns,
        returns="payload_file string, size_bytes bigint",
    )
    return files_df.where(~is_large).select(*metadata_columns, "payload"), materialize(
        large_df, "large-files"
    )


def _ensure_payload_file(
    root: str, payload: bytes | None, payload_file: str | None = None
) -> list[tuple]:
    payload_file = payload_file or store_as_file([payload], root).payload_file
    with open_payload(None, payload_file) as file:
        return [(payload_file, file.seek(0, io.SEEK_END))]
