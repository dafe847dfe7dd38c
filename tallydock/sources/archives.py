"""Extract zip, tar.gz and gz payloads in bounded memory, regardless of compressed or uncompressed size.

A zip whose uncompressed size exceeds the range size is split across tasks, each reading only its own members' bytes.
The other two formats are not splittable, so each file is streamed by a single task.
"""

import gzip
import lzma
import struct
import tarfile
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.file_names import (
    archive_kind,
    escapes_folder,
    strip_wrapper_extensions,
)
from tallydock.functions.payloads import build_fingerprint_columns
from tallydock.runtime.filesystem import iter_chunks
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint, repartition_by_cost
from tallydock.runtime.tasks import flat_map
from tallydock.sources import zip_ranges
from tallydock.sources.payloads import (
    CONTENT_SCHEMA,
    NO_CONTENT,
    Content,
    store_as_file,
    describe_payload,
    store_payload,
    open_payload,
    get_payload_columns,
    get_range_bytes,
)

# Per-archive budget for storing member bytes inline; tiny members are always inlined. The rest are
# spilled to files referenced by their rows, because Spark loads thousands of rows into memory at once.
MAX_INLINE_BYTES = 4 * 2**20
_TINY_BYTES = 16 * 2**10

# Maximum number of members buffered until the archive is validated. Also caps the members per zip part.
_MAX_BUFFERED_MEMBERS = 1000
_PARTS_PER_TASK = 8
_MEMBER_SCHEMA = f"member_no int, path string, is_corrupt boolean, {CONTENT_SCHEMA}"

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)


def unpack_archives(files_df: DataFrame, name_column: str, root: str) -> DataFrame:
    """Expand each file in a materialized table into its members. Only data extracted from archives is written again."""
    return extract_archive_members(files_df, name_column, root).unionByName(
        non_archive_members(files_df, name_column)
    )


def non_archive_members(files_df: DataFrame, name_column: str) -> DataFrame:
    """Return each non-archive file as member 0, with the same columns as `extract_archive_members`."""
    name = F.col(name_column)
    member_columns = {
        "member_no": F.lit(0),
        "out_name": strip_wrapper_extensions(name),
        "status": F.lit("ok"),
    }
    non_archive_df = files_df.where(archive_kind(name).isNull())
    content_columns = (
        {}
        if "payload_file" in files_df.columns
        else {"payload_file": F.lit(None).cast("string"), **build_fingerprint_columns()}
    )
    return non_archive_df.withColumns(member_columns | content_columns)


def extract_archive_members(
    files_df: DataFrame, name_column: str, root: str
) -> DataFrame:
    """Return one row per archive member, with ``member_no, out_name, status, size_bytes, sha256`` and its content.

    Content is stored inline in ``payload`` or, if large, in a ``payload_file`` written under ``root``.
    The format is detected from the file extension. Members are numbered from 1; a gz file yields a single member 0.
    Nested archives are not extracted. Directories are stripped from zip member names. ``status`` is one of:

    - ``ok``;
    - ``unsafe``: the member's path could escape the destination (path traversal);
    - ``too_deep``: a zip member nested more than one directory deep;
    - ``corrupt``: the file cannot be read completely, and yields a single row with its original bytes.
    """
    name = F.col(name_column)
    passthrough_columns = [
        *(column for column in files_df.columns if column not in Content._fields),
        "kind",
    ]
    extracted_df = flat_map(
        files_df.withColumn("kind", archive_kind(name)).dropna(subset="kind"),
        partial(
            _extract_members, root, part_bytes=get_range_bytes(files_df.sparkSession)
        ),
        arguments=["kind", *get_payload_columns(files_df)],
        keep=passthrough_columns,
        returns=f"part array<{zip_ranges.ENTRY_SCHEMA}>, {_MEMBER_SCHEMA}",
    )
    extracted_df = materialize(extracted_df, "members")
    members_df = extracted_df.where(F.isnull("part")).drop("part")
    parts_df = extracted_df.where(F.isnotnull("part"))
    if parts_df.count():
        members_df = members_df.unionByName(
            _extract_zip_parts(parts_df, passthrough_columns, root)
        )
    path = F.col("path")
    is_zip = F.col("kind") == "zip"
    status = (
        F.when(F.col("is_corrupt"), "corrupt")
        .when(escapes_folder(path), "unsafe")
        .when(is_zip & path.rlike("/[^/]*/"), "too_deep")
        .otherwise("ok")
    )
    out_name = (
        F.when(status != "ok", F.coalesce(path, name))
        .when(is_zip, F.substring_index(path, "/", -1))
        .otherwise(F.coalesce(path, strip_wrapper_extensions(name)))
    )
    return members_df.withColumns({"out_name": out_name, "status": status}).drop(
        "kind", "path", "is_corrupt"
    )


def is_corrupt(name_column: str) -> Column:
    """Return whether a row's ``payload`` is an archive that cannot be read completely. Extracted data is discarded."""

    @F.arrow_udf("boolean")
    def is_corrupt_udf(kinds: pa.Array, payloads: pa.Array) -> pa.Array:
        pairs = zip(kinds.to_pylist(), payloads)
        return pa.array(
            [
                kind is not None and not _is_valid_archive(kind, payload.as_py())
                for kind, payload in pairs
            ]
        )

    kind = archive_kind(F.col(name_column))
    return is_corrupt_udf(kind, F.when(kind.isNotNull(), F.col("payload")))


def _extract_zip_parts(
    parts_df: DataFrame, passthrough_columns: list[str], root: str
) -> DataFrame:
    """Extract the parts of large zips in parallel. If any part fails, the whole zip is marked corrupt."""
    repartitioned_df = repartition_by_cost(
        parts_df, F.lit(1 / _PARTS_PER_TASK), "payload_file", "member_no"
    )
    extracted_df = flat_map(
        repartitioned_df.withColumnRenamed("payload_file", "archive"),
        partial(_extract_part_members, root),
        arguments=["archive", "part"],
        keep=[*passthrough_columns, "archive"],
        returns=_MEMBER_SCHEMA,
    )
    extracted_df = materialize(extracted_df, "zip-members")
    corrupt_keys_df = with_join_hint(
        materialize(
            extracted_df.where("is_corrupt").select("archive").distinct(),
            "damaged-zips",
        )
    )
    zips_df = (
        parts_df.where(F.col("member_no") == 1)
        .drop("part")
        .withColumn("archive", F.col("payload_file"))
    )
    corrupt_columns = {"member_no": F.lit(0), "is_corrupt": F.lit(True)}
    corrupt_df = zips_df.join(corrupt_keys_df, "archive", "semi").withColumns(
        corrupt_columns
    )
    return (
        extracted_df.join(corrupt_keys_df, "archive", "anti")
        .unionByName(corrupt_df)
        .drop("archive")
    )


def _extract_members(
    root: str,
    kind: str,
    payload: bytes | None,
    payload_file: str | None = None,
    part_bytes: int = MAX_INLINE_BYTES,
) -> Iterator[tuple]:
    """Yield an archive's members once the whole archive is validated. For a large zip, yield its parts instead.

    Only a tar with too many members to buffer is decompressed twice, the first time for validation.
    """
    with open_payload(payload, payload_file) as file:
        try:
            entries = zip_ranges.read_central_directory(file) if kind == "zip" else []
            parts = zip_ranges.split_into_parts(
                entries, part_bytes, _MAX_BUFFERED_MEMBERS
            )
            members = _store_members(
                (
                    _iter_zip_streams(file, entries)
                    if kind == "zip"
                    else _iter_gzip_streams(kind, file)
                ),
                root,
            )
            buffered = (
                []
                if len(parts) > 1
                else list(islice(members, _MAX_BUFFERED_MEMBERS + 1))
            )
            is_valid = len(buffered) <= _MAX_BUFFERED_MEMBERS or _is_valid_archive(
                kind, payload, payload_file
            )
        except _CORRUPTION_ERRORS:
            is_valid = False
        if not is_valid:
            yield None, 0, None, True, *describe_payload(payload, payload_file)
        elif len(parts) > 1:
            archive_content = (
                describe_payload(None, payload_file)
                if payload_file
                else store_as_file([payload], root)
            )
            yield from (
                (part, part[0].member_no, None, False, *archive_content)
                for part in parts
            )
        else:
            yield from ((None, *member) for member in chain(buffered, members))


def _extract_part_members(root: str, archive: str, part: list[dict]) -> list[tuple]:
    with open_payload(None, archive) as file:
        try:
            return list(
                _store_members(
                    _iter_zip_streams(
                        file, [zip_ranges.ZipEntry(**entry) for entry in part]
                    ),
                    root,
                )
            )
        except _CORRUPTION_ERRORS:
            return [(None, None, True, *NO_CONTENT)]


def _store_members(
    streams: Iterable[tuple[int, str | None, BinaryIO]], root: str
) -> Iterator[tuple]:
    inline_budget = MAX_INLINE_BYTES
    for member_no, path, stream in streams:
        content = store_payload(stream, inline_budget, root)
        yield member_no, path, False, *content
        inline_budget = max(inline_budget - content.size_bytes, _TINY_BYTES)


def _is_valid_archive(
    kind: str, payload: bytes | None, payload_file: str | None = None
) -> bool:
    with open_payload(payload, payload_file) as file:
        try:
            entries = zip_ranges.read_central_directory(file) if kind == "zip" else []
            for _, _, stream in (
                _iter_zip_streams(file, entries)
                if kind == "zip"
                else _iter_gzip_streams(kind, file)
            ):
                deque(iter_chunks(stream), maxlen=0)
        except _CORRUPTION_ERRORS:
            return False
    return True


def _iter_zip_streams(
    file: BinaryIO, entries: list[zip_ranges.ZipEntry]
) -> Iterator[tuple[int, str, BinaryIO]]:
    """Yield ``(member_no, path, stream)`` for each member. A stream is only valid until the iterator advances."""
    return (
        (entry.member_no, entry.path, zip_ranges.open_entry(file, entry))
        for entry in entries
    )


def _iter_gzip_streams(
    kind: str, file: BinaryIO
) -> Iterator[tuple[int, str | None, BinaryIO]]:
    """Like `_iter_zip_streams`, for the regular files in a tar.gz or the single file in a gz."""
    if not file.read(1):
        raise EOFError("an empty file")
    file.seek(0)
    gzip_stream = gzip.GzipFile(fileobj=file, mode="rb")
    if kind == "gz":
        yield 0, None, gzip_stream
        return
    with tarfile.open(
        fileobj=gzip_stream, mode="r:", encoding="utf-8", errors="replace"
    ) as archive:
        regular_files = (entry for entry in iter(archive.next, None) if entry.isfile())
        for member_no, entry in enumerate(regular_files, start=1):
            yield member_no, entry.name, archive.extractfile(entry)
        # tarfile also stops silently at a truncated or invalid header, so check for the end-of-archive marker.
        gzip_stream.seek(archive.offset)
        if gzip_stream.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
            raise tarfile.ReadError("the archive does not end with a block of zeros")
    deque(iter_chunks(gzip_stream), maxlen=0)
