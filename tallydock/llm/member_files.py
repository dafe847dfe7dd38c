"""I/O helpers for multi-member files whose members are read individually by offset and length."""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa

from tallydock.runtime.filesystem import SharedFolder

_READ_CHUNK_BYTES = 2**16
_BUFFER_BYTES = 2**22
_GZIP_MAGIC = b"\x1f\x8b\x08"


class GzipMember(NamedTuple):
    """A gzip member's compressed length, uncompressed size, and first 64 KiB or more of uncompressed content."""

    length: int
    size: int
    beginning: bytes


@contextmanager
def new_file(
    folder: SharedFolder, subfolder: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a new file's relative name and output stream. The file appears under that name only once complete.

    Each task attempt generates a unique name, so it never overwrites a file reported by another attempt.
    """
    name = f"{subfolder}/{uuid.uuid4().hex}{suffix}"
    with folder.create(name) as stream:
        yield name, stream


def read_range(folder: SharedFolder, name: str, offset: int, length: int) -> bytes:
    """Read a byte range from a file in a single request."""
    with folder.files.open_input_file(folder.path(name)) as file:
        return file.read_at(length, offset)


def iter_gzip_members(
    folder: SharedFolder, name: str, offset: int = 0
) -> Iterator[GzipMember]:
    """Yield gzip members from ``offset`` in bounded memory. Corrupt data raises ``zlib.error`` or ``EOFError``."""
    with folder.open(name, buffer_bytes=_BUFFER_BYTES) as stream:
        stream.seek(offset)
        pending = b""
        while pending := pending or stream.read(_READ_CHUNK_BYTES):
            decompressor, compressed_size, uncompressed_size, prefix = (
                zlib.decompressobj(zlib.MAX_WBITS | 16),
                0,
                0,
                b"",
            )
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_READ_CHUNK_BYTES)):
                    raise EOFError("The file ends inside a record")
                content = decompressor.decompress(chunk, _READ_CHUNK_BYTES)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                prefix += content if uncompressed_size < _READ_CHUNK_BYTES else b""
                compressed_size, uncompressed_size = compressed_size + len(chunk) - len(
                    pending
                ), uncompressed_size + len(content)
            yield GzipMember(compressed_size, uncompressed_size, prefix)


def find_next_member_offset(folder: SharedFolder, name: str, offset: int) -> int | None:
    """Return the first position after ``offset`` that matches the gzip magic bytes, or None if there is none."""
    with folder.open(name, buffer_bytes=_BUFFER_BYTES) as stream:
        start = stream.seek(offset + 1)
        while chunk := stream.read(_READ_CHUNK_BYTES + len(_GZIP_MAGIC)):
            if (match_index := chunk.find(_GZIP_MAGIC)) >= 0:
                return start + match_index
            start = stream.seek(start + _READ_CHUNK_BYTES)
    return None
