"""Read individual ZIP members by byte offset, so that multiple tasks can process one archive in parallel."""

import io
import stat
import struct
import zipfile
from itertools import pairwise
from typing import BinaryIO, NamedTuple

ENTRY_SCHEMA = """struct<member_no: int, path: string, stored_path: string, start: bigint, end: bigint, method: int,
    packed_bytes: bigint, size_bytes: bigint, crc: bigint>"""

# Local file header fields: signature, flags, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s2xH18xHH"
# Flag masks for UTF-8 file names, and for encrypted or patched data.
_UTF8_NAME, _UNREADABLE = 0x800, 0x61


class ZipEntry(NamedTuple):
    """A regular file in the central directory, matching `ENTRY_SCHEMA`. ``start`` and ``end`` are its byte range."""

    member_no: int
    path: str
    stored_path: str
    start: int
    end: int
    method: int
    packed_bytes: int
    size_bytes: int
    crc: int


def read_central_directory(file: BinaryIO) -> list[ZipEntry]:
    """List the archive's regular files, numbered from 1, reading only the central directory."""
    with zipfile.ZipFile(file) as archive:
        members = archive.infolist()
        end_offsets = dict(
            pairwise(
                [*sorted(info.header_offset for info in members), archive.start_dir]
            )
        )
    regular_files = [
        info
        for info in members
        if not info.is_dir() and not stat.S_ISLNK(info.external_attr >> 16)
    ]
    if len(end_offsets) < len(members) or any(
        info.flag_bits & _UNREADABLE for info in regular_files
    ):
        raise zipfile.BadZipFile("members share their bytes or are encrypted")
    for info in members:
        if (
            not 0
            <= info.header_offset
            < end_offsets[info.header_offset] - info.compress_size
            or info.file_size >= 2**63
        ):
            raise zipfile.BadZipFile(f"{info.filename} has an impossible size or place")
    return [
        ZipEntry(
            member_no,
            info.filename,
            info.orig_filename,
            info.header_offset,
            end_offsets[info.header_offset],
            info.compress_type,
            info.compress_size,
            info.file_size,
            info.CRC,
        )
        for member_no, info in enumerate(regular_files, start=1)
    ]


def split_into_parts(
    entries: list[ZipEntry], part_bytes: int, max_members: int
) -> list[list[ZipEntry]]:
    """Group consecutive entries into parts of at most ``max_members`` entries and ``part_bytes`` uncompressed bytes.

    An entry larger than ``part_bytes`` gets its own part.
    """
    parts, remaining_bytes = [], -1
    for entry in entries:
        if entry.size_bytes > remaining_bytes or len(parts[-1]) == max_members:
            parts.append([])
            remaining_bytes = part_bytes
        parts[-1].append(entry)
        remaining_bytes -= entry.size_bytes
    return parts


def open_entry(file: BinaryIO, entry: ZipEntry) -> BinaryIO:
    """Open a member as a binary stream. Its CRC is verified once the stream is read to the end."""
    file.seek(entry.start)
    header = file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, flags, name_length, extra_length = struct.unpack(
        _LOCAL_HEADER_FORMAT, header
    )
    name = file.read(name_length).decode("utf-8" if flags & _UTF8_NAME else "cp437")
    content_end = file.seek(extra_length, io.SEEK_CUR) + entry.packed_bytes
    if signature != b"PK\3\4" or name != entry.stored_path or content_end > entry.end:
        raise zipfile.BadZipFile(
            f"the header of {entry.path} does not match the directory"
        )
    info = zipfile.ZipInfo(name)
    info.compress_type, info.compress_size = entry.method, entry.packed_bytes
    info.file_size, info.CRC = entry.size_bytes, entry.crc
    return zipfile.ZipExtFile(file, "r", info)
