"""Test that files spanning many byte ranges give the same results as small files. All data and corruption are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zipfile

import pytest
from tallydock.runtime.filesystem import SharedFolder, StorageError
from tallydock.runtime.scratch import materialize
from tallydock.sinks import files as file_sink
from tallydock.sources import archives, folders, record_ranges
from tallydock.sources.payloads import RANGE_BYTES
from tests.support.made_up_feeds import (
    WEEK_33_VIDEO_CSV,
)
from tests.support.made_up_intake import provider
from tests.support.plain_feeds import split_records

CSV_WITHOUT_GENRE = WEEK_33_VIDEO_CSV.replace("GENRE", "")


def make_file_table(spark, payloads):
    return materialize(
        spark.createDataFrame(
            list(enumerate(payloads)), "file_id bigint, payload binary"
        ),
        "files",
    )


def reference_records(payloads, separator):
    return [
        (file_id, row_no, fields)
        for file_id, payload in enumerate(payloads)
        for row_no, fields in enumerate(
            split_records(payload, separator) or [], start=1
        )
        if fields
    ]


def test_large_file_is_hashed_and_copied_with_bounded_memory(tmp_path):
    size, digest = 300 * 2**20, hashlib.sha256()
    with open(tmp_path / "huge.bin", "wb") as file:
        file.truncate(size)
    for _ in range(300):
        digest.update(bytes(2**20))
    shared_folder = SharedFolder(str(tmp_path))
    tracemalloc.start()
    ((payload, payload_path, *metadata),) = folders._read_file_content(
        str(tmp_path), RANGE_BYTES, shared_folder, ".", "huge.bin"
    )
    assert file_sink._copy_payload(
        shared_folder, "copy.bin", payload, payload_path
    ) == [(None,)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert metadata == [size, digest.hexdigest(), None] and peak_bytes < 4 * RANGE_BYTES
    for copy_path in (tmp_path / "copy.bin", tmp_path / payload_path):
        assert copy_path.stat().st_size == size
        copy_path.write_bytes(b"")


def test_finds_line_break_across_chunk_boundaries():
    for length in range(4090, 4100):
        file = io.BytesIO(b"a" * length + b"\r\nb\rc")
        assert record_ranges._find_line_start(file, 1, length + 5) == length + 2
        assert record_ranges._find_line_start(file, 1, 50) == 50


def unpacked(spark, files, root):
    files_df = materialize(
        spark.createDataFrame(files, "name string, payload binary"), "files"
    )
    return archives.unpack_archives(files_df, "name", str(root))


def test_zip_members_are_decompressed_once_for_any_compression_method(
    tmp_path, monkeypatch
):
    zip_buffer = io.BytesIO()
    opened_members = []
    original_open_entry = archives.zip_ranges.open_entry
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for method in (
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
            zipfile.ZIP_BZIP2,
            zipfile.ZIP_LZMA,
        ):
            archive.writestr(f"{method}.csv", "figures " * 99, method)

    def spy_open_entry(file, entry):
        opened_members.append(entry.member_no)
        return original_open_entry(file, entry)

    monkeypatch.setattr(archives.zip_ranges, "open_entry", spy_open_entry)
    members = list(
        archives._extract_members(
            str(tmp_path), "zip", b"a program in front" + zip_buffer.getvalue()
        )
    )
    assert [member[4] for member in members] == 4 * [
        b"figures " * 99
    ] and opened_members == [1, 2, 3, 4]


def test_storage_error_is_not_treated_as_archive_corruption(tmp_path):
    with pytest.raises(StorageError):
        list(
            archives._extract_members(
                str(tmp_path), "zip", None, str(tmp_path / "gone")
            )
        )
