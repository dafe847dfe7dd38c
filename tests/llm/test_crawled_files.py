"""Tests for indexing files from third-party crawlers. All records, including corrupt ones, are synthetic."""

import gzip
import random

import pytest

from tallydock.llm.http_messages import decode_body, page_markup, split_headers_and_body
from tallydock.llm.member_files import iter_gzip_members
from tallydock.runtime.filesystem import SharedFolder

HTTP_OK_STATUS_LINE = b"HTTP/1.1 200 OK\r\n"


def record(
    warc_type: str,
    record_id: int,
    url: str,
    block: bytes,
    *extra_headers: str,
    content_type: str = "application/http",
) -> bytes:
    headers = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:uuid:{record_id}>",
        f"WARC-Target-URI: <{url}>",
    ]
    headers += [
        *extra_headers,
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_finds_boundaries_of_gzip_members_of_any_size(tmp_path):
    contents = [
        b"",
        bytes(5_000_000),
        random.Random(0).randbytes(300_000),
        b"x",
        bytes(2**16),
    ]
    members = list(map(gzip.compress, contents))
    (tmp_path / "file").write_bytes(b"".join(members))
    actual = list(iter_gzip_members(SharedFolder(str(tmp_path)), "file"))
    assert [member[:2] for member in actual] == list(
        zip(map(len, members), map(len, contents))
    )
    assert [member.beginning[: 2**16] for member in actual] == [
        content[: 2**16] for content in contents
    ]
    assert max(len(member.beginning) for member in actual) < 2**17


@pytest.mark.parametrize(
    "field", [b"Transfer-Encoding: chunked", b"Content-Encoding: gzip"]
)
def test_body_already_decoded_by_crawler_is_unchanged(field):
    assert (
        decode_body(
            *split_headers_and_body(
                HTTP_OK_STATUS_LINE + field + b"\r\n\r\n<p>plain\r\n\r\n"
            )
        )
        == b"<p>plain\r\n\r\n"
    )


@pytest.mark.parametrize(
    "payload, charset, text",
    [
        (b'<meta charset="cp1252">\x80', None, '<meta charset="cp1252">€'),
        (b'<meta charset="cp1252">\xc3\xa9', "utf-8", '<meta charset="cp1252">é'),
        (b"\xc3\xa9\xff", "no-such-set", "é\ufffd"),
        (b"", None, ""),
    ],
)
def test_charset_decoding(payload, charset, text):
    assert page_markup(payload, charset) == text
