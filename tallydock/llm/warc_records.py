"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import gzip
import hashlib
import re
import string
from typing import NamedTuple
from urllib.parse import quote

from tallydock.llm.http_messages import get_charset, decode_body, split_headers_and_body

_ID_PREFIX = "<urn:page:"
_INTERNAL_ID_PATTERN = re.compile(rf"{_ID_PREFIX}(-?[0-9]+)>")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "".join(sorted(set(string.punctuation) - set('"<>')))
_DOUBLE_CRLF = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has the payload's size and digest, but another record stores the bytes."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    charset: str | None
    payload: bytes | None


def encode_page(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Encode a page as a response record, or as a revisit if ``refers_to`` identifies a page with the same payload."""
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{_ID_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return _encode_gzip_member(warc_headers, http_headers + payload)
    return _encode_gzip_member(
        {
            **warc_headers,
            "WARC-Refers-To": f"{_ID_PREFIX}{refers_to}>",
            "WARC-Profile": _REVISIT_PROFILE,
        },
        http_headers,
    )


def decode_page(member: bytes) -> WarcRecord:
    """Decode a response or revisit record.

    Corrupt input raises an error: gzip verifies the checksum and this function validates the lengths. Fields
    missing from a third-party revisit are null. A response without a digest gets the SHA-1 of its payload.
    """
    record = gzip.decompress(member)
    warc_headers, block_offset = _parse_warc_headers(record, len(record))
    http_headers, body = split_headers_and_body(
        record[block_offset : -len(_DOUBLE_CRLF)]
    )
    digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if warc_headers["warc-type"] == "revisit":
        refers_to = (
            _parse_page_id(warc_headers["warc-refers-to"])
            if "warc-refers-to" in warc_headers
            else None
        )
        size = (
            int(http_headers["content-length"])
            if re.fullmatch("[0-9]{1,18}", http_headers.get("content-length", ""))
            else None
        )
        return WarcRecord(
            *_extract_id_and_url(warc_headers),
            "revisit",
            refers_to,
            size,
            digest,
            get_charset(http_headers),
            None,
        )
    payload = decode_body(http_headers, body)
    digest = digest or _compute_digest(payload)
    return WarcRecord(
        *_extract_id_and_url(warc_headers),
        "response",
        None,
        len(payload),
        digest,
        get_charset(http_headers),
        payload,
    )


def parse_page_identity(
    record_prefix: bytes, record_size: int
) -> tuple[int, str] | None:
    """Parse the page id and URL from a record's leading bytes. Return None unless it is an HTTP response or revisit."""
    headers, _ = _parse_warc_headers(record_prefix, record_size)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    is_capture = (
        headers["warc-type"] == "revisit"
        or headers["warc-type"] == "response"
        and is_http
    )
    return _extract_id_and_url(headers) if is_capture else None


def _encode_headers(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _DOUBLE_CRLF
    )


def _encode_gzip_member(headers: dict, block: bytes) -> bytes:
    record = (
        _encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_warc_headers(
    record_prefix: bytes, record_size: int
) -> tuple[dict[str, str], int]:
    """Return a record's WARC headers and the offset of its content block."""
    headers, remainder = split_headers_and_body(record_prefix)
    block_offset = len(record_prefix) - len(remainder)
    is_record = record_prefix.startswith(b"WARC/1.") and headers.keys() >= {
        "warc-type",
        "warc-record-id",
        "content-length",
    }
    if (
        not is_record
        or block_offset + int(headers["content-length"]) + len(_DOUBLE_CRLF)
        != record_size
    ):
        raise ValueError("Not one whole WARC record")
    return headers, block_offset


def _extract_id_and_url(headers: dict[str, str]) -> tuple[int, str]:
    return _parse_page_id(headers["warc-record-id"]), headers.get(
        "warc-target-uri", "about:blank"
    ).strip("<>")


def _parse_page_id(record_id: str) -> int:
    """Return the page id embedded in an internal record id, or a 64-bit hash of any other record id."""
    if (id_match := _INTERNAL_ID_PATTERN.fullmatch(record_id)) and -(2**63) <= int(
        id_match[1]
    ) < 2**63:
        return int(id_match[1])
    return int.from_bytes(hashlib.sha1(record_id.encode()).digest()[:8], signed=True)
