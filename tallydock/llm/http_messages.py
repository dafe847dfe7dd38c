"""Parse raw HTTP responses recorded by crawlers (RFC 9112), tolerating malformed messages."""

import re
import zlib

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE
)
# An in-page charset declaration must appear within this many leading bytes.
_CHARSET_SNIFF_BYTES = 1024


def split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. The start line is skipped."""
    head, *rest = _BLANK_LINE_PATTERN.split(message, 1)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, b"".join(rest)


def decode_body(headers: dict[str, str], body: bytes) -> bytes:
    """Decode chunked transfer encoding and gzip or zlib compression, skipping any step the body does not match."""
    if "chunked" in headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE_PATTERN.match(body):
        chunks, pos = [], 0
        while (match := _CHUNK_SIZE_PATTERN.match(body, pos)) and (
            size := int(match[1], 16)
        ):
            pos = match.end() + size
            chunks.append(body[match.end() : pos])
        body = b"".join(chunks)
    if headers.get("content-encoding", "").lower() not in ("gzip", "x-gzip", "deflate"):
        return body
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(body)
    except zlib.error:
        return body


def get_charset(headers: dict[str, str]) -> str | None:
    """Return the lowercase charset from the Content-Type header, if any."""
    return (
        match[1].lower()
        if (match := _CHARSET_PATTERN.search(headers.get("content-type", "")))
        else None
    )


def page_markup(payload: bytes, charset: str | None) -> str:
    """Decode the payload using ``charset`` if given, otherwise the page's declared charset, falling back to UTF-8."""
    if not charset and (
        match := _CHARSET_PATTERN.search(
            payload[:_CHARSET_SNIFF_BYTES].decode("latin-1")
        )
    ):
        charset = match[1]
    try:
        # Some codecs can produce lone surrogates, so round-trip through UTF-8 to replace them.
        return (
            payload.decode(charset or "utf-8", "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, UnicodeError):
        return payload.decode(errors="replace")
