"""Parse raw email messages into a DataFrame of attachments."""

import re
from collections.abc import Iterator
from email import message_from_bytes
from email.errors import (
    CloseBoundaryNotFoundDefect,
    HeaderParseError,
    NoBoundaryInMultipartDefect,
    StartBoundaryNotFoundDefect,
)
from email.header import decode_header
from email.headerregistry import HeaderRegistry
from email.message import Message
from email.policy import Compat32
from email.utils import collapse_rfc2231_value
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.file_names import safe_name
from tallydock.runtime.sizing import repartition_if_small
from tallydock.runtime.tasks import flat_map
from tallydock.sources.payloads import open_payload

ATTACHMENT_KEY = ["message_id", "attachment_no"]

_ENCODED_WORD = r"=\?[^?\s]+\?[bBqQ]\?[^?]*\?="
_ENCODED_WORDS = re.compile(rf"{_ENCODED_WORD}(?:\s*{_ENCODED_WORD})*")

_HEADER_REGISTRY = HeaderRegistry()
# Fast path: nearly all senders match one of these two forms and can skip the slow, full header parser.
_SIMPLE_SENDER_PATTERN = re.compile(
    r"\s*(?:([\w.+-]+@[\w.-]+)|[\w .-]*<([\w.+-]+@[\w.-]+)>)\s*"
)
_BRACKETED_ADDRESS_PATTERN = re.compile(r"<\s*([^<>\s@]+@[^<>\s]+)\s*>")

# Errors the parser raises on conflicting parameters, invalid charsets and excessive nesting.
_PARSE_ERRORS = (TypeError, ValueError, RecursionError)
# Defects the parser records when MIME boundaries are missing or the message is truncated.
_BOUNDARY_DEFECTS = (
    NoBoundaryInMultipartDefect,
    StartBoundaryNotFoundDefect,
    CloseBoundaryNotFoundDefect,
)
_PAYLOAD_COLUMNS = ("raw_message", "payload_file")


def read_attachments(messages_df: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Return ``(message_id, sender, attachment_no, attachment_name, payload, safe_name)`` for each attachment.

    An attachment is any leaf MIME part with a Content-Disposition and a name, including in forwarded messages.
    If ``with_payload`` is false, bodies are not decoded and ``payload`` is null.
    """
    parts_df = read_attachments_and_defects(messages_df, with_payload=with_payload)
    return parts_df.where(F.col("attachment_no").isNotNull()).drop("defect")


def read_attachments_and_defects(
    messages_df: DataFrame, *, with_payload: bool = True
) -> DataFrame:
    """Like `read_attachments`, plus a ``defect`` column and a row for each malformed message with no attachments."""
    parts_df = read_message_parts(
        select_message_payloads(messages_df), with_payload=with_payload
    )
    return parts_df.dropna("all", subset=["attachment_no", "defect"]).withColumn(
        "safe_name", safe_name("attachment_name")
    )


def select_message_payloads(messages_df: DataFrame) -> DataFrame:
    """Select ``message_id``, ``raw_message`` and, if present, the ``payload_file`` column used for large messages."""
    return messages_df.select(
        "message_id",
        *(column for column in _PAYLOAD_COLUMNS if column in messages_df.columns),
    )


def read_message_parts(
    messages_df: DataFrame, *, with_payload: bool = True
) -> DataFrame:
    """Replace each message's raw bytes with its sender and attachments. A message with no attachments yields one row.

    If attachments may have been lost, ``defect`` is set on the message's first row: unparsable, no_headers,
    broken_structure or garbled_name.
    """
    return flat_map(
        repartition_if_small(messages_df, "message_id"),
        partial(_parts, with_payload),
        arguments=[
            column for column in _PAYLOAD_COLUMNS if column in messages_df.columns
        ],
        keep=[
            column for column in messages_df.columns if column not in _PAYLOAD_COLUMNS
        ],
        returns="sender string, attachment_no int, attachment_name string, payload binary, defect string",
    )


class _LenientMimePart(Message):
    """MIME part that treats conflicting parameters as a missing boundary, so parsing continues with sibling parts."""

    def get_boundary(self, failobj=None):
        try:
            return super().get_boundary(failobj)
        except _PARSE_ERRORS:
            return failobj


class _RawHeaderPolicy(Compat32):
    """Returns headers as unfolded text, decoding raw bytes as UTF-8. Several times faster than the default policy."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        unfolded = value.replace("\r", "").replace("\n", "")
        return (
            unfolded
            if unfolded.isascii()
            else unfolded.encode(errors="surrogateescape").decode(errors="replace")
        )


def _parts(
    with_payload: bool, raw_message: bytes | None, payload_file: str | None = None
) -> Iterator[tuple]:
    try:
        with open_payload(raw_message, payload_file) as file:
            message = message_from_bytes(
                file.read(), _LenientMimePart, policy=_RawHeaderPolicy()
            )
        leaf_parts = [
            part
            for part in message.walk()
            if not part.is_multipart() and "content-disposition" in part
        ]
        named_parts = [(_name(part), part) for part in leaf_parts]
        sender, defect = _parse_sender(message), _detect_defect(
            message, [name for name, _ in named_parts]
        )
    except _PARSE_ERRORS:
        sender, defect, named_parts = None, "unparsable", []
    attachments = [(name, part) for name, part in named_parts if name]
    for attachment_no, (name, part) in enumerate(attachments, start=1):
        payload = (part.get_payload(decode=True) or b"") if with_payload else None
        yield sender, attachment_no, name, payload, (
            defect if attachment_no == 1 else None
        )
    if not attachments:
        yield sender, None, None, None, defect


def _detect_defect(message: Message, attachment_names: list[str | None]) -> str | None:
    if not message.keys():
        return "no_headers"
    if any(
        isinstance(defect, _BOUNDARY_DEFECTS)
        for part in message.walk()
        for defect in part.defects
    ):
        return "broken_structure"
    return "garbled_name" if None in attachment_names else None


def _parse_sender(message: Message) -> str | None:
    """Return the first address in the From header, preferring one in angle brackets if the header is malformed."""
    header = message.get("from", "")
    if simple_match := _SIMPLE_SENDER_PATTERN.fullmatch(header):
        return simple_match[1] or simple_match[2]
    try:
        parsed_header = _HEADER_REGISTRY("from", header)
        candidates = [
            address.addr_spec for address in parsed_header.addresses if address.username
        ]
        is_valid = not parsed_header.defects
    except (*_PARSE_ERRORS, AttributeError, LookupError, HeaderParseError):
        candidates, is_valid = [], False
    if not is_valid:
        candidates = _BRACKETED_ADDRESS_PATTERN.findall(header) + candidates
    # Prefer addresses with a domain: an unquoted comma in a display name yields tokens that parse as local addresses.
    return max(candidates, key=lambda address: "@" in address, default=None)


def _name(part: Message) -> str | None:
    """Return the part's decoded file name, an empty string if it has none, or None if it cannot be parsed."""
    try:
        raw_name = (
            part.get_param("filename", header="content-disposition")
            or part.get_param("name")
            or ""
        )
        name = (
            collapse_rfc2231_value(raw_name)
            if isinstance(raw_name, tuple)
            else raw_name
        )
    except _PARSE_ERRORS:
        return None
    return (
        _ENCODED_WORDS.sub(_decode_encoded_words, name)
        .encode(errors="replace")
        .decode()
    )


def _decode_encoded_words(words: re.Match) -> str:
    try:
        fragments = decode_header(words[0])
        return "".join(
            fragment.decode((charset or "ascii").partition("*")[0], "replace")
            for fragment, charset in fragments
        )
    except (HeaderParseError, LookupError, ValueError):
        return words[0]
