"""Detect credentials in documents, using regexes for plaintext and structural validation for encoded keys and tokens.

Base64 and hex are common in a corpus and almost always harmless, so each candidate is decoded and reported only
if it parses as a private key, is a token whose header is consistent with its signature, or is text that itself
contains a credential. Each decoding step shrinks the input, so nested encodings are followed without a depth limit.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.key_formats import (
    decode_base64,
    match_private_key,
    find_private_keys,
    get_signature_lengths,
)

# Secret kinds detected by regex alone, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")

_KEYWORD_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT_PATTERN = re.compile(
    _KEYWORD_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_ANY_HEX_PATTERN = re.compile(
    r"[0-9a-fA-F]{2}(?:[0-9a-fA-F]{30,}+|(?::\s*+[0-9a-fA-F]{2}){15,}+)", re.ASCII
)
_HEX_DIGITS_PATTERN = re.compile(r"[0-9a-fA-F]+")
# Base64 can span multiple lines, including inside string literals where the line breaks are escaped.
_LINE_BREAK_PATTERN = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
# After a full-width PEM, OpenSSH or MIME line, the break may have been replaced by a space (as in extracted
# page text) or be surrounded by email quote markers, comment markers or string concatenation syntax.
_AFTER_FULL_LINE_PATTERN = "|".join(
    rf"(?<=(?:(?<![\w+/-])|(?<=\\n))[\w+/-]{{{width}}})" for width in (64, 70, 76)
)
_LOOSE_BREAK_PATTERN = (
    rf"""(?:{_AFTER_FULL_LINE_PATTERN})(?:\\[rn]|\s(?:\+|//)(?=\s)|[\s"'>#*,])++"""
)
_BASE64_PATTERN = re.compile(
    rf"[\w+/-]{{24,}}+(?:(?:{_LOOSE_BREAK_PATTERN}|{_LINE_BREAK_PATTERN})[\w+/-]++)*+={{0,2}}",
    re.ASCII,
)
_BASE64_LINE_PATTERN = re.compile(
    r"(?!(?<=\\)[nr]|(?<=\s)(?:\+|//)\s|(?<=\s/)/\s)[\w+/-]+={0,2}", re.ASCII
)
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(([\w-]{16,}+)\.[\w-]*+\.([\w-]{24,}+)))", re.ASCII
)
_FLAT_JSON_OBJECT_PATTERN = re.compile(r"\{[^{}]*+\}")
_PRINTABLE_TEXT_PATTERN = re.compile(
    rb"(?:[\t\n\r -~]++|[\xC2-\xF4][\x80-\xBF]{1,3})*+"
)
# Every finding contains a match for this prefilter, which Arrow evaluates in linear time in C++.
_PREFILTER_PATTERN = rf"{_KEYWORD_PATTERN}|{_ACCESS_KEY_PATTERN.pattern}|[\w+/-]{{24}}|\"kty\"|(?::[0-9a-fA-F]{{2}}){{7}}|\\/"


class SecretSpan(NamedTuple):
    """A secret's kind and its zero-based, end-exclusive offsets in code points."""

    kind: str
    start: int
    end: int


def find_secrets(docs_df: DataFrame, *, whole_assignments: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Spans are sorted by start offset, and spans of different kinds may overlap. An assignment's span covers only the
    value, which is what `redact_secrets` masks; with ``whole_assignments`` it starts at the keyword. Null text
    yields an empty array. Duplicate rows are preserved and other columns are ignored.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for index, text in _iter_candidate_texts(texts):
            spans_by_row[index] = scan(text, whole_assignments=whole_assignments)
        return pa.array(
            spans_by_row,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return docs_df.select("doc_id", scan_udf("text").alias("secrets"))


def redact_secrets(docs_df: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans. All other data is unchanged."""

    def redact(text: str) -> str:
        segments, cursor = [], 0
        for span in scan(text):
            if span.start >= cursor:
                segments += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return "".join(segments) + text[cursor:]

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        replacements = {
            index: redact(text) for index, text in _iter_candidate_texts(texts)
        }
        mask = pa.array(
            [index in replacements for index in range(len(texts))], pa.bool_()
        )
        return pc.replace_with_mask(
            texts, mask, pa.array(replacements.values(), texts.type)
        )

    return docs_df.withColumn("text", redact_udf("text"))


def scan(text: str, *, whole_assignments: bool = False) -> list[SecretSpan]:
    """Return the secrets in a string, including those under any number of nested encodings."""
    group = 0 if whole_assignments else 1
    spans = [
        SecretSpan("assign", *match.span(group))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    ]
    spans += [
        SecretSpan("access", *match.span())
        for match in _ACCESS_KEY_PATTERN.finditer(text)
    ]
    spans += [
        SecretSpan("hex", *match.span()) for match in _LOWER_HEX_PATTERN.finditer(text)
    ]
    for match in _JWT_PATTERN.finditer(text):
        if len(decode_base64(match[3])) in get_signature_lengths(
            decode_base64(match[2])
        ):
            spans.append(SecretSpan("signed_token", *match.span(1)))
    for match in _FLAT_JSON_OBJECT_PATTERN.finditer(text):
        if '"kty"' in match[0] and (
            key := match_private_key(match[0].encode(errors="replace"))
        ):
            spans.append(SecretSpan(key[0], *match.span()))
    return sorted(
        [*spans, *_scan_hex(text), *_scan_escaped_base64(text)],
        key=lambda span: span.start,
    )


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    return (
        (index, texts[index].as_buffer().to_pybytes().decode(errors="replace"))
        for index in indices
    )


def _detect_decoded_secret(data: bytes) -> tuple[str, int] | None:
    """Return the kind and end offset of a private key at the start of ``data``, or of text in it that contains secrets."""
    if key := match_private_key(data):
        return key
    # All patterns are ASCII, so decoding as Latin-1 also works for UTF-8 and preserves byte offsets.
    # Ignore hex matches: a long hex string inside encoded text is usually a checksum.
    if nested_spans := [
        span for span in scan(data.decode("latin-1")) if span.kind != "hex"
    ]:
        end = _PRINTABLE_TEXT_PATTERN.match(
            data, max(span.end for span in nested_spans)
        ).end()
        return "encoded_" + nested_spans[0].kind.removeprefix("encoded_"), end
    return None


def _scan_hex(text: str) -> Iterator[SecretSpan]:
    for match in _ANY_HEX_PATTERN.finditer(text):
        segments = list(_HEX_DIGITS_PATTERN.finditer(text, *match.span()))
        digits = "".join(segment[0] for segment in segments)
        decodings = [
            bytes.fromhex(digits[offset : len(digits) - (len(digits) - offset) % 2])
            for offset in (0, 1)
        ]
        if keys := list(_find_keys_in_decodings(segments, decodings, 2, 1)):
            yield from keys
        elif secret := _detect_decoded_secret(decodings[0]):
            yield from _map_to_text_offsets(
                segments, [SecretSpan(secret[0], 0, 2 * secret[1])]
            )


def _scan_escaped_base64(text: str) -> Iterator[SecretSpan]:
    """Unescape JSON-escaped slashes, scan for Base64 secrets, and map the offsets back to the original text."""
    slash_offsets = [
        match.start() - num_removed
        for num_removed, match in enumerate(re.finditer(r"\\/", text))
    ]
    for kind, start, end in _scan_base64(text.replace("\\/", "/")):
        yield SecretSpan(
            kind,
            start + bisect_left(slash_offsets, start),
            end + bisect_left(slash_offsets, end),
        )


def _scan_base64(text: str) -> Iterator[SecretSpan]:
    for match in _BASE64_PATTERN.finditer(text):
        segments = list(_BASE64_LINE_PATTERN.finditer(text, *match.span()))
        value_spans = {
            span.start: span
            for lines in _group_wrapped_lines(segments)
            for span in _scan_base64_value(lines)
        }
        yield from (
            {span.start: span for span in _find_embedded_keys(segments)} | value_spans
        ).values()


def _find_embedded_keys(lines: list[re.Match]) -> Iterator[SecretSpan]:
    """Find private keys at any offset in a sequence of Base64 lines.

    Dashes and slashes are valid Base64 characters, so PEM armor or a path can be matched together with a key.
    Line length never increases within a key, so a longer line starts a new candidate.
    """
    boundaries = (
        i
        for i in range(1, len(lines))
        if len(lines[i][0].partition("-----")[0]) > len(lines[i - 1][0])
    )
    for start, stop in pairwise([0, *boundaries, len(lines)]):
        encoded = "".join(line[0] for line in lines[start:stop])
        yield from _find_keys_in_decodings(
            lines[start:stop],
            [decode_base64(encoded[offset:]) for offset in range(4)],
            4,
            3,
        )


def _scan_base64_value(lines: list[re.Match]) -> Iterator[SecretSpan]:
    if secret := _detect_decoded_secret(
        decode_base64("".join(line[0] for line in lines))
    ):
        # Bound the span by the decoded secret's length, so an unrelated word on the next line is excluded.
        last_index = bisect_left(
            list(accumulate(len(line[0]) for line in lines)), secret[1] * 4 / 3
        )
        yield SecretSpan(secret[0], lines[0].start(), lines[last_index].end())
        lines = lines[last_index:]
    # Equal-length lines may also be a list of separate values, so check each one individually.
    for line in lines[1:]:
        if secret := _detect_decoded_secret(decode_base64(line[0])):
            yield SecretSpan(secret[0], *line.span())


def _find_keys_in_decodings(
    segments: list[re.Match], decodings: list[bytes], block_chars: int, block_bytes: int
) -> Iterator[SecretSpan]:
    """Find private keys anywhere in a candidate, where ``decodings[i]`` is the candidate decoded from offset ``i``."""
    encoded_spans = [
        SecretSpan(
            kind,
            offset + start // block_bytes * block_chars,
            offset - (-end // block_bytes) * block_chars,
        )
        for offset, data in enumerate(decodings)
        for kind, start, end in find_private_keys(data)
    ]
    return _map_to_text_offsets(segments, encoded_spans)


def _map_to_text_offsets(
    segments: list[re.Match], encoded_spans: list[SecretSpan]
) -> Iterator[SecretSpan]:
    """Convert offsets in the concatenated segments to offsets in the source text."""
    ends = list(accumulate(len(segment[0]) for segment in segments))
    for kind, start, end in encoded_spans:
        end = min(end, ends[-1])
        first = bisect_right(ends, start)
        last = bisect_left(ends, end)
        yield SecretSpan(
            kind,
            segments[first].end() - ends[first] + start,
            segments[last].end() - ends[last] + end,
        )


def _group_wrapped_lines(lines: list[re.Match]) -> Iterator[list[re.Match]]:
    """Group lines into line-wrapped values: equal-length lines, optionally followed by one shorter line."""
    group = lines[:1]
    for line in lines[1:]:
        width = len(group[0][0])
        if len(group[-1][0]) < width or len(line[0]) > width:
            yield group
            group = []
        group.append(line)
    yield group
