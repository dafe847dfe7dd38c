"""Detect key material by its structure. Public keys, certificates and truncated keys are not matched."""

import base64
import binascii
import json
import re
from collections.abc import Iterator

_DER_SEQUENCE_TAG = 0x30
_DER_CONSTRUCTED_BIT = 0x20
# One letter per ASN.1 tag: integer, bit string, octet string, null, object identifier.
_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "s", 0x05: "n", 0x06: "o"}
# Private key structures from RFC 8017, RFC 5915, RFC 5958 and RFC 7292, plus OpenSSL's DSA format.
_DER_KEY_PATTERNS = {
    "rsa_private_key": re.compile(r"\(vi{8}(\(.*\))?\)"),
    "dsa_private_key": re.compile(r"\(vi{5}\)"),
    "ec_private_key": re.compile(r"\(vs(\[.*\])?\)"),
    "pkcs8_private_key": re.compile(r"\(v\(o.*\)s(\[.*\])?\??\)"),
    "encrypted_private_key": re.compile(r"\(\(o\(.*\)\)s\)"),
    "pkcs12_store": re.compile(r"\(v\(o\[s\]\)(\(.*\))?\)"),
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# A DER key is a sequence that starts with either a version number or an algorithm identifier sequence.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7F]|\x81.|\x82..|\x83...)"
_KEY_START_PATTERN = re.compile(
    rb"(?s)(?=\x30%b(?:\x02\x01|\x30%b\x06)|%b)"
    % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN, _OPENSSH_MAGIC)
)
# Signature lengths in bytes by algorithm (RFC 7518, RFC 8037). RSA signature length depends on the key size.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 up to the first padding character. Return empty bytes if decoding fails."""
    unpadded = text.partition("=")[0]
    try:
        return base64.b64decode(
            unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "==", altchars="-_"
        )
    except binascii.Error:
        return b""


def match_private_key(data: bytes, start: int = 0) -> tuple[str, int] | None:
    """Return the kind and end offset of the private key at ``start``, or ``None`` if there is none."""
    try:
        if data.startswith(_OPENSSH_MAGIC, start):
            return "openssh_private_key", _find_openssh_key_end(data, start)
        if data.startswith(b"{", start):
            fields, length = _parse_json_object(data[start:])
            return (
                ("json_web_key", start + length)
                if "kty" in fields and fields.keys() & {"d", "k"}
                else None
            )
        if data.startswith(bytes([_DER_SEQUENCE_TAG]), start):
            structure, end = _parse_der_structure(data, start)
            return next(
                (
                    (kind, end)
                    for kind, pattern in _DER_KEY_PATTERNS.items()
                    if pattern.fullmatch(structure)
                ),
                None,
            )
    except ValueError:
        pass
    return None


def find_private_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each binary private key in ``data``, skipping keys nested inside another."""
    end = 0
    for match in _KEY_START_PATTERN.finditer(data):
        if match.start() >= end and (key := match_private_key(data, match.start())):
            kind, end = key
            yield kind, match.start(), end


def get_signature_lengths(header: bytes) -> list[int] | range:
    """Return the valid signature lengths for a JWT header, or an empty list if the header is not recognized."""
    algorithm = _parse_json_object(header)[0].get("alg")
    return _SIGNATURE_BYTES.get(algorithm, []) if isinstance(algorithm, str) else []


def _parse_json_object(data: bytes) -> tuple[dict, int]:
    """Return the JSON object at the start of ``data`` (an empty dict if there is none) and its end offset."""
    try:
        parsed, end = json.JSONDecoder().raw_decode(data.decode("latin-1"))
    except (ValueError, RecursionError):
        return {}, 0
    return parsed if isinstance(parsed, dict) else {}, end


def _parse_der_structure(data: bytes, offset: int) -> tuple[str, int]:
    """Return a string describing the structure of the DER value at ``offset``, and the value's end offset.

    Nesting depth is unlimited, and children must fill their parent exactly. A sequence is written ``(...)`` and any
    other constructed value ``[...]``. A leading one-byte integer, such as a version number, is written ``v``.
    """
    tokens, stack = [], []
    while stack or not tokens:
        limit = stack[-1][0] if stack else len(data)
        if offset + 2 > limit:
            raise ValueError("no room for a value")
        tag = data[offset]
        length = data[offset + 1]
        content_start = offset + 2
        if length & 0x80:
            content_start += length & 0x7F
            length = int.from_bytes(data[offset + 2 : content_start])
        if content_start + length > limit:
            raise ValueError("a value is longer than what holds it")
        if tag & _DER_CONSTRUCTED_BIT:
            opening, closing = "()" if tag == _DER_SEQUENCE_TAG else "[]"
            tokens.append(opening)
            stack.append((content_start + length, closing))
            offset = content_start
        else:
            is_version = data.startswith(b"\x02\x01", offset) and tokens[-1] in "(["
            tokens.append("v" if is_version else _TAG_LETTERS.get(tag, "?"))
            offset = content_start + length
        while stack and stack[-1][0] == offset:
            tokens.append(stack.pop()[1])
    return "".join(tokens), offset


def _find_openssh_key_end(data: bytes, start: int) -> int:
    """Return the end offset by skipping the length-prefixed cipher, KDF, KDF options, public keys and private section."""

    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise ValueError("cut off")
        return int.from_bytes(data[offset : offset + 4])

    offset = start + len(_OPENSSH_MAGIC)
    for _ in range(3):
        offset += 4 + read_uint32(offset)
    num_keys, offset = read_uint32(offset), offset + 4
    for _ in range(num_keys):
        offset += 4 + read_uint32(offset)
    private_length = read_uint32(offset)
    if (
        not num_keys
        or not private_length
        or private_length % 8
        or offset + 4 + private_length > len(data)
    ):
        raise ValueError("no whole private section")
    return offset + 4 + private_length
