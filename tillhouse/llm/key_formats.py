"""Structural validation that distinguishes private keys and signed tokens from random bytes."""

from __future__ import annotations

import json
from typing import NamedTuple

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30

# Encoded OIDs for key algorithms, password-based encryption (PBE) families and PKCS #7 data.
_RSA_OID = bytes.fromhex("2a864886f70d010101")
_ELLIPTIC_CURVE_OID = bytes.fromhex("2a8648ce3d0201")
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_DATA_OID = bytes.fromhex("2a864886f70d010701")
# Key sizes of X25519, X448, Ed25519 and Ed448, by OID.
_RAW_KEY_BYTES = {
    b"\x2b\x65\x6e": 32,
    b"\x2b\x65\x6f": 56,
    b"\x2b\x65\x70": 32,
    b"\x2b\x65\x71": 57,
}
_CURVE_KEY_BYTES = range(20, 73)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": range(128, 1025, 128)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class ParsedKey(NamedTuple):
    """The type and byte length of a private key found at the start of a buffer."""

    kind: str
    size: int


class _DerElement(NamedTuple):
    tag: int
    content: bytes
    end: int


class _MalformedDataError(Exception):
    """Raised when a read extends past the end of the enclosing data."""


def parse_private_key(data: bytes) -> ParsedKey | None:
    """Parse a DER or OpenSSH private key at the start of ``data``. Public keys and certificates return ``None``."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _parse_openssh_key(data)
        outer = _read_der_element(data, 0)
        kind = _detect_der_key_type(outer)
    except _MalformedDataError:
        return None
    return ParsedKey(kind, outer.end) if kind else None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether the token header is a JSON object whose ``alg`` is consistent with the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _detect_der_key_type(outer: _DerElement) -> str | None:
    elements = _members(outer)
    tags = [element.tag for element in elements]
    if _is_rsa_key(elements):
        return "rsa_key"
    if _is_ec_key(elements):
        return "ec_key"
    if tags == [_INTEGER] * 6:
        version, modulus, order = map(_decode_integer, elements[:3])
        return (
            "dsa_key" if version == 0 and order > 1 and modulus % order == 1 else None
        )
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and _decode_integer(elements[0]) < 2:
        return (
            "pkcs8_key"
            if _is_pkcs8_key(_get_oid(elements[1]), elements[2].content)
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _get_oid(elements[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and _decode_integer(elements[0]) == 3
        and _get_oid(elements[1]) == _PKCS7_DATA_OID
    ):
        return "key_store"
    return None


def _is_rsa_key(elements: list[_DerElement]) -> bool:
    """Check for a PKCS #1 key: nine integers, where the product of the two primes divides the modulus."""
    if [element.tag for element in elements[:9]] != [_INTEGER] * 9:
        return False
    version, modulus, _, _, first_prime, second_prime = map(
        _decode_integer, elements[:6]
    )
    return (
        version < 2
        and min(modulus, first_prime, second_prime) > 1
        and modulus % (first_prime * second_prime) == 0
    )


def _is_ec_key(elements: list[_DerElement]) -> bool:
    """Check for a SEC 1 key: version 1, a private scalar, then only the optional tagged curve and public point."""
    tags = [element.tag for element in elements]
    has_valid_tags = tags[:2] == [_INTEGER, _OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
    return (
        has_valid_tags
        and _decode_integer(elements[0]) == 1
        and len(elements[1].content) in _CURVE_KEY_BYTES
    )


def _is_pkcs8_key(algorithm_oid: bytes, payload: bytes) -> bool:
    """Check that a PKCS #8 payload is exactly one DER element, in the format its algorithm requires."""
    inner = _read_der_element(payload, 0)
    if not algorithm_oid or inner.end != len(payload):
        return False
    if algorithm_oid == _RSA_OID:
        return _is_rsa_key(_members(inner))
    if algorithm_oid == _ELLIPTIC_CURVE_OID:
        return _is_ec_key(_members(inner))
    return len(inner.content) == _RAW_KEY_BYTES.get(algorithm_oid, len(inner.content))


def _read_der_element(data: bytes, offset: int) -> _DerElement:
    tag, length = _read_bytes(data, offset, 2)
    offset += 2
    if length & 0x80:
        num_length_bytes = length & 0x7F
        length = int.from_bytes(_read_bytes(data, offset, num_length_bytes))
        offset += num_length_bytes
    return _DerElement(tag, _read_bytes(data, offset, length), offset + length)


def _members(sequence: _DerElement) -> list[_DerElement]:
    """Parse the entire content of a DER sequence into child elements. Return an empty list for any other type."""
    elements, offset = [], 0
    while sequence.tag == _SEQUENCE and offset < len(sequence.content):
        elements.append(_read_der_element(sequence.content, offset))
        offset = elements[-1].end
    return elements


def _get_oid(sequence: _DerElement) -> bytes:
    elements = _members(sequence)
    return elements[0].content if elements and elements[0].tag == _OID else b""


def _decode_integer(element: _DerElement) -> int:
    return int.from_bytes(element.content)


def _parse_openssh_key(data: bytes) -> ParsedKey | None:
    """Parse the cipher, KDF, KDF options, public keys and private section, which starts with two equal check ints."""
    (cipher, _, _), offset = _read_length_prefixed_strings(data, len(_OPENSSH_MAGIC), 3)
    key_count = int.from_bytes(_read_bytes(data, offset, 4))
    (*public_keys, private), end = _read_length_prefixed_strings(
        data, offset + 4, key_count + 1
    )
    is_public_valid = bool(public_keys) and all(
        _read_length_prefixed_strings(key, 0, 2)[0][0].isascii() for key in public_keys
    )
    is_private_valid = (
        len(private) >= 16
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return (
        ParsedKey("openssh_key", end) if is_public_valid and is_private_valid else None
    )


def _read_length_prefixed_strings(
    data: bytes, offset: int, count: int
) -> tuple[list[bytes], int]:
    """Read ``count`` consecutive strings with 32-bit length prefixes, and return them with the end offset."""
    strings = []
    for _ in range(count):
        strings.append(
            _read_bytes(data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4)))
        )
        offset += 4 + len(strings[-1])
    return strings, offset


def _read_bytes(data: bytes, offset: int, size: int) -> bytes:
    if offset + size > len(data):
        raise _MalformedDataError
    return data[offset : offset + size]
