"""Exact JSON parsing for Arrow UDFs, using the standard library decoder.

Spark's built-in JSON functions are unsuitable: they ignore trailing content and rewrite 3.50 as 3.5,
and the variant parser rejects duplicate keys and values larger than 128 MB.
"""

import json
import re
from typing import Any

_WHITESPACE = " \t\r\n"
_PUNCTUATION = re.compile(r"[ \t\r\n]*[{:,}][ \t\r\n]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class RawNumber(str):
    """A JSON number stored as its original source text."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def build_strict_decoder() -> json.JSONDecoder:
    """Build a decoder that preserves the source text of numbers. For duplicate keys, the last value is kept."""
    return json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
    )


def try_parse_json(
    decoder: json.JSONDecoder, text: str | None, expected_type: type
) -> Any:
    """Parse ``text`` as exactly one JSON value of ``expected_type`` (``dict`` or ``list``), or return None."""
    try:
        value = decoder.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, expected_type) else None


def extract_raw_members(decoder: json.JSONDecoder, text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to the raw source text of its value."""
    members, text = {}, text.strip(_WHITESPACE)
    pos = _PUNCTUATION.match(text).end()
    while pos < len(text) - 1:
        key, pos = decoder.raw_decode(text, pos)
        start = _PUNCTUATION.match(text, pos).end()
        _, end = decoder.raw_decode(text, start)
        members[key], pos = text[start:end], _PUNCTUATION.match(text, end).end()
    return members


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with U+FFFD, since JSON can represent them but UTF-8 cannot."""
    return text if text.isascii() else _LONE_SURROGATE.sub("�", text)


def as_text(value: Any) -> str | None:
    """Return a decoded JSON string, or None for any other JSON type."""
    return replace_lone_surrogates(value) if type(value) is str else None


def as_integer(value: Any) -> int | None:
    """Return a JSON number as an int if it has no fraction or exponent and fits in 64 bits, otherwise None."""
    if type(value) is RawNumber and len(value) <= 20 and value.lstrip("-").isdigit():
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def as_double(value: Any) -> float | None:
    """Return a JSON number as a float, or None for any other JSON type."""
    return float(value) if type(value) is RawNumber else None
