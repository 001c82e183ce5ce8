"""Synthetic edge-case documents that every operator must handle."""

import struct
import zlib

from hypothesis import strategies as st

_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2009\u3000.,!?'<|1aAsΣéß\u0301漢🏠"]
_FRAGMENTS += [" the", "'ll", "  ", "<|endoftext|>", "<|startoftext|>"]
TEXT_LISTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)

LONG_TEXT = " ".join(f"the word{i % 5003} of line{i % 7}." for i in range(120_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 34 !!",
    "word",
    "The cat sat on the mat, and the dog sat on the log.",
    "The cat sat on the mat, and the dog sat on the log.",
    "ΟΔΟΣ İstanbul é ́ 漢字とかな 🏠🏠 \x00 a  b   c　 it's  <|endoftext|> 'll\r\n",
    LONG_TEXT,
]

# Standard columns, plus names that collide with output or temporary columns or that need quoting.
EDGE_CASE_SCHEMA = """
    doc_id bigint, text string, lang string, source string,
    Score string, ids string, rate string, row string, id string, _draw string, `a.b` string"""
EXTRA_COLUMNS = ["Score", "ids", "rate", "row", "id", "_draw", "a.b"]

_ID_TEXT_PAIRS = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, EDGE_CASE_TEXTS[5]),
    (None, "a row without an id"),
]
EDGE_CASE_ROWS = [
    (doc_id, text, "en" if text else None, "web" if doc_id else None, *EXTRA_COLUMNS)
    for doc_id, text in _ID_TEXT_PAIRS
]


def is_held_out(doc_id: int) -> bool:
    """Return whether the document is held out from model training."""
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def packed(ids: list[int]) -> bytes:
    """Pack IDs as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)
