"""Cached tokenization that encodes each distinct word once. Words repeat, so most of the work is a lookup.

Token ids are stored as *packed ids*: one binary value per text, with four little-endian bytes per id.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellmark.llm.batches import counts_to_offsets, pack, unpack

TOKEN_ID_DTYPE = "<u4"
# Per-task size limit for the cache of tokenized pieces.
MAX_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 16_384

_LETTER, _MARK, _BREAK, _CONTROL = 1, 2, 3, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[:32] = _CONTROL
_BYTE_CLASSES[list(b" \n")] = _BREAK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _MARK
# The last two UTF-8 bytes of every non-ASCII whitespace character. There are none above U+3000.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:]) for c in range(128, 0x3001) if chr(c).isspace()
]


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries and return the pieces and each text's offset into them."""
    data, offsets = unpack(texts)
    is_boundary = safe_split_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which a word-splitting tokenizer splits regardless of context.

    A split is safe before a space or line feed that does not follow whitespace, and before sentence
    punctuation that follows an ASCII letter. The mask has one extra element for the end of the data.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = (after == _BREAK) & (before < _BREAK) | (
        after == _MARK
    ) & (before == _LETTER)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 128))
    is_boundary[multibyte_ends + 1] = ~np.isin(
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    return is_boundary


def supports_piecewise_encoding(config: dict) -> bool:
    """Return whether this tokenizer config yields the same ids for a text encoded whole or piece by piece."""
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    if len(split_pieces(contents)[0]) > len(added_tokens) or any(
        token["rstrip"] or token["single_word"] for token in added_tokens
    ):
        return False
    first_step, *_ = _component_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    if first_step["type"] == "ByteLevel":
        return (
            first_step["use_regex"]
            and not first_step["add_prefix_space"]
            and not config["normalizer"]
        )
    splits_words = (
        first_step.get("pattern", {})
        .get("Regex", "")
        .endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    )
    return splits_words and all(
        step["type"] in ("NFC", "Lowercase")
        or step.get("pattern") == {"Regex": r"\s+"}
        and step["content"] == " "
        for step in _component_steps(config["normalizer"], "normalizers")
    )


class CachedPieceEncoder:
    """Encode texts to the same packed ids as ``encode``, calling it only for pieces that are not cached."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array], cut: bool):
        self._encode, self._cut = encode, cut
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = (
            split_pieces(texts)
            if self._cut
            else (texts.cast(pa.large_string()), np.arange(len(texts) + 1))
        )
        encoded = pieces.dictionary_encode()
        ids, token_offsets = unpack(
            self._look_up(encoded.dictionary).take(encoded.indices), TOKEN_ID_DTYPE
        )
        return pack(ids, token_offsets[piece_offsets])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batches = (
            misses.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
