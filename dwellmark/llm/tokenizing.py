"""Tokenize DataFrame text columns with the ``tokenizers`` library."""

import json
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from dwellmark.llm.batches import (
    add_columns,
    counts_to_offsets,
    pack,
    to_string_list,
    text_or_empty,
    unpack,
)
from dwellmark.llm.pieces import (
    TOKEN_ID_DTYPE,
    CachedPieceEncoder,
    supports_piecewise_encoding,
    safe_split_mask,
)

_PIECES_PER_BATCH = 256


def tokenize(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, text: str = "text"
) -> DataFrame:
    """Add a packed ``ids`` column with each text's token ids from ``tokenizers``, followed by ``end_id``.

    No special tokens, truncation or padding are applied. Null or empty text yields only ``end_id``.
    The tokenizer file is read on the driver, so executors do not need access to it.
    """
    encoder = build_library_encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = unpack(encoder(texts), TOKEN_ID_DTYPE)
        return [
            pack(np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets)))
        ]

    return add_columns(docs, text_or_empty(text), encode, "ids binary")


def build_library_encoder(tokenizer_json: str) -> CachedPieceEncoder:
    """Build an encoder that maps texts to packed ids, given the JSON contents of any tokenizer file."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if (
        supports_piecewise_encoding(config)
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and _covers_all_bytes(config["model"])
    ):
        return CachedPieceEncoder(
            partial(_encode_concatenated, tokenizer, _token_byte_lengths(config)),
            cut=True,
        )
    return CachedPieceEncoder(
        partial(_encode_each, tokenizer), supports_piecewise_encoding(config)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode one text per call so the library uses only the task's own core."""
    ids_per_text = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in to_string_list(texts)
    ]
    return pack(
        np.fromiter(chain.from_iterable(ids_per_text), TOKEN_ID_DTYPE),
        counts_to_offsets(list(map(len, ids_per_text))),
    )


def _encode_concatenated(
    tokenizer: Tokenizer, byte_lengths: np.ndarray, pieces: pa.Array
) -> pa.Array:
    """Halve encoding cost by concatenating pieces at safe boundaries, then splitting their ids by byte length."""
    data, offsets = unpack(pieces)
    keep_boundary = ~safe_split_mask(data)[offsets] | (
        np.arange(len(offsets)) % _PIECES_PER_BATCH == 0
    )
    ids, _ = unpack(
        _encode_each(
            tokenizer, pack(data, offsets[keep_boundary]).view(pa.large_string())
        ),
        TOKEN_ID_DTYPE,
    )
    return pack(ids, counts_to_offsets(byte_lengths[ids]).searchsorted(offsets))


def _covers_all_bytes(model: dict) -> bool:
    """Return whether a byte-level model's tokens always cover the input bytes exactly."""
    is_plain_bpe = model["type"] == "BPE" and not (
        model["end_of_word_suffix"] or model["continuing_subword_prefix"]
    )
    return is_plain_bpe and all(
        byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet()
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
