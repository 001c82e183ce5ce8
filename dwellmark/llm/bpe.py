"""Byte-pair encoding and decoding of DataFrames using a compiled merge automaton.

Text is split into words by the normalizer and pre-tokenizer from the tokenizer file. Merges are not
applied iteratively: a word's token IDs are the labels along its path through ``MergeAutomaton``.
"""

import json
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer, decoders, normalizers, pre_tokenizers

from dwellmark.functions.sql import quote
from dwellmark.llm.batches import (
    add_columns,
    counts_to_offsets,
    pack,
    to_string_list,
    text_or_empty,
    unpack,
)
from dwellmark.llm.merge_automaton import NONE, MergeAutomaton
from dwellmark.llm.pieces import (
    TOKEN_ID_DTYPE,
    CachedPieceEncoder,
    supports_piecewise_encoding,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


@dataclass(frozen=True)
class CompiledTokenizer:
    """A compiled BPE tokenizer that is serialized to tasks. Its size depends only on the vocabulary.

    ``symbols`` maps a code point to its token ID within a word (row 0) and at the end of a word (row 1).
    """

    automaton: MergeAutomaton
    labels: pa.Array
    symbols: np.ndarray
    added_tokens: dict[str, int]
    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer | None
    decoder: decoders.Decoder | None
    cuttable: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "CompiledTokenizer":
        """Compile a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processor settings."""
        return cls.from_json(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "CompiledTokenizer":
        """Compile a ``tokenizers`` JSON string, rejecting options that merges alone cannot express."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_token_configs = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_TOKEN_FLAGS
            if any(token[flag] for token in added_token_configs)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE can be compiled, not {model['type']} with {unsupported}"
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        code_points = range(max(ord(label[0]) for label in vocab if label) + 2)
        symbols = np.array(
            [
                [vocab.get(chr(cp) + suffix, NONE) for cp in code_points]
                for suffix in ("", word_suffix)
            ]
        )
        added_tokens = {token["content"]: token["id"] for token in added_token_configs}
        id_to_label = {
            token_id: label for label, token_id in (vocab | added_tokens).items()
        }
        labels = pa.array(
            [id_to_label.get(token_id) for token_id in range(max(id_to_label) + 1)],
            pa.string(),
        )
        automaton = MergeAutomaton.compile(
            len(labels), np.unique(symbols[symbols != NONE]).tolist(), merges
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "added_tokens": [], "model": _EMPTY_BPE_MODEL})
        )
        components = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.decoder
        return cls(
            automaton,
            labels,
            symbols,
            added_tokens,
            *components,
            supports_piecewise_encoding(config),
        )

    def encoder(self) -> CachedPieceEncoder:
        """Return a callable equivalent to ``encode`` that caches previously encoded words."""
        return CachedPieceEncoder(self.encode, self.cuttable)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs. Added tokens in the text, such as EOS, map directly to their IDs."""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Split each text into alternating plain-text segments and added tokens.
        split_texts = list(map(added_token_pattern.split, to_string_list(texts)))
        ids, offsets = self._encode_plain(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        text_offsets = counts_to_offsets(
            np.fromiter(map(len, split_texts), np.int64) // 2 + 1
        )
        added_token_ids = [
            self.added_tokens[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(ids, np.delete(offsets, text_offsets), added_token_ids)
        return pack(
            ids.astype(TOKEN_ID_DTYPE),
            offsets[text_offsets] + text_offsets - np.arange(len(text_offsets)),
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed IDs, skipping unknown ones. Tokens are joined with spaces if no decoder is configured."""
        ids, offsets = unpack(packed, TOKEN_ID_DTYPE)
        tokens = self.labels.take(pa.array(ids, mask=ids >= len(self.labels)))
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if self.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self.decoder.decode, token_lists.to_pylist()), pa.string())

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that contain no added tokens, returning a flat token ID array and per-text offsets."""
        words_per_text = list(map(self._words, texts))
        words = list(chain.from_iterable(words_per_text))
        word_offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").clip(
            max=self.symbols.shape[1] - 1
        )
        is_word_boundary = np.zeros(len(code_points) + 1, np.intp)
        is_word_boundary[word_offsets] = 1
        symbols = self.symbols[is_word_boundary[1:], code_points]
        # Drop out-of-vocabulary characters.
        word_offsets = counts_to_offsets(symbols != NONE)[word_offsets]
        ids = self.automaton.walk(
            np.insert(symbols[symbols != NONE], word_offsets[1:], NONE)
        )
        text_offsets = counts_to_offsets(
            np.fromiter(map(len, words_per_text), np.int64)
        )
        return (
            ids[ids != NONE],
            counts_to_offsets(ids != NONE)[word_offsets[text_offsets] + text_offsets],
        )

    def _words(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        if self.pre_tokenizer is None:
            return [text]
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]


def encode_texts(
    docs: DataFrame,
    tokenizer: CompiledTokenizer,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``ids`` (packed 4-byte little-endian token IDs) and the token count ``n_tokens``, without a shuffle.

    If ``decode`` is set, the same pass adds the output of ``decode_ids``, avoiding a second Python worker per task.

    Null or empty text produces no IDs. Runtime is linear in the text length, even for a single long word.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    encoder = tokenizer.encoder()

    def encode_chunk(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        packed = encoder(texts)
        columns = [packed, np.diff(unpack(packed, TOKEN_ID_DTYPE)[1])]
        return [*columns, tokenizer.decode(packed)] if decode else columns

    schema = "ids binary, n_tokens bigint"
    return add_columns(
        docs,
        text_or_empty(text_col),
        encode_chunk,
        f"{schema}, decoded string" if decode else schema,
    )


def decode_ids(
    df: DataFrame, tokenizer: CompiledTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Decode packed token IDs into a ``decoded`` text column. Null input decodes to an empty string."""
    packed = expr(f"coalesce({quote(ids_col)}, X'')")
    return add_columns(
        df, packed, lambda chunk: [tokenizer.decode(chunk)], "decoded string"
    )
