"""Word splitting and shingling for chunks of texts, plus hash functions shared by the sketches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dwellmark.llm.batches import counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class WordIndex(NamedTuple):
    """Dictionary-encoded words of a chunk of texts, in order, so expensive work runs once per ``distinct`` word."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordIndex:
    """Split texts into words on Unicode whitespace."""
    # Trim first: Arrow reads past a text that ends in whitespace and splits based on whatever follows in memory.
    return build_word_index(pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts)))


def build_word_index(parts: pa.Array) -> WordIndex:
    """Build a ``WordIndex`` from lists of strings, skipping empty strings."""
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    text_indices = pc.list_parent_indices(parts).to_numpy()[non_empty]
    return WordIndex(
        encoded.dictionary,
        codes[non_empty],
        text_indices,
        np.bincount(text_indices, minlength=len(parts)),
    )


def count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(text_index, code)`` pairs and their counts, ordered by text index."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate seeded pseudorandom 64-bit integers that are stable across NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word shingles, including duplicates, and each text's offset into them.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_hashes = hash_texts(words.distinct)[words.codes]
    text_indices = words.owners
    shingle_hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes[:-shift] += word_hashes[shift:] * (
            text_indices[shift:] == text_indices[:-shift]
        )
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    is_shingle_start = (
        np.arange(len(text_indices))
        < (counts_to_offsets(words.counts)[:-1] + shingle_counts)[text_indices]
    )
    return mix64(shingle_hashes[is_shingle_start]), counts_to_offsets(shingle_counts)
