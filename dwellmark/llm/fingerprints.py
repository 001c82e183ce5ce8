"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of lower-case words weighted by term frequency. Two fingerprints match in a
sample with probability equal to the bags' generalised Jaccard similarity: the sum of the per-word minimum
weights divided by the sum of the maximum weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from dwellmark.functions.sql import quote
from dwellmark.llm.batches import add_columns, pack_rows, text_or_empty
from dwellmark.llm.words import random_uint64, split_words, count_pairs, hash_texts

# Each sample is stored as a 16-bit hash, so the collision probability is 1 in 65,536.
_DIGITS_PER_SAMPLE = 4
# Two uniform variates for each of the two gamma variates, plus one for the offset.
_UNIFORMS_PER_DRAW = 5
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def add_fingerprints(
    docs: DataFrame,
    text_cols: dict[str, str] | None = None,
    samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add fingerprint columns as hex strings with four digits per sample. Requires no shuffle.

    ``text_cols`` maps each output column to its source text column; by default ``fingerprint`` is
    computed from ``text``. Identical texts get identical fingerprints. A text that is null or has no
    words gets all zeros. Duplicate rows are preserved, and empty input produces empty output.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    source = array(*map(text_or_empty, text_cols.values()))
    schema = ", ".join(f"{quote(name)} string" for name in text_cols)
    return add_columns(
        docs,
        source,
        partial(_fingerprint_kernel, len(text_cols), samples, seed),
        schema,
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching samples in two fingerprint columns, from 0 to 1, or null if either is null."""

    def split_samples(col_name: str) -> str:
        return f"regexp_extract_all({quote(col_name)}, '.{{{_DIGITS_PER_SAMPLE}}}', 0)"

    match_count = f"array_size(array_remove(zip_with({split_samples(left_col)}, {split_samples(right_col)}, (a, b) -> a = b), false))"
    return expr(
        f"{match_count} * {_DIGITS_PER_SAMPLE} / octet_length({quote(left_col)})"
    )


def weighted_minhash(texts: pa.Array, samples: int, seed: int) -> np.ndarray:
    """Return a 16-bit hash of the sampled word and its quantised weight level for each text and sample."""
    words = split_words(pc.utf8_lower(texts))
    doc_indices, word_ids, weights = count_pairs(words.owners, words.codes)
    signatures = np.zeros((len(texts), samples), np.uint16)
    if not len(doc_indices):
        return signatures
    # A draw depends only on the word and its weight, so compute it once per distinct pair.
    terms = pa.array(word_ids << 32 | weights).dictionary_encode()
    term_indices = terms.indices.to_numpy().astype(np.intp)
    distinct_terms = terms.dictionary.to_numpy()
    keys, labels = (
        hash_texts(words.distinct)[distinct_terms >> 32]
        .view(np.uint32)
        .reshape(-1, 2)
        .T.copy()
    )
    log_weights = np.log(distinct_terms & 0xFFFFFFFF).astype(np.float32)
    doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    multipliers = (
        random_uint64(seed, samples * _UNIFORMS_PER_DRAW)
        .astype(np.uint32)
        .reshape(samples, -1)
        | 1
    )
    # Values are non-negative, so a (label, value) record viewed as a uint64 sorts by value.
    draws = np.empty(len(distinct_terms), [("label", "<u4"), ("value", "<f4")])
    for sample in range(samples):
        draws["value"], levels = _draw(
            *(_hash_to_uniform(keys, multiplier) for multiplier in multipliers[sample]),
            log_weights,
        )
        draws["label"] = labels + levels
        min_draws = np.minimum.reduceat(
            draws.view("<u8").take(term_indices), doc_starts
        )
        signatures[doc_indices[doc_starts], sample] = min_draws.astype(np.uint16)
    return signatures


def _draw(*inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's value and level from five uniforms and its log weight. The minimum value is sampled."""
    u1, u2, u3, u4, offset, log_weights = inputs
    # The negative log of the product of two uniform variates follows Gamma(2, 1).
    step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
    levels = np.floor(log_weights / step + offset)
    return scale * np.exp(step * (offset - levels - 1)), levels.astype(np.int32).view(
        np.uint32
    )


def _hash_to_uniform(keys: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Map each key to a value strictly between 0 and 1 using multiply-shift hashing."""
    return (keys * multiplier >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24


def _fingerprint_kernel(
    count: int, samples: int, seed: int, rows: pa.Array
) -> list[pa.Array]:
    signatures = weighted_minhash(rows.flatten(), samples, seed)
    digits = _HEX_DIGITS[
        signatures[:, :, None] >> np.array([12, 8, 4, 0], np.uint16) & 15
    ].reshape(len(signatures), -1)
    return [pack_rows(digits[column::count]) for column in range(count)]
