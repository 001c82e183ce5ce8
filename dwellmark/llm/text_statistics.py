"""Language-agnostic document statistics that distinguish prose from lists, spam and repetitive text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellmark.functions.sql import quote
from dwellmark.llm.batches import add_columns, counts_to_offsets, text_or_empty, unpack
from dwellmark.llm.words import (
    GOLDEN_GAMMA,
    WordIndex,
    build_word_index,
    split_words,
    count_pairs,
)

STATISTICS = (
    "words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
)

_SHORT_WORD_CHARS = 3
_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = _KINDS = range(6)
# Punctuation found in ordinary prose. Any other punctuation counts as a symbol.
_STOPS = ".!?…。！？।؟"
_PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，"


def add_text_statistics(
    docs: DataFrame, text: str = "text", name: str = "statistics"
) -> DataFrame:
    """Add a struct column of the ``STATISTICS`` as doubles. All are 0 if the text is null or has no words."""
    fields = ", ".join(f"{statistic}: double" for statistic in STATISTICS)
    return add_columns(
        docs,
        text_or_empty(text),
        lambda texts: [compute_text_statistics(texts)],
        f"{quote(name)} struct<{fields}>",
    )


def compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text in a chunk."""
    words = split_words(texts)
    lines = build_word_index(pc.split_pattern(texts, "\n"))
    text_indices, codes, term_freqs = count_pairs(words.owners, words.codes)
    class_counts, last_char_classes = _count_character_classes(words.distinct)
    lengths = class_counts.sum(axis=0)
    letter_counts = class_counts[_SMALL] + class_counts[_CAPITAL]

    def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, per_distinct_word.take(codes) * term_freqs, len(texts)
        )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_indices, term_freqs)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    trigram_text_indices, trigrams = _trigrams(words)
    total_chars = sum_per_text(lengths)
    total_letters = sum_per_text(letter_counts)
    total_trigrams = count_per_text(trigram_text_indices)
    fractions = {
        "words": (words.counts, 1),
        "words_per_line": (words.counts, lines.counts),
        "mean_word_length": (total_chars, words.counts),
        "short_word_share": (
            sum_per_text((lengths <= _SHORT_WORD_CHARS) & (letter_counts > 0)),
            words.counts,
        ),
        "letterless_word_share": (sum_per_text(letter_counts == 0), words.counts),
        "sentence_end_share": (sum_per_text(last_char_classes == _STOP), words.counts),
        "distinct_word_share": (count_per_text(text_indices), words.counts),
        "top_word_share": (max_term_freqs, words.counts),
        "doubled_word_share": (
            count_per_text(words.owners[1:][repeats_previous]),
            words.counts,
        ),
        "repeated_trigram_share": (
            total_trigrams
            - count_per_text(count_pairs(trigram_text_indices, trigrams)[0]),
            total_trigrams,
        ),
        "repeated_line_share": (
            lines.counts - count_per_text(count_pairs(lines.owners, lines.codes)[0]),
            lines.counts,
        ),
        "letter_share": (total_letters, total_chars),
        "capital_share": (sum_per_text(class_counts[_CAPITAL]), total_letters),
        "digit_share": (sum_per_text(class_counts[_DIGIT]), total_chars),
        "symbol_share": (sum_per_text(class_counts[_SYMBOL]), total_chars),
    }
    values = [
        (words.counts > 0) * fractions[name][0] / np.maximum(fractions[name][1], 1)
        for name in STATISTICS
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


def _count_character_classes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character counts by class, and the class of its last character."""
    code_points = np.frombuffer(
        unpack(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_freqs = np.bincount(code_points)
    class_lookup = np.zeros(len(char_freqs), np.intp)
    class_lookup[char_freqs > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(char_freqs)
    ]
    char_classes = class_lookup.take(code_points)
    lengths = pc.utf8_length(words).to_numpy()
    flat_indices = char_classes * len(words) + np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(flat_indices, minlength=len(_KINDS) * len(words)).reshape(
        len(_KINDS), len(words)
    )
    return counts, np.append(_SYMBOL, char_classes)[counts_to_offsets(lengths)[1:]]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    return _STOP if character in _STOPS else _PAUSE if character in _PAUSES else _SYMBOL


def _trigrams(words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of each word trigram. Identical trigrams share a code."""
    codes = words.codes.view(np.uint64)
    same_text = words.owners[2:] == words.owners[:-2]
    hashes = ((codes[:-2] * GOLDEN_GAMMA + codes[1:-1]) * GOLDEN_GAMMA + codes[2:])[
        same_text
    ]
    return (
        words.owners[2:][same_text],
        pa.array(hashes).dictionary_encode().indices.to_numpy(),
    )
