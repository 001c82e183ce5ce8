"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text. Each phrase
costs the logarithm of that text's length (the size of a pointer into it), and the lowest-cost language
is predicted. The training text is stored as a suffix automaton, so parsing takes one table lookup per byte.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellmark.functions.sql import quote
from dwellmark.llm.batches import add_columns, spread, text_or_empty, unpack
from dwellmark.llm.sampling import bounded_sample
from dwellmark.storage.workspace import checkpoint

UNDETERMINED = "und"

# A suffix automaton has fewer than two states per byte, so this limit keeps state ids within 16 bits.
BYTES_PER_LANGUAGE = 32_000
_PASSAGE_BYTES = 160
# Phrases never cross a segment boundary, so all segments of a text can be parsed at once.
SEGMENT_BYTES = 512
# Factor by which a language's odds increase when its parse is one phrase shorter.
_ODDS_PER_PHRASE = 4.0


@dataclass(frozen=True)
class PhraseParser:
    """A suffix automaton whose missing transitions start a new phrase.

    ``symbols`` maps a byte to a column of ``table``; column 0 is reserved for unseen bytes. A state
    ``s`` below the number of columns means that a phrase has just started with symbol ``s``.
    """

    symbols: np.ndarray
    table: np.ndarray
    length: int

    @classmethod
    def of(cls, training_text: bytes) -> "PhraseParser":
        """Build a parser for the substrings of ``training_text``."""
        alphabet = sorted(set(training_text))
        n_symbols = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = np.arange(1, n_symbols)
        transitions = _build_suffix_automaton(
            symbols[np.frombuffer(training_text, np.uint8)].tolist()
        )
        table = np.tile(
            np.arange(n_symbols, dtype=np.uint16), (n_symbols + len(transitions), 1)
        )
        for state, outgoing in enumerate(transitions):
            for symbol, target in outgoing.items():
                table[n_symbols + state, symbol] = n_symbols + target
        table[1:n_symbols] = table[table[n_symbols, 1:]]
        return cls(symbols, table, len(training_text))

    def count_phrases(self, bytes_by_position: list[np.ndarray]) -> np.ndarray:
        """Count the phrases in each segment. ``bytes_by_position[i]`` holds byte ``i`` of every segment that is long enough."""
        n_symbols = self.table.shape[1]
        flat_table = self.table.ravel()
        states = np.zeros(len(bytes_by_position[0]), np.uint16)
        phrase_counts = np.zeros(len(bytes_by_position[0]), np.int32)
        for input_bytes in bytes_by_position:
            states = flat_table.take(
                states[: len(input_bytes)] * np.intp(n_symbols)
                + self.symbols.take(input_bytes)
            )
            phrase_counts[: len(input_bytes)] += states < n_symbols
        return phrase_counts


def fit_languages(
    labelled_docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_rows: int = 200,
    total_bytes: int = 2**20,
) -> dict[str, PhraseParser]:
    """Build one parser per language on the executors, from a bounded sample.

    Each language contributes at most ``sample_rows`` distinct texts, limited to the smaller of
    ``BYTES_PER_LANGUAGE`` and an equal share of ``total_bytes``. This bounds the size of the model
    sent to the tasks. Rows with a null language or no letters are ignored, and duplicate texts
    count once.
    """
    examples = labelled_docs.select(
        col(quote(language)).cast("string").alias("lang"),
        text_or_empty(text).alias("text"),
    )
    valid_examples = examples.filter(col("text").rlike(r"\p{L}"))
    sample = checkpoint(bounded_sample(valid_examples, "text", sample_rows, per="lang"))
    max_bytes = min(
        BYTES_PER_LANGUAGE,
        total_bytes // max(sample.select("lang").distinct().count(), 1),
    )

    def build_parser(rows: pa.Table) -> pa.Table:
        parser = PhraseParser.of(
            _sample_passages(rows["text"].combine_chunks(), max_bytes)
        )
        fields = {
            "symbols": parser.symbols.tobytes(),
            "table": parser.table.tobytes(),
            "length": parser.length,
        }
        return pa.Table.from_pylist([{"lang": rows["lang"][0].as_py(), **fields}])

    serialized = sample.groupBy("lang").applyInArrow(
        build_parser, "lang string, symbols binary, table binary, length bigint"
    )
    parsers = {}
    for row in sorted(serialized.filter("length > 1").collect()):
        symbols = np.frombuffer(row.symbols, np.uint8)
        table = np.frombuffer(row.table, np.uint16).reshape(-1, int(symbols.max()) + 1)
        parsers[row.lang] = PhraseParser(symbols, table, row.length)
    return parsers


def identify_languages(
    docs: DataFrame, parsers: dict[str, PhraseParser], text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its normalized odds ``score``. Requires no shuffle.

    The normalization includes a baseline that encodes the text as literal bytes, so a text that no
    language compresses, such as one in an unknown script, scores near 0.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``parsers``
    is empty. Ties go to the first language in code point order and score at most 0.5.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    return add_columns(
        docs,
        text_or_empty(text),
        partial(_identify_languages_kernel, parsers),
        "lang_pred string, score double",
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Normalize texts to lower-case words with a single space before and after each."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def _identify_languages_kernel(
    parsers: dict[str, PhraseParser], texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    if not parsers:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    normalized = normalize_letters(texts)
    text_indices, bytes_by_position = split_segments(normalized)
    max_length = max(parser.length for parser in parsers.values())
    costs = np.array(
        [
            np.bincount(
                text_indices, parser.count_phrases(bytes_by_position), len(texts)
            )
            * (np.log(parser.length) / np.log(max_length))
            for parser in parsers.values()
        ]
    )
    baseline_costs = pc.binary_length(normalized).to_numpy() * 8 / np.log2(max_length)
    all_costs = np.vstack([costs, baseline_costs])
    odds = _ODDS_PER_PHRASE ** (all_costs.min(axis=0) - all_costs)
    scores = odds[:-1].max(axis=0) / odds.sum(axis=0)
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predicted_indices = np.where(has_letters, costs.argmin(axis=0), len(parsers))
    return (
        pa.array([*parsers, UNDETERMINED]).take(predicted_indices),
        scores * has_letters,
    )


def split_segments(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Split texts into segments, longest first, and return their text indices and their bytes grouped by position."""
    data, offsets = unpack(texts)
    text_indices, segment_indices = spread(-(-np.diff(offsets) // SEGMENT_BYTES))
    starts = offsets[text_indices] + segment_indices * SEGMENT_BYTES
    lengths = np.minimum(offsets[text_indices + 1] - starts, SEGMENT_BYTES)
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    return text_indices[order], [
        data[position:].take(starts[:count])
        for position, count in enumerate(active_counts)
    ]


def _sample_passages(texts: pa.Array, max_bytes: int) -> bytes:
    """Sample distinct passages from across the texts, so that no long or repetitive text uses up ``max_bytes``."""
    passages = {
        text[start : start + _PASSAGE_BYTES]
        for text in normalize_letters(texts).cast(pa.binary()).to_pylist()
        for start in range(0, len(text), _PASSAGE_BYTES)
    }
    return b"".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:max_bytes]


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the minimal suffix automaton's transitions. Paths from state 0 are exactly the substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
