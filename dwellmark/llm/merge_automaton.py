"""A DFA that accepts exactly the token sequences that byte-pair encoding (BPE) can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with one state that accepts any sequence of base symbols. Each merge ``(u, v)`` then adds
an arc ``uv`` parallel to every path ``u, v``, and removes the arc ``v`` from the target state of ``u``.

All arcs with the same label share a target, so a state is identified by the preceding token. A dense
transition table would be quadratic in the vocabulary size. Arcs are therefore numbered so that each merge
forbids one contiguous range, including the arcs that later merges derive from ``v``, and each state is
stored as a list of forbidden ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A merge rule as (left, right, merged) token ids.
Merge = tuple[int, int, int]

# Sentinel for no token, used as the start state and the end-of-word symbol. Tables reserve their last entry for it.
NONE = -1


@dataclass(frozen=True)
class Labels:
    """A trie of the arc labels, stored as sorted ``keys`` of ``node * stride + symbol``. Node ``n`` is key ``n - 1``.

    For each token, ``lengths`` holds its symbol count and ``shorter`` the longest label that is a proper prefix of it.
    """

    stride: int
    keys: np.ndarray
    token_at: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(
        cls, vocab_size: int, symbols_by_token: Mapping[int, tuple[int, ...]]
    ) -> "Labels":
        """Build the trie from the symbol sequences of token ids below ``vocab_size``."""
        token_by_symbols = {
            symbols: token for token, symbols in symbols_by_token.items()
        }
        prefixes = {
            symbols[: end + 1]
            for symbols in token_by_symbols
            for end in range(len(symbols))
        }
        stride = vocab_size + 1
        nodes = {(): 0}
        longest_matches = [NONE]
        keys = []
        lengths = np.zeros(stride, np.int32)
        prefix_tokens = np.full(stride, NONE, np.int32)
        for prefix in sorted(sorted(prefixes), key=len):
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            keys.append(parent * stride + prefix[-1])
            longest_matches.append(
                token_by_symbols.get(prefix, longest_matches[parent])
            )
            if prefix in token_by_symbols:
                lengths[longest_matches[-1]], prefix_tokens[longest_matches[-1]] = (
                    len(prefix),
                    longest_matches[parent],
                )
        return cls(
            stride,
            np.array(keys),
            np.array(longest_matches, np.int32),
            lengths,
            prefix_tokens,
        )

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching label starting at each position of ``NONE``-terminated words."""
        deepest_nodes = np.zeros(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        nodes = 0
        depth = 0
        while len(positions):
            lookup_keys = nodes * self.stride + symbols[positions + depth]
            nodes = self.keys.searchsorted(lookup_keys, "right")
            found = self.keys[nodes - 1] == lookup_keys
            positions = positions[found]
            nodes = nodes[found]
            depth = depth + 1
            deepest_nodes[positions] = nodes
        return self.token_at[deepest_nodes]


@dataclass(frozen=True)
class MergeAutomaton:
    """A range-encoded transition table. ``closed`` holds the sorted endpoints of the cell ranges that have no arc."""

    labels: Labels
    arc_numbers: np.ndarray
    closed: np.ndarray

    @classmethod
    def compile(
        cls, vocab_size: int, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> "MergeAutomaton":
        """Build the automaton for token ids below ``vocab_size`` by applying the merges in order."""
        symbols_by_token = _expand_token_symbols(symbols, merges)
        arc_numbers, merge_ranges = _number_arcs(vocab_size, symbols, merges)
        states = {symbol: array("q") for symbol in symbols}
        for (left, right, merged), (start, end) in zip(
            merges, merge_ranges, strict=True
        ):
            if (
                left in states
                and right in states
                and bisect_right(states[left], arc_numbers[right]) % 2 == 0
            ):
                states[merged] = states[right][:]
                _insert_range(states[left], start, end)
        labels = Labels.of(
            vocab_size, {token: symbols_by_token[token] for token in states}
        )
        forbidden = np.concatenate(
            [
                np.array(states[state], np.int64) + state * labels.stride
                for state in sorted(states)
            ]
        )
        return cls(labels, np.array([*arc_numbers, 0]), forbidden)

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token. The arc's target state is the token id."""
        cells = states.astype(np.int64) * self.labels.stride + self.arc_numbers[tokens]
        return (self.closed.searchsorted(cells, "right") % 2 == 0) & (tokens != NONE)

    def walk(self, symbols: np.ndarray) -> np.ndarray:
        """Tokenize ``NONE``-terminated words, returning the token that starts at each position, or ``NONE``.

        The search is vectorized across words. Each tries its longest match first and backtracks when no label
        has an arc. Only one path leads to any position in a word, so the step count is linear in its length.
        """
        labels = self.labels
        longest_matches = self.labels.longest_at(symbols)
        state_at, output_tokens = np.full((2, len(symbols)), NONE, np.int32)
        positions = np.flatnonzero((symbols != NONE) & (np.roll(symbols, 1) == NONE))
        tokens = longest_matches[positions]
        while len(positions):
            states = state_at[positions]
            advance = self.has_arc(states, tokens)
            backtrack = tokens == NONE
            output_tokens[positions] = np.where(advance, tokens, NONE)
            positions = (
                positions
                + labels.lengths[tokens] * advance
                - labels.lengths[states] * backtrack
            )
            state_at[positions[advance]] = tokens[advance]
            tokens = np.where(
                advance,
                longest_matches[positions],
                labels.shorter[np.where(backtrack, states, tokens)],
            )
            is_active = symbols[positions] != NONE
            positions = positions[is_active]
            tokens = tokens[is_active]
        return output_tokens


def _expand_token_symbols(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    symbols_by_token = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            merged in symbols_by_token
            or left not in symbols_by_token
            or right not in symbols_by_token
        ):
            raise ValueError(
                f"token {merged} is made twice, or before one of its parts"
            )
        symbols_by_token[merged] = symbols_by_token[left] + symbols_by_token[right]
    return symbols_by_token


def _number_arcs(
    vocab_size: int, symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's arc number and the range of arcs that each merge forbids.

    Arcs are numbered in preorder: a token is followed by its right extensions, latest merge first.
    """
    subtree_sizes = [1] * vocab_size
    extensions = defaultdict(list)
    range_sizes = []
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        extensions[left].append(merged)
        range_sizes.append(subtree_sizes[right])
    arc_numbers = [0] * vocab_size
    stack = list(symbols)
    next_number = 0
    while stack:
        token = stack.pop()
        arc_numbers[token], next_number = next_number, next_number + 1
        stack.extend(reversed(extensions[token]))
    range_starts = [arc_numbers[right] for _, right, _ in merges]
    return arc_numbers, [
        (start, start + size)
        for start, size in zip(range_starts, reversed(range_sizes), strict=True)
    ]


def _insert_range(endpoints: array, start: int, end: int) -> None:
    """Insert a range in place into the sorted endpoints of disjoint ranges, merging any overlaps."""
    start_index = bisect_left(endpoints, start)
    end_index = bisect_right(endpoints, end)
    endpoints[start_index:end_index] = array(
        "q", [start] * (start_index % 2 == 0) + [end] * (end_index % 2 == 0)
    )
