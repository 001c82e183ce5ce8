"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of sequences.

Each sequence is encoded as a bit string, most significant bit first and padded to a byte boundary. Checkpoints
store the bit offset of every ``IDS_PER_BLOCK``-th id, so each block can be decoded independently.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from dwellmark.llm.batches import counts_to_offsets, spread

IDS_PER_BLOCK = 256
# A code plus up to seven preceding bits must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990)."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        item_order = np.argsort(items, kind="stable")
        leaf_masks.append(item_order < len(leaves))
        packages = items[item_order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = is_leaf[:num_selected].sum()
        lengths[order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Token ids and their code lengths, sorted by length and then id. This order fully determines the codes."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def canonical(cls, ids: np.ndarray, lengths: np.ndarray) -> "HuffmanCode":
        """Build the canonical code for the given ids and code lengths."""
        order = np.lexsort((ids, lengths))
        return cls(ids[order].astype("<u4"), lengths[order].astype(np.uint8))

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the sequences delimited by ``offsets``, returning concatenated bytes, byte offsets and checkpoints."""
        length_by_id, code_by_id = self._encoding_tables
        counts = np.diff(offsets)
        bit_offsets = counts_to_offsets(length_by_id.take(ids))
        byte_offsets = counts_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        seq_indices, block_indices = spread(block_counts(counts))
        checkpoints = (
            bit_offsets[offsets[seq_indices] + block_indices * IDS_PER_BLOCK]
            - bit_offsets[offsets[seq_indices]]
        )
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], counts
        )
        # A code spans at most two adjacent 32-bit words. Codes do not overlap, so addition acts as bitwise OR.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            word_pairs,
            bit_positions >> 5,
            code_by_id.take(ids) >> (bit_positions & 31).view(np.uint64),
        )
        words = (word_pairs >> np.uint64(32)).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, bit_positions: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at ``bit_positions`` and contain ``block_sizes`` ids, vectorised over blocks."""
        max_length, id_by_prefix, length_by_prefix = self._decoding_tables
        # Short blocks are decoded past their end; the extra ids are dropped before returning.
        padded = np.concatenate([data, np.zeros(4 * IDS_PER_BLOCK + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        decoded = np.empty((block_sizes.max(initial=0), len(block_sizes)), "<u4")
        bit_positions = bit_positions.astype(np.int64)
        for step_ids in decoded:
            prefixes = windows.take(bit_positions >> 3) >> (
                32 - max_length - (bit_positions & 7)
            ) & (2**max_length - 1)
            step_ids[:] = id_by_prefix.take(prefixes)
            bit_positions += length_by_prefix.take(prefixes)
        return decoded.T[np.arange(len(decoded)) < block_sizes[:, None]]

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each id to its code length and its code, left-aligned in 64 bits."""
        size = int(self.ids.max(initial=0)) + 1
        length_by_id = np.zeros(size, np.uint8)
        code_by_id = np.zeros(size, np.uint64)
        length_by_id[self.ids] = self.lengths
        code_by_id[self.ids] = counts_to_offsets(
            2 ** (32 - self.lengths.astype(np.int64))
        )[:-1].view(np.uint64) << np.uint64(32)
        return length_by_id, code_by_id

    @cached_property
    def _decoding_tables(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The maximum code length, and tables mapping each prefix of that length to its first id and code length."""
        max_length = int(self.lengths.max(initial=1))
        entries_per_code = 2 ** (max_length - self.lengths.astype(np.int64))
        return max_length, *(
            np.resize(np.repeat(values, entries_per_code), 2**max_length)
            for values in (self.ids, self.lengths)
        )


def block_counts(sequence_lengths: np.ndarray) -> np.ndarray:
    """Return the number of blocks, and therefore checkpoints, for each sequence length."""
    return -(-sequence_lengths // IDS_PER_BLOCK)
