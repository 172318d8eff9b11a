"""Length-limited canonical Huffman encoding and decoding, vectorized with NumPy."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from filinghouse.llm.arrays import lengths_to_bounds
from filinghouse.steps import InputError

# A codeword and the 7 bits that may precede it in its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unseen symbols get 0."""
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise InputError(
            f"{len(symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    leaf_weights = counts[symbols].astype(np.int64)

    is_leaf_by_level, weights = [], leaf_weights[:0]
    for _ in range(max_bits):
        weights = np.concatenate(
            [leaf_weights, weights[: len(weights) - 1 : 2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(leaf_weights))
        weights = weights[order]

    # A symbol's code gains one bit per level where it is among the lowest-weight items selected.
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaf_weights) - 2, 1)
    for is_leaf in reversed(is_leaf_by_level):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code. Codewords ascend by (length, symbol), so the lengths define them."""

    lengths: np.ndarray

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps each pattern of ``_longest`` bits to its first symbol."""
        symbols = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        entries_per_symbol = 1 << (
            self._longest - self.lengths[symbols].astype(np.int64)
        )
        return np.repeat(symbols, entries_per_symbol).astype(np.int32)

    @cached_property
    def _words(self) -> np.ndarray:
        """Each symbol's codeword, left-aligned in a 64-bit integer."""
        symbols, first_indices = np.unique(self._table, return_index=True)
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[symbols] = first_indices.astype(np.uint64) << np.uint64(
            64 - self._longest
        )
        return codewords

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more symbols MSB-first and return the bytes and each block's bit offset."""
        bit_offsets = lengths_to_bounds(self.lengths[symbols])
        word_indices = bit_offsets[:-1] >> 6
        shifts = (bit_offsets[:-1] & 63).view(np.uint64)
        codewords = self._words[symbols]
        first_indices = np.flatnonzero(np.diff(word_indices, prepend=-1))
        last_indices = np.append(first_indices[1:], len(symbols)) - 1
        packed = np.append(
            np.bitwise_or.reduceat(codewords >> shifts, first_indices), np.uint64(0)
        )
        # Only the last codeword that starts in a 64-bit word can overflow into the next one.
        packed[1:] |= (
            codewords[last_indices]
            << (np.uint64(63) - shifts[last_indices])
            << np.uint64(1)
        )
        return (
            packed.astype(">u8").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:block_size],
        )

    def decode(
        self, data: np.ndarray, block_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` symbols from each bit offset in lockstep and concatenate the blocks."""
        num_steps = int(counts.max(initial=0))
        padded = np.concatenate([data, np.zeros(4 * num_steps + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        symbols = np.empty((num_steps, len(counts)), np.int32)
        for row in symbols:
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self._longest - (bit_offsets & 7)
            )
            self._table.take(lookahead & (1 << self._longest) - 1, out=row, mode="clip")
            bit_offsets += self.lengths.take(row)
        return symbols.T[np.arange(num_steps) < counts[:, None]]
