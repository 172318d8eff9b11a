"""Helpers for ragged arrays stored as flat NumPy values and offsets, with Arrow conversions.

List ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into a flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def gather_and_sum(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of the ``indices`` matrix."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    # Process a few hundred rows at a time so the sums stay in the CPU cache.
    for start in range(0, len(indices), 256):
        tile = sums[start : start + 256]
        for column in indices[start : start + 256].T:
            tile += table.take(column, axis=0)
    return sums


def to_padded_blocks(
    values: np.ndarray, offsets: np.ndarray, width: int, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split each list into fixed-width blocks, padding the last. Return blocks and their offsets."""
    lengths = np.diff(offsets)
    block_offsets = lengths_to_bounds(-(-lengths // width))
    blocks = np.full(block_offsets[-1] * width, fill_value, values.dtype)
    blocks[concat_ranges(block_offsets[:-1] * width, lengths)] = values
    return blocks.reshape(-1, width), block_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using a faster ``sort`` of packed value-index pairs."""
    order = indices = np.arange(len(values))
    index_bits = len(values).bit_length()
    value_bits = 63 - index_bits
    for shift in range(0, int(values.max(initial=0)).bit_length(), value_bits):
        digits = values[order] >> shift if shift else values
        permutation = np.sort((digits & (1 << value_bits) - 1) << index_bits | indices)
        permutation &= (1 << index_bits) - 1
        order = order[permutation] if shift else permutation
    return order


class KeyIndex:
    """Hash index over 64-bit keys. Only keys that collide need a secondary lookup."""

    def __init__(self, keys: np.ndarray):
        self._bits = (2 * len(keys) + 1).bit_length()
        # Store 1-based positions, because negative indices would make ``take`` much slower.
        self._keys, self._places = np.append(0, keys), np.zeros(
            1 << self._bits, np.int32
        )
        slots = self._slots(keys)
        self._places[slots[::-1]] = np.arange(len(keys), 0, -1)
        collisions = np.flatnonzero(self._keys.take(self._places.take(slots)) != keys)
        collisions = collisions[~pd.Index(keys[collisions]).duplicated()]
        self._crowded = pd.Index(keys[collisions])
        self._crowded_places = np.append(-1, collisions)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return a position for each key, or -1 if the key is missing."""
        positions = self._places.take(self._slots(keys)).astype(np.int64)
        misses = np.flatnonzero((self._keys.take(positions) != keys) & (positions > 0))
        positions -= 1
        positions[misses] = self._crowded_places.take(
            self._crowded.get_indexer(keys[misses]) + 1
        )
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow strings to flat bytes and offsets, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array over ``data`` without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow lists to flat values and offsets, treating null lists as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
