"""A fixed-size cache of token ids for previously encoded words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinghouse.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    concat_ranges,
    mix64,
    to_strings,
)

# A key holds a word's zero-padded bytes, with its length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_MAX_IDS_PER_WORD = 12


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any existing entry.

    Words are compared byte for byte. A word that is too long for a slot, or has too many token
    ids, is not cached and is re-encoded on later lookups.
    """

    def __init__(self, slots: int, largest_id: int):
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(slots, np.uint8)
        self._ids = np.zeros(slots * _MAX_IDS_PER_WORD, np.min_scalar_type(largest_id))

    def ids_of(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        encode_fn: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word bounds. Words must be non-empty.

        ``encode_fn`` receives the deduplicated cache misses and returns a list of ids for each.
        """
        keys = _keys(data, bounds)
        slots = self._slots(keys)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])
        uncached_words = pc.dictionary_encode(to_strings(data, bounds).take(misses))
        new_ids, new_bounds = from_lists(
            encode_fn(uncached_words.dictionary).take(uncached_words.indices)
        )

        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = np.diff(new_bounds)
        id_bounds = lengths_to_bounds(counts)
        ids = self._ids.take(
            concat_ranges(slots * _MAX_IDS_PER_WORD, counts), mode="clip"
        ).astype(np.int32)
        ids[concat_ranges(id_bounds[misses], counts[misses])] = new_ids

        is_cacheable = (bounds[misses + 1] - bounds[misses] < _KEY_BYTES) & (
            counts[misses] <= _MAX_IDS_PER_WORD
        )
        target_slots, first_indices = np.unique(
            slots[misses[is_cacheable]], return_index=True
        )
        to_insert = misses[is_cacheable][first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_insert],
            counts[to_insert],
        )
        self._ids[
            concat_ranges(target_slots * _MAX_IDS_PER_WORD, counts[to_insert])
        ] = ids[concat_ranges(id_bounds[to_insert], counts[to_insert])]
        return ids, id_bounds

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(
            keys[:, 0] + (keys[:, 1] + keys[:, 2]) * np.uint64(0x9E3779B97F4A7C15)
        )
        return (hashes % np.uint64(len(self._keys))).view(np.int64)


def _keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.minimum(np.diff(bounds), _KEY_BYTES)
    keys = sliding_windows[bounds[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
