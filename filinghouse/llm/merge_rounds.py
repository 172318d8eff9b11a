"""Vectorised byte-pair encoding (BPE) merges, applied in rounds over a flat array of symbols."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from filinghouse.llm.arrays import lengths_to_bounds, segment_sums, concat_ranges

# Each round merges one pair per word, so the total cost is quadratic in word length.
# Longer words use a heap instead, which applies the same merges in the same order.
MAX_LENGTH_FOR_ROUNDS = 512

_NO_PAIR = (1 << 31) - 1
_TOMBSTONE = -1


class MergeTable:
    """Maps pairs of ids to their merged piece. Higher-scoring pieces have lower ranks."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._piece_of = pairs
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pieces = np.array([*pairs.values(), _TOMBSTONE])
        self._ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], _NO_PAIR
        )

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-rank pair in each word until no mergeable pairs remain."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(bounds)
        is_short = (lengths > 1) & (lengths <= MAX_LENGTH_FOR_ROUNDS)
        self._in_rounds(
            symbols,
            concat_ranges(bounds[:-1][is_short], lengths[is_short]),
            lengths[is_short],
        )
        for word_idx in np.flatnonzero(lengths > MAX_LENGTH_FOR_ROUNDS):
            span = slice(bounds[word_idx], bounds[word_idx + 1])
            symbols[span] = self._from_heap(symbols[span].tolist())
        keep_mask = symbols != _TOMBSTONE
        return symbols[keep_mask].astype(np.int32), lengths_to_bounds(
            segment_sums(keep_mask, bounds, np.int64)
        )

    def _piece(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pieces[self._pairs.get_indexer(left << 32 | right)]

    def _in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge ``symbols`` in place, one pair per word per round.

        ``positions`` indexes the symbols of unfinished words, and ``merged_ids`` holds the piece
        that each would form with the next symbol.
        """
        merged_ids = self._piece(symbols[positions], symbols[np.roll(positions, -1)])
        merged_ids[np.cumsum(lengths) - 1] = _TOMBSTONE
        while len(lengths):
            bounds = lengths_to_bounds(lengths)
            # Pack the position into the low bits so that the minimum breaks rank ties to the left.
            sort_keys = self._ranks[merged_ids] << 32 | np.arange(len(positions))
            min_keys = np.minimum.reduceat(sort_keys, bounds[:-1])
            has_merge = min_keys >> 32 != _NO_PAIR
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF

            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                merged_ids[merge_idx],
                _TOMBSTONE,
            )
            merged_ids[merge_idx] = _TOMBSTONE
            inner_idx = merge_idx[merge_idx > bounds[:-1][has_merge]]
            merged_ids[inner_idx - 1] = self._piece(
                symbols[positions[inner_idx - 1]], symbols[positions[inner_idx]]
            )
            inner_idx = merge_idx[merge_idx + 2 < bounds[1:][has_merge]]
            merged_ids[inner_idx] = self._piece(
                symbols[positions[inner_idx]], symbols[positions[inner_idx + 2]]
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            merged_ids = merged_ids[keep_mask]
            lengths = lengths[has_merge] - 1

    def _from_heap(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap: list[tuple[int, int, int]] = []

        def get_merged_piece(left: int) -> int | None:
            if left < 0 or next_idx[left] == size:
                return None
            return self._piece_of.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_candidate(left: int) -> None:
            if (piece := get_merged_piece(left)) is not None:
                heapq.heappush(heap, (self._ranks.item(piece), left, piece))

        for left in range(size):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if get_merged_piece(left) == piece:
                right = next_idx[left]
                symbols[left], symbols[right] = piece, _TOMBSTONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
