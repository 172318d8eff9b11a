"""Suffix tree contexts that are too rare to be nodes and too numerous to broadcast.

A rare context consists of a *stem*, its longest suffix that is a node, and the *prefix* tokens
before it. Prefixes are stored with one array row per position, most recent first, and 0 at
positions covered by the stem. A next-token count table covers contexts of a single length and has
array rows for symbol, stem, prefix tokens and count.

Each retained context adds a *gain* to its parent's log probability. All suffixes of a retained
context are also retained, so summing a token's gains gives the longest context's prediction.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from filinghouse.llm.arrays import KeyIndex, mix64, stable_argsort
from filinghouse.llm.suffix_tree import (
    LOG_SCALE,
    NO_NODE,
    FollowerCounts,
    Nodes,
    SuffixTree,
    estimate_discount,
    extended_keys,
    interpolate,
)

# Wildcard matching every symbol in a gains table. A symbol's own entry holds its additional gain.
ANY_SYMBOL = 0

_FILTER_WORDS = 1 << 21


class KeyFilter:
    """A bounded-size Bloom filter. With no false negatives, saturation only affects performance."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = words

    @staticmethod
    def marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bitmask for each key."""
        hashes = mix64(keys).view(np.int64)
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return hashes >> 18 & _FILTER_WORDS - 1, masks

    @classmethod
    def of_marks(cls, word_indices: np.ndarray, masks: np.ndarray) -> "KeyFilter":
        """Build a filter from word indices and bitmasks, targeting a fill ratio of at most 1/8."""
        if not len(word_indices):
            return cls()
        min_words = np.count_nonzero(np.unpackbits(masks.view(np.uint8))) // 8
        words = np.zeros(min(1 << int(min_words).bit_length(), _FILTER_WORDS), np.int64)
        np.bitwise_or.at(words, word_indices & len(words) - 1, masks)
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        word_indices, masks = self.marks(keys)
        return self.words[word_indices & len(self.words) - 1] & masks == masks


def occurrences(
    nodes: Nodes,
    symbols: np.ndarray,
    histories: list[np.ndarray],
    key_filter: KeyFilter,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positions, stems and prefixes where the last history is rare and passes the filter."""
    length = len(histories) - 1
    if key_filter.words is None:
        return symbols[:0], symbols[:0], np.zeros((length, 0), np.int64)
    positions = np.flatnonzero(histories[-1] == NO_NODE)
    for lag in range(1, length):
        positions = positions[symbols[positions - lag] != symbols[-1]]
    keys = np.zeros_like(positions)
    for lag in range(length, 0, -1):
        keys = extended_keys(keys, symbols[positions - lag])
    positions = positions[key_filter.may_hold(keys)]
    return positions, *_split_histories(symbols, histories, positions)


def longest_occurrences(
    symbols: np.ndarray, histories: list[np.ndarray], retained_filter: KeyFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``occurrences``, but for each token's longest rare history that may be retained.

    Its rare suffixes share the same partition key, so a single row can look them all up.
    """
    keys = np.zeros_like(symbols)
    lengths = np.zeros_like(symbols)
    can_extend = np.ones(len(symbols), bool)
    for length, contexts in enumerate(histories[1:], 1):
        keys = np.roll(extended_keys(keys, symbols), 1)
        positions = np.flatnonzero(can_extend & (contexts == NO_NODE))
        can_extend[positions] = retained_filter.may_hold(keys[positions])
        lengths[positions[can_extend[positions]]] = length
        can_extend &= np.roll(symbols != symbols[-1], length)
    positions = np.flatnonzero(lengths)
    stems, prefixes = _split_histories(symbols, histories, positions)
    return (
        positions,
        stems,
        prefixes * (np.arange(len(prefixes))[:, None] < lengths[positions]),
    )


def context_keys(nodes: Nodes, stems: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Return each context's hash key, which matches ``Nodes.keys`` when the prefix is empty."""
    keys = np.zeros_like(stems)
    for tokens in prefixes[::-1]:
        keys = extended_keys(keys, tokens)
    return keys + nodes.keys[stems]


def context_partition_keys(stems: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Key each context by its shortest rare suffix, co-locating it with its rare ancestors."""
    latest_tokens = np.zeros_like(stems)
    for tokens in prefixes[::-1]:
        np.copyto(latest_tokens, tokens, where=tokens != 0)
    return extended_keys(stems, latest_tokens)


def with_stem_counts(
    table: np.ndarray, nodes: Nodes, rare_counts: FollowerCounts
) -> np.ndarray:
    """Append the symbol's count after each stem suffix, for contexts whose parent is the stem.

    Counts already stored in ``nodes`` may be left at 0.
    """
    length = len(table) - 3
    indices = np.flatnonzero(~table[2 : length + 1].any(axis=0))
    counts = np.zeros((length, table.shape[1]), np.int64)
    for suffix_counts, contexts in zip(
        counts, _suffixes(nodes, table[1, indices], length)
    ):
        suffix_counts[indices] = rare_counts.count(contexts, table[0, indices])
    return np.vstack([table, counts])


def retained_gains(
    tables: Iterable[np.ndarray],
    tree: SuffixTree,
    min_count: int,
    min_divergence: float,
) -> Iterator[np.ndarray]:
    """Prune contexts by count and divergence, and yield the gains of those retained.

    ``tables`` holds one ``with_stem_counts`` table per context length, in ascending order, and
    must include all contexts for each partition key it covers.

    Yields tables of symbol, context key, gain and stem for contexts that reach ``min_divergence``
    or are a suffix of one that does. The stem is set only on ``ANY_SYMBOL`` entries.
    """
    levels: list[_Level] = []
    for table in tables:
        if level := _estimate_level(
            table, tree, levels[-1] if levels else None, min_count
        ):
            levels.append(level)
    required_keys = np.zeros(0, np.int64)
    for level in reversed(levels):
        is_retained = (level.divergence >= min_divergence) | np.isin(
            level.keys, required_keys
        )
        required_keys = level.parents[is_retained]
        indices = np.flatnonzero(is_retained[level.owners])
        context_ids = np.append(level.owners[indices], np.flatnonzero(is_retained))
        symbols = np.append(
            level.symbols[indices], np.full(len(required_keys), ANY_SYMBOL)
        )
        gains = np.append(level.gains[indices], level.backoffs[is_retained])
        stems = np.append(np.zeros_like(indices), level.stems[is_retained])
        yield np.stack([symbols, level.keys[context_ids], gains, stems]).take(
            stable_argsort(context_ids), axis=1
        )


@dataclass(frozen=True)
class _Level:
    """Estimates for the candidate contexts of a single length."""

    # One entry per context.
    keys: np.ndarray
    stems: np.ndarray
    parents: np.ndarray
    divergence: np.ndarray
    backoffs: np.ndarray
    # One entry per (context, next token) pair, with full and leave-one-out probabilities.
    owners: np.ndarray
    symbols: np.ndarray
    gains: np.ndarray
    probabilities: np.ndarray


def _estimate_level(
    table: np.ndarray, tree: SuffixTree, parent_level: _Level | None, min_count: int
) -> _Level | None:
    length = (len(table) - 3) // 2
    context_ids, keys = pd.factorize(
        context_keys(tree.nodes, table[1], table[2 : length + 2])
    )
    is_candidate = np.bincount(context_ids, table[length + 2]) >= min_count
    if not is_candidate.any():
        return None
    entries = np.flatnonzero(is_candidate[context_ids])
    context_ids, keys = (np.cumsum(is_candidate) - 1)[context_ids[entries]], keys[
        is_candidate
    ]
    symbols = table[0, entries]
    counts = table[length + 2, entries]
    representatives = np.zeros_like(keys)
    representatives[context_ids] = entries
    stems = table[1, representatives]
    parent_prefixes = table[2 : length + 1, representatives]
    parents = context_keys(tree.nodes, stems, parent_prefixes)
    has_rare_parent = parent_prefixes.any(axis=0)

    parent_probs = np.full((2, len(entries)), tree.even_probability)
    indices = np.flatnonzero(~has_rare_parent[context_ids])
    suffixes = _suffixes(tree.nodes, stems[context_ids[indices]], length)
    for contexts, suffix_counts in zip(
        suffixes, table[length + 3 :].take(entries[indices], axis=1)
    ):
        matches = tree.nodes.find(contexts, symbols[indices])
        suffix_counts = np.where(
            matches == NO_NODE, suffix_counts, tree.nodes.occurrences[matches]
        )
        for left_out, estimates in enumerate(parent_probs):
            estimates[indices] = tree.interpolated(
                contexts, suffix_counts, estimates[indices], left_out
            )
    indices = np.flatnonzero(has_rare_parent[context_ids])
    if len(indices):
        pair_index = KeyIndex(
            extended_keys(parent_level.keys[parent_level.owners], parent_level.symbols)
        )
        matches = pair_index.find(
            extended_keys(parents[context_ids[indices]], symbols[indices])
        )
        parent_probs[:, indices] = parent_level.probabilities[:, matches]

    total, n_distinct, n_singletons, n_doubletons = (
        np.bincount(context_ids, weights)
        for weights in (counts, None, counts == 1, counts == 2)
    )
    discount = estimate_discount(n_singletons, n_doubletons)
    stats = total[context_ids], n_distinct[context_ids], discount[context_ids]
    probs = np.stack(
        [
            interpolate(counts, *stats, parent_probs[n_left_out], n_left_out)
            for n_left_out in (0, 1)
        ]
    )
    divergence = (
        np.bincount(context_ids, counts * np.log(probs[1] / parent_probs[1])) / total
    )
    backoffs = _scaled_log(discount * n_distinct / total)
    gains = _scaled_log(probs[0] / parent_probs[0]) - backoffs[context_ids]
    return _Level(
        keys, stems, parents, divergence, backoffs, context_ids, symbols, gains, probs
    )


def _split_histories(
    symbols: np.ndarray, histories: list[np.ndarray], positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = np.stack([contexts[positions] for contexts in histories])
    preceding_tokens = symbols.take(
        positions - np.arange(1, len(histories))[:, None], mode="wrap"
    )
    # Longer contexts have higher node ids, so the maximum is the stem.
    return suffixes.max(axis=0), preceding_tokens * (suffixes[1:] == NO_NODE)


def _suffixes(nodes: Nodes, contexts: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the ``count`` longest suffixes of each node, ending with the node itself."""
    suffixes = [contexts]
    while len(suffixes) < count:
        suffixes.append(nodes.parent[suffixes[-1]])
    return suffixes[::-1]


def _scaled_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * LOG_SCALE).astype(np.int64)
