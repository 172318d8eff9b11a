"""Data structures and probability estimation for a word-level probabilistic suffix tree.

A node is a frequent n-gram, and its parent is that n-gram without its first token. Node 0 is the
empty sequence. A frequent word's symbol is its node id; any other word's symbol is its hash, which
is always negative.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinghouse.llm.arrays import KeyIndex, mix64
from filinghouse.llm.words import find_words

END = -1
ROOT = 0
NO_NODE = -1
# Log probabilities are summed as fixed-point integers at this scale, so sums are order-independent.
LOG_SCALE = float(1 << 32)

_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ASCII-lowercased word hashes followed by ``END``, and its token count."""
    words = find_words(pc.ascii_lower(texts))
    hashes = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    return np.insert(hashes, words.bounds[1:], END), np.diff(words.bounds) + 1


def _pair_keys(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(symbols).view(np.int64) + contexts


def extended_keys(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one symbol. The empty sequence hashes to 0."""
    return _pair_keys(keys, symbols) * _HASH_MULTIPLIER


def estimate_discount(n_singletons: np.ndarray, n_doubletons: np.ndarray) -> np.ndarray:
    """Estimate each context's absolute discount from how many followers occur once and twice."""
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def interpolate(
    counts: np.ndarray,
    total: np.ndarray,
    distinct: np.ndarray,
    discount: np.ndarray,
    backoff_probs: np.ndarray,
    held_out: int,
) -> np.ndarray:
    """Apply one step of absolute discounting, interpolating with the lower-order probabilities."""
    counts = counts - held_out
    total = total - held_out
    distinct = distinct - held_out * (counts == 0)
    mass = np.maximum(counts - discount, 0) + discount * distinct * backoff_probs
    return np.divide(mass, total, out=backoff_probs.copy(), where=total > 0)


class FollowerCounts:
    """Counts of (context, symbol) pairs, built from a table of symbol, context and count."""

    def __init__(self, table: np.ndarray):
        symbols, contexts, counts = table
        self._index = KeyIndex(_pair_keys(contexts, symbols))
        self._counts = np.append(0, counts)

    def count(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the count of each pair, or 0 if it is not in the table."""
        return self._counts.take(self._index.find(_pair_keys(contexts, symbols)) + 1)


EMPTY_FOLLOWER_COUNTS = FollowerCounts(np.zeros((3, 0), np.int64))


@dataclass(frozen=True)
class Nodes:
    """The frequent n-grams. Node ``i`` is ``prefix[i]`` followed by ``symbol[i]``."""

    word_hashes: np.ndarray = field(default_factory=partial(np.zeros, 0, np.int64))
    prefix: np.ndarray = field(default_factory=partial(np.full, 1, NO_NODE))
    symbol: np.ndarray = field(default_factory=partial(np.zeros, 1, np.int64))
    occurrences: np.ndarray = field(default_factory=partial(np.zeros, 1, np.int64))
    parent: np.ndarray = field(default_factory=partial(np.full, 1, NO_NODE))

    def __len__(self) -> int:
        return len(self.parent)

    @cached_property
    def _words(self) -> KeyIndex:
        return KeyIndex(self.word_hashes)

    @cached_property
    def _pairs(self) -> KeyIndex:
        return KeyIndex(self.prefix << 32 | self.symbol)

    @cached_property
    def keys(self) -> np.ndarray:
        """The hash of each node's n-gram."""
        keys, start = np.zeros(len(self), np.int64), 1
        while start < len(self):
            level = slice(start, start + np.count_nonzero(self.prefix[start:] < start))
            keys[level] = extended_keys(keys[self.prefix[level]], self.symbol[level])
            start = level.stop
        return keys

    def grown(self, frequent_ngrams: np.ndarray) -> "Nodes":
        """Return a copy with one more level, built from a table of symbol, context and count."""
        # Give the most frequent n-grams the smallest ids, for compression and memory locality.
        symbols, contexts, counts = frequent_ngrams.take(
            np.argsort(-frequent_ngrams[2], kind="stable"), axis=1
        )
        if len(self) == 1:
            word_hashes = symbols
            symbols = np.arange(1, len(symbols) + 1)
            parents = np.full(len(symbols), ROOT)
        else:
            word_hashes = self.word_hashes
            parents = self.find(self.parent[contexts], symbols)
        return Nodes(
            word_hashes,
            np.append(self.prefix, contexts),
            np.append(self.symbol, symbols),
            np.append(self.occurrences, counts),
            np.append(self.parent, parents),
        )

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to symbols."""
        nodes = self._words.find(hashes) + 1
        return np.where(nodes > 0, nodes, hashes)

    def find(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the node for each (context, symbol) pair, or ``NO_NODE`` if it is infrequent."""
        nodes = (np.maximum(symbols, NO_NODE) + 1) * (contexts == ROOT) - 1
        indices = np.flatnonzero((contexts > ROOT) & (symbols > 0))
        nodes[indices] = self._pairs.find(contexts[indices] << 32 | symbols[indices])
        return nodes

    def histories(self, symbols: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """Yield the context node of every token for each context length from 0 to ``depth``.

        ``symbols`` must contain complete texts. The end marker of one text also acts as the start
        marker of the next, and no context extends past it.
        """
        contexts = suffixes = np.full(len(symbols), ROOT)
        yield contexts
        for length in range(1, depth + 1):
            # An n-gram can only be frequent if its suffix is.
            suffixes = self.find(contexts, symbols * (suffixes != NO_NODE))
            if length > 1:
                suffixes[symbols == symbols[-1]] = NO_NODE
            contexts = np.roll(suffixes, 1)
            yield contexts

    def anchors(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return a shard key for each (context, symbol) pair from its shortest infrequent suffix.

        All counts that a prediction needs beyond those stored in the nodes have the same key. The
        suffix is rare by definition, so sharding by it avoids hot keys.
        """
        shortest_contexts = np.where(symbols > 0, contexts, ROOT)
        active = np.flatnonzero(shortest_contexts != ROOT)
        while len(active):
            parents = self.parent[shortest_contexts[active]]
            active = active[parents != ROOT]
            parents = parents[parents != ROOT]
            is_rare = self.find(parents, symbols[active]) == NO_NODE
            active = active[is_rare]
            shortest_contexts[active] = parents[is_rare]
        return _pair_keys(shortest_contexts, symbols)

    def count(
        self, contexts: np.ndarray, symbols: np.ndarray, rare_counts: FollowerCounts
    ) -> np.ndarray:
        """Return how often each symbol followed its context in the training data."""
        nodes = self.find(contexts, symbols)
        counts = self.occurrences.take(np.maximum(nodes, ROOT))
        missing = np.flatnonzero(nodes == NO_NODE)
        counts[missing] = rare_counts.count(contexts[missing], symbols[missing])
        return counts


@dataclass(frozen=True)
class SuffixTree:
    """Tree nodes with their smoothing statistics and a mask of the nodes retained as states."""

    nodes: Nodes
    depth: int
    total: np.ndarray
    distinct: np.ndarray
    discount: np.ndarray
    retained: np.ndarray

    @property
    def even_probability(self) -> float:
        """The uniform probability that the root backs off to."""
        return 1 / (self.distinct[ROOT] + 1)

    @cached_property
    def node_costs(self) -> np.ndarray:
        """The ``costs`` of each non-root node's last symbol given its prefix."""
        costs = self.costs(
            self.nodes.prefix[1:], self.nodes.symbol[1:], EMPTY_FOLLOWER_COUNTS
        )
        return np.pad(costs, [(0, 0), (1, 0)])

    def costs(
        self, contexts: np.ndarray, symbols: np.ndarray, rare_counts: FollowerCounts
    ) -> np.ndarray:
        """Return in-vocabulary flags and scaled -log10 unigram and conditional probabilities."""
        unigram_counts = self.nodes.count(
            np.full(len(symbols), ROOT), symbols, rare_counts
        )
        unigram_probs = (unigram_counts + 1) / (
            self.total[ROOT] + self.distinct[ROOT] + 1
        )
        log_probs = np.rint(
            np.log10([unigram_probs, self.probability(contexts, symbols, rare_counts)])
            * LOG_SCALE
        )
        return np.vstack([unigram_counts > 0, -log_probs.astype(np.int64)])

    def pruned(self, is_divergent: np.ndarray) -> "SuffixTree":
        """Return a copy that retains the root, the divergent nodes and all their suffixes."""
        retained = is_divergent.copy()
        retained[ROOT] = True
        for _ in range(self.depth):
            retained[self.nodes.parent[1:][retained[1:]]] = True
        return replace(self, retained=retained)

    def states(self, histories: list[np.ndarray]) -> np.ndarray:
        """Return the longest retained context node for each token."""
        states = np.full(len(histories[0]), ROOT)
        for contexts in histories:
            np.copyto(
                states, contexts, where=(contexts != NO_NODE) & self.retained[contexts]
            )
        return states

    def probability(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        rare_counts: FollowerCounts,
        held_out: int = 0,
    ) -> np.ndarray:
        """Compute P(symbol | context) using interpolated absolute discounting.

        Each context's discounted mass is redistributed according to its parent's distribution. The
        root backs off to a uniform distribution over the vocabulary plus one unknown token. Set
        ``held_out`` to 1 for a leave-one-out estimate that excludes the current occurrence.
        """
        backoff_probs = np.full(len(symbols), self.even_probability)
        non_root = np.flatnonzero(contexts != ROOT)
        if len(non_root):
            parents = self.nodes.parent[contexts[non_root]]
            backoff_probs[non_root] = self.probability(
                parents, symbols[non_root], rare_counts, held_out
            )
        counts = self.nodes.count(contexts, symbols, rare_counts)
        return self.interpolated(contexts, counts, backoff_probs, held_out)

    def interpolated(
        self,
        contexts: np.ndarray,
        counts: np.ndarray,
        backoff_probs: np.ndarray,
        held_out: int,
    ) -> np.ndarray:
        """Compute smoothed probabilities from follower counts and parent-context probabilities."""
        context_stats = (
            self.total[contexts],
            self.distinct[contexts],
            self.discount[contexts],
        )
        return interpolate(counts, *context_stats, backoff_probs, held_out)
