"""A character-level interpolated Kneser-Ney model, stored in sorted arrays of hashes."""

from dataclasses import dataclass

import numpy as np

from filinghouse.llm.arrays import mix64

# Unseen characters back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class _SortedTable:
    keys: np.ndarray
    values: np.ndarray

    def get(self, lookup_keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(
            self.keys[indices] == lookup_keys, self.values[indices], default
        )


@dataclass(frozen=True)
class SuffixLevel:
    """The distinct n-gram suffixes of a given length, sorted by hash."""

    hashes: np.ndarray
    context_hashes: np.ndarray
    of_longer: np.ndarray


def build_suffix_levels(ngrams: np.ndarray) -> list[SuffixLevel]:
    """Group the distinct suffixes of the n-grams by length, shortest first.

    ``of_longer`` maps each entry of the next level (or each n-gram, at the last) to its suffix index.
    """
    levels = []
    while ngrams.shape[1]:
        hashes, first_indices, inverse_indices = np.unique(
            hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        levels.append(
            SuffixLevel(
                hashes, hash_ngrams(ngrams[first_indices, :-1]), inverse_indices
            )
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order."""

    discounted: list[_SortedTable]
    left_over: list[_SortedTable]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Estimate all orders from the highest-order n-gram counts, which must not be empty.

        Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
        """
        prob_tables = []
        backoff_tables = []
        weights = counts
        for level in reversed(build_suffix_levels(ngrams)):
            counts = np.bincount(level.of_longer, weights)
            weights = None
            num_singletons = np.sum(counts == 1)
            num_doubletons = np.sum(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            contexts, context_ids = np.unique(level.context_hashes, return_inverse=True)
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (counts - discount) / context_totals[context_ids]
            backoff_weights = discount * np.bincount(context_ids) / context_totals
            prob_tables.insert(
                0, _SortedTable(level.hashes, discounted_probs.astype(np.float32))
            )
            backoff_tables.insert(
                0, _SortedTable(contexts, backoff_weights.astype(np.float32))
            )
        return cls(prob_tables, backoff_tables)

    def probabilities(self, suffix_levels: list[SuffixLevel]) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probs = np.full(len(suffix_levels[0].hashes), 1 / ALPHABET_SIZE)
        for level, prob_table, backoff_table in zip(
            suffix_levels, self.discounted, self.left_over, strict=True
        ):
            interpolated = (
                prob_table.get(level.hashes, 0.0)
                + backoff_table.get(level.context_hashes, 1.0) * probs
            )
            probs = interpolated[level.of_longer]
        return probs
