"""Train and pool word vectors using random indexing (Kanerva, 2000; Sahlgren, 2008).

Each word has a fixed sparse index vector with a few +1 or -1 entries. Its context vector is the
sum of its neighbours' index vectors across the corpus, with right neighbours shifted by one
dimension. Words are hashed into a fixed number of buckets, so the table size is independent of the
corpus. Case is preserved and punctuation runs count as words, since both are strong quality
signals.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filinghouse.llm.arrays import (
    to_padded_blocks,
    segment_sums,
    owners,
    mix64,
    gather_and_sum,
)
from filinghouse.llm.tasks import (
    Batches,
    chunk_batches,
    sum_over_partitions,
    sanitize_text,
)
from filinghouse.llm.words import PUNCTUATION_SPLIT_CLASSES, find_words

_NONZERO_ENTRIES = 4
_TILE_SIZE = 2048


def train_word_vectors(
    docs: DataFrame, n_buckets: int = 1 << 15, dimensions: int = 64
) -> np.ndarray:
    """Train a unit vector per hash bucket on the full corpus, and append a zero padding vector."""

    def accumulate_contexts(contexts: np.ndarray, batches: Batches) -> None:
        positions, signs = _index_vectors(n_buckets, dimensions)
        shifted = (positions + 1) % dimensions
        flat_contexts = contexts.reshape(-1)
        for chunk in chunk_batches(batches):
            word_ids, bounds = _slots(chunk["text"], n_buckets)
            bigram_starts = np.flatnonzero(np.diff(owners(bounds)) == 0)
            left = word_ids[bigram_starts]
            right = word_ids[bigram_starts + 1]
            for word, neighbour, side_positions in (
                (right, left, positions),
                (left, right, shifted),
            ):
                row_offset = word * dimensions
                for position, sign in zip(side_positions, signs):
                    np.add.at(flat_contexts, row_offset + position[neighbour], sign)

    contexts = sum_over_partitions(
        docs.select(sanitize_text()), accumulate_contexts, (n_buckets, dimensions)
    )
    # Subtract the mean: frequent neighbours add the same uninformative component to every vector.
    vectors = _l2_normalize(contexts.astype(np.float32))
    has_context = contexts.any(axis=1)
    vectors[has_context] -= vectors.sum(axis=0) / max(has_context.sum(), 1)
    # Add a fraction of each word's own index vector to distinguish words with similar contexts.
    for position, sign in zip(*_index_vectors(n_buckets, dimensions)):
        vectors[np.arange(n_buckets), position] += sign / _NONZERO_ENTRIES
    return np.vstack([_l2_normalize(vectors), np.zeros(dimensions, np.float32)])


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return a feature vector for each full text, or all zeros if the text has no words.

    The features are the mean word vector, its L2 norm, the mean cosine similarity between
    adjacent words, and the log of the word count.
    """
    pad_id = len(vectors) - 1
    word_ids, bounds = _slots(texts, pad_id)
    counts = np.maximum(np.diff(bounds), 1)
    blocks, block_bounds = to_padded_blocks(word_ids, bounds, 16, pad_id)
    means = (
        segment_sums(gather_and_sum(vectors, blocks), block_bounds, np.float64)
        / counts[:, None]
    )

    cosines = np.zeros(len(word_ids) + 1)
    for start in range(0, len(word_ids), _TILE_SIZE):
        tile = vectors.take(word_ids[start : start + _TILE_SIZE + 1], axis=0)
        cosines[start + 1 : start + len(tile)] = np.einsum(
            "ij,ij->i", tile[1:], tile[:-1]
        )
    cosines[bounds] = 0
    mean_similarity = segment_sums(cosines[:-1], bounds) / counts
    features = [means, np.linalg.norm(means, axis=1), mean_similarity, np.log(counts)]
    return np.column_stack(features).astype(np.float32)


def _slots(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, PUNCTUATION_SPLIT_CLASSES)
    return (words.hashes() % np.uint64(n_buckets)).view(np.int64), words.bounds


def _index_vectors(n_buckets: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-bucket positions and the sign of each nonzero index vector entry."""
    hashes = mix64(np.arange(1, _NONZERO_ENTRIES * n_buckets + 1)).reshape(
        _NONZERO_ENTRIES, n_buckets
    )
    return (hashes % np.uint64(dimensions)).astype(np.int16), np.resize(
        [1, -1], _NONZERO_ENTRIES
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
