"""Similarity search for passages that match given items, using latent semantic indexing of TF-IDF.

The latent space is spanned by the top right singular vectors of the passage-term matrix, computed
by a randomised SVD (Halko, Martinsson and Tropp, 2011) whose matrix products run on the executors.
The vocabulary is limited to words in the items, since no other word contributes to a dot product
with an item. All words still count towards the norm of their passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.arrays import (
    lengths_to_bounds,
    to_padded_blocks,
    owners,
    concat_ranges,
    stable_argsort,
    gather_and_sum,
)
from filinghouse.llm.tasks import (
    Batches,
    chunk_batches,
    broadcast_model,
    sum_over_partitions,
    sanitize_text,
)
from filinghouse.llm.words import find_terms

# Texts are searched with a sliding window of two blocks and a stride of one block.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_IDF_SLOTS = 1 << 18
_PAD_HASH = np.uint64(0)
_OVERSAMPLING = 16
_SCORES_PER_BATCH = 1 << 20


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-zero hashes of the lowercased, punctuation-free words, and each text's bounds."""
    words = find_terms(pc.utf8_lower(texts))
    return words.hashes() | np.uint64(1 << 63), words.bounds


def split_passages(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of up to ``PASSAGE_WORDS``, each with its text index."""
    lengths = np.diff(bounds)
    counts = -(-lengths // PASSAGE_WORDS)
    text_idx = owners(lengths_to_bounds(counts))
    starts = (
        bounds[text_idx]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[text_idx]
        // counts[text_idx]
    )
    return (
        to_padded_blocks(
            hashes, np.append(starts, len(hashes)), PASSAGE_WORDS, _PAD_HASH
        )[0],
        text_idx,
    )


def split_overlapping_passages(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like ``split_passages``, adding a passage that spans each split point."""
    lengths = np.diff(bounds)
    num_halves = 2 * -(-lengths // PASSAGE_WORDS)
    counts = np.maximum(num_halves - 1, 0)
    text_idx = owners(lengths_to_bounds(counts))
    half_idx = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        bounds[text_idx] + idx * lengths[text_idx] // num_halves[text_idx]
        for idx in (half_idx, half_idx + 2)
    )
    words = hashes[concat_ranges(starts, ends - starts)]
    return (
        to_padded_blocks(
            words, lengths_to_bounds(ends - starts), PASSAGE_WORDS, _PAD_HASH
        )[0],
        text_idx,
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the IDF of hashed words over all passages in the corpus."""

    def accumulate(counts: np.ndarray, batches: Batches) -> None:
        for chunk in chunk_batches(batches):
            passages = np.sort(split_passages(*word_hashes(chunk["text"]))[0], axis=1)
            distinct_words = passages[np.diff(passages, axis=1, prepend=_PAD_HASH) != 0]
            counts += np.bincount(_slots(distinct_words), minlength=len(counts))
            counts[-1] += len(passages)

    counts = sum_over_partitions(
        docs.select(sanitize_text()), accumulate, (_IDF_SLOTS + 1,)
    )
    num_passages = counts[-1]
    doc_freq = np.minimum(counts[:-1], counts[-1])
    return (1 + np.log((1 + num_passages) / (1 + doc_freq))).astype(np.float32)


@dataclass(frozen=True)
class TermVocabulary:
    """Maps words to matrix columns and IDF weights. An extra column represents unknown words."""

    hashes: np.ndarray
    idf: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def columns(self, words: np.ndarray) -> np.ndarray:
        """Return the column index of each word."""
        indices = self._index.get_indexer(words.reshape(-1)).reshape(words.shape)
        return np.where(indices < 0, len(self.hashes), indices)

    def weights(self, words: np.ndarray) -> np.ndarray:
        """Return the IDF of each word, or zero for padding."""
        return self.idf[_slots(words)] * (words != _PAD_HASH)

    def weighted(self, matrix: np.ndarray) -> np.ndarray:
        """Scale each row by its word's IDF. ``matrix`` has one row per vocabulary column."""
        weights = self.weights(np.append(self.hashes, _PAD_HASH))
        return (matrix * weights[:, None]).astype(np.float32)

    def norms(self, passages: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, including out-of-vocabulary words."""
        words = np.sort(passages, axis=1)
        positions = np.arange(passages.shape[1])
        is_new = np.diff(words, axis=1, prepend=_PAD_HASH) != 0
        prior_counts = positions - np.maximum.accumulate(positions * is_new, axis=1)
        # The first n odd numbers sum to n squared, which gives the squared term frequency.
        return np.sqrt(
            np.sum((2 * prior_counts + 1) * self.weights(words) ** 2, axis=1)
        )


def fit_latent_basis(
    texts: DataFrame,
    vocab: TermVocabulary,
    rank: int,
    power_iterations: int = 1,
    start: DataFrame | None = None,
) -> np.ndarray:
    """Compute the top right singular vectors of the L2-normalised TF-IDF passage matrix.

    Passages come from the ``text`` column and are weighted by ``weight``. If ``start`` is given,
    the power iterations run on it instead and ``texts`` is scanned only once. The vectors are
    recovered from the final product using the Nyström method.
    """
    num_columns = len(vocab.hashes) + 1
    rng = np.random.default_rng(0)
    product = rng.standard_normal(
        (num_columns, min(rank + _OVERSAMPLING, num_columns)), np.float32
    )
    for df in [texts if start is None else start] * (power_iterations + 1) + [texts]:
        basis = np.linalg.qr(product)[0]
        product = _gram_product(df, vocab, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]


def _gram_product(
    texts: DataFrame, vocab: TermVocabulary, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ (A @ matrix)``, where the passage matrix ``A`` is partitioned by row."""
    model_bc = broadcast_model(texts.sparkSession, (vocab, vocab.weighted(matrix)))

    def accumulate(product: np.ndarray, batches: Batches) -> None:
        local_vocab, term_vectors = model_bc.value
        for chunk in chunk_batches(batches):
            passages, text_idx = split_passages(*word_hashes(chunk["text"]))
            columns = local_vocab.columns(passages)
            scale = (
                chunk["weight"].to_numpy()[text_idx] / local_vocab.norms(passages) ** 2
            )
            projections = np.zeros(
                (len(passages) + 1, term_vectors.shape[1]), np.float32
            )
            projections[:-1] = gather_and_sum(term_vectors, columns) * scale[:, None]

            passage_idx, word_idx = np.nonzero(columns < len(local_vocab.hashes))
            column_idx = columns[passage_idx, word_idx]
            column_bounds = lengths_to_bounds(
                np.bincount(column_idx, minlength=len(product))
            )
            _accumulate_rows(
                product,
                projections,
                passage_idx[stable_argsort(column_idx)],
                column_bounds,
            )

    return vocab.weighted(
        sum_over_partitions(texts, accumulate, matrix.shape, np.float32)
    )


def _accumulate_rows(
    sums: np.ndarray, table: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> None:
    """Add the ``table`` rows in each segment of ``indices`` to the matching row of ``sums``.

    The last row of ``table`` is used for padding and must be all zeros.
    """
    pending = np.flatnonzero(np.diff(bounds))
    lengths = np.diff(bounds)[pending]
    while len(pending):
        blocks, bounds = to_padded_blocks(
            indices, lengths_to_bounds(lengths), 8, len(table) - 1
        )
        table = gather_and_sum(table, np.vstack([blocks, np.full(8, len(table) - 1)]))
        done = np.diff(bounds) == 1
        sums[pending[done]] += table[bounds[:-1][done]]
        pending = pending[~done]
        lengths = np.diff(bounds)[~done]
        indices = concat_ranges(bounds[:-1][~done], lengths)


@dataclass(frozen=True)
class LatentIndex:
    """Latent semantic index of item passages.

    ``vectors`` has one row per column of ``terms``, and ``probes`` has one per item passage.
    Passages overlap by half, so any ``BLOCK_WORDS`` consecutive words cover at least half of one.
    """

    terms: TermVocabulary
    vectors: np.ndarray
    probes: np.ndarray
    probe_items: np.ndarray
    probe_words: np.ndarray

    @classmethod
    def build(
        cls, items: pa.Array, docs: DataFrame, idf: np.ndarray, rank: int
    ) -> "LatentIndex":
        """Fit the index on the items and corpus, capping the corpus's total weight at the items'."""
        hashes, bounds = word_hashes(items)
        vocab = TermVocabulary(np.unique(hashes), idf)
        corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        doc_weight = min(1.0, pc.sum(pc.binary_length(items)).as_py() / corpus_bytes)
        weighted_items = pa.table({"text": items, "weight": np.ones(len(items))})
        weighted_items = docs.sparkSession.createDataFrame(weighted_items).coalesce(1)
        texts = docs.select(sanitize_text(), F.lit(doc_weight).alias("weight")).union(
            weighted_items
        )
        vectors = vocab.weighted(
            fit_latent_basis(texts, vocab, rank, start=weighted_items)
        )

        passages, item_idx = split_overlapping_passages(hashes, bounds)
        projections = (
            gather_and_sum(vectors, vocab.columns(passages))
            / vocab.norms(passages)[:, None]
        )
        # Scale so that a passage has cosine similarity 1 with itself despite the lossy projection.
        probes = projections / np.maximum(
            np.sum(projections**2, axis=1, keepdims=True), 1e-6
        )
        return cls(
            vocab,
            vectors,
            probes.astype(np.float32),
            item_idx,
            np.count_nonzero(passages, 1),
        )

    def search(
        self, hashes: np.ndarray, bounds: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, word offset in the text, cosine) for each window match.

        A passage shorter than the window cannot reach cosine 1, so it gets a lower threshold.
        """
        blocks, block_bounds = to_padded_blocks(hashes, bounds, BLOCK_WORDS, _PAD_HASH)
        text_idx = owners(block_bounds)
        next_block = np.arange(1, len(blocks) + 1)
        next_block[next_block == block_bounds[text_idx + 1]] = len(blocks)
        blocks = np.vstack([blocks, np.full(BLOCK_WORDS, _PAD_HASH)])
        projections = gather_and_sum(self.vectors, self.terms.columns(blocks))
        squared_norms = np.sum(self.terms.weights(blocks) ** 2, axis=1)
        thresholds = (min_cosine * np.sqrt(self.probe_words / PASSAGE_WORDS)).astype(
            np.float32
        )
        scaled_probes = (self.probes / thresholds[:, None]).T

        batch_size = max(_SCORES_PER_BATCH // len(thresholds), 64)
        for batch_start in range(0, len(next_block), batch_size):
            windows = np.arange(
                batch_start, min(batch_start + batch_size, len(next_block))
            )
            scores = (
                projections[windows] + projections[next_block[windows]]
            ) @ scaled_probes
            # Ignoring word repetition underestimates the norm, so this prefilter drops no matches.
            is_candidate = scores.max(axis=1) >= np.sqrt(
                squared_norms[windows] + squared_norms[next_block[windows]]
            )
            windows = windows[is_candidate]
            words = np.hstack([blocks[windows], blocks[next_block[windows]]])
            scores = scores[is_candidate] / self.terms.norms(words)[:, None]
            match_idx, probe_idx = np.nonzero(scores >= 1)
            matched_windows = windows[match_idx]
            yield from zip(
                text_idx[matched_windows].tolist(),
                self.probe_items[probe_idx].tolist(),
                (
                    (matched_windows - block_bounds[text_idx[matched_windows]])
                    * BLOCK_WORDS
                ).tolist(),
                np.minimum(
                    scores[match_idx, probe_idx] * thresholds[probe_idx], 1
                ).tolist(),
            )


def _slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(_IDF_SLOTS - 1)).view(np.int64)
