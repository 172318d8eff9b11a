"""Score text quality with pooled word vectors and a small calibrated neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.arrays import from_lists
from filinghouse.llm.calibration import fit_temperature
from filinghouse.llm.network import Network, sigmoid, train_network
from filinghouse.llm.random_indexing import train_word_vectors, pool_word_vectors
from filinghouse.llm.tasks import (
    Columns,
    filter_in_chunks,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)

THRESHOLD = 0.3

_CALIBRATE_EVERY = 8
_MIN_CALIBRATION_EXAMPLES = 100


@dataclass(frozen=True)
class Classifier:
    """Word vectors, a network (``None`` if there were no labels) and a calibration temperature."""

    vectors: np.ndarray
    network: Network | None
    temperature: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        if self.network is None:
            return np.full(len(texts), 0.5)
        return sigmoid(
            self.network.logits(pool_word_vectors(texts, self.vectors))
            / self.temperature
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    hidden_size: int = 32,
) -> Classifier:
    """Train word vectors on all texts and the network on at most ``max_examples`` labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 for high, 0 for low). Other values, nulls and
    labels with no matching document are ignored. Each id yields one example per distinct label.
    With at least 100 examples, every eighth is held out for temperature scaling. With no
    examples, every text scores 0.5.
    """
    vectors = train_word_vectors(docs)
    features, targets = _collect_training_examples(docs, labels, vectors, max_examples)
    if not len(targets):
        return Classifier(vectors, None)
    held_out = (np.arange(len(targets)) % _CALIBRATE_EVERY == 0) & (
        len(targets) >= _MIN_CALIBRATION_EXAMPLES
    )
    network = train_network(features[~held_out], targets[~held_out], hidden_size)
    logits = np.column_stack(
        [np.zeros(held_out.sum()), network.logits(features[held_out])]
    )
    return Classifier(vectors, network, fit_temperature(logits, targets[held_out]))


def classify(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` for each full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so identical texts get the same score. Null text is treated
    as empty. No shuffle is required.
    """
    classifier_bc = broadcast_model(docs.sparkSession, classifier)

    def classify_chunk(texts: pa.Array) -> Columns:
        scores = classifier_bc.value.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(
        docs, sanitize_text(), classify_chunk, "score double, predicted int"
    )


def filter_high_quality(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, with their columns unchanged."""
    classifier_bc = broadcast_model(docs.sparkSession, classifier)
    return filter_in_chunks(
        docs,
        sanitize_text(),
        lambda texts: classifier_bc.value.scores(texts) >= threshold,
    )


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels to the driver, ordered deterministically by id hash and label."""
    vectors_bc = broadcast_model(docs.sparkSession, vectors)
    sort_keys = (F.xxhash64("doc_id"), "quality")
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    distinct_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int")
    ).distinct()
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(distinct_labels.orderBy(*sort_keys).limit(max_examples)), "doc_id"
    )
    features = with_computed_columns(
        labeled_docs,
        sanitize_text(),
        lambda chunk: [list(pool_word_vectors(chunk, vectors_bc.value))],
        "line array<float>",
    )
    examples = features.groupBy(sort_keys[0].alias("draw"), "quality").agg(
        F.min("line").alias("line")
    )
    table = examples.toArrow().sort_by(
        [("draw", "ascending"), ("quality", "ascending")]
    )
    values, _ = from_lists(table["line"].combine_chunks())
    return values.reshape(max(len(table), 1), -1), table["quality"].to_numpy()
