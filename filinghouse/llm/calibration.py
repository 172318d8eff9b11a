"""Probability calibration of model logits by temperature scaling."""

import numpy as np

_TEMPERATURES = np.geomspace(1 / 32, 32, 121)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, with one row per example."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed so that a perfectly classified set does not
    drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = np.full(logits.shape, 1 / (n_examples + n_classes))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - np.sum(targets * scaled)

    return float(min(_TEMPERATURES, key=log_loss))
