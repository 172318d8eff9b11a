"""A two-layer neural network for binary classification."""

from dataclasses import dataclass

import numpy as np

from filinghouse.llm.descent import Weights, optimize_adam

_BATCH_SIZE = 256


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return _forward((features - self.centre) / self.scale, self.weights)[1]


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int = 1500,
    weight_decay: float = 1e-3,
) -> Network:
    """Train a network by minimising log loss on 0/1 labels. Training is deterministic."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    inputs = (features - mean) / scale

    def compute_gradients(weights: Weights) -> Weights:
        hidden_weights, _, output_weights, _ = weights
        batch_idx = rng.integers(len(inputs), size=_BATCH_SIZE)
        activations, logits = _forward(inputs[batch_idx], weights)
        output_grad = (sigmoid(logits) - labels[batch_idx]) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, output_weights) * (activations > 0)
        return (
            inputs[batch_idx].T @ hidden_grad + weight_decay * hidden_weights,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + weight_decay * output_weights,
            output_grad.sum(keepdims=True),
        )

    initial_weights = (
        rng.normal(0, 0.3 / np.sqrt(num_features), (num_features, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, 1 / np.sqrt(hidden_size), hidden_size),
        np.zeros(1),
    )
    return Network(
        mean, scale, optimize_adam(initial_weights, compute_gradients, steps, rate=0.01)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _forward(inputs: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias
