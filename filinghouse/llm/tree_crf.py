"""A tree-structured conditional random field (CRF) with binary node states.

A node's unary score for state 1 is the dot product of its features and the weights. Each
parent-child edge adds a pairwise potential from a 2x2 table. Sum-product computes exact marginals
in one upward and one downward pass. All trees in a batch are processed together, level by level.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from filinghouse.llm.descent import Weights, optimize_adam
from filinghouse.llm.network import sigmoid

UNLABELLED = -1

_CLAMP_SCORE = 50.0


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group the indices of non-root nodes by depth, in ascending order of depth."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]


@dataclass(frozen=True)
class Forest:
    """Per-node arrays of parent index (unused for roots), depth, parent edge type and features."""

    parents: np.ndarray
    depths: np.ndarray
    links: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root nodes grouped by depth, in top-down traversal order."""
        return group_nodes_by_depth(self.depths)


@dataclass(frozen=True)
class TreeCrf:
    """Parameters of a tree-structured CRF.

    ``potentials[edge_type, parent_state, child_state]`` is in log space, like the node scores.
    """

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of state 1 at each node."""
        return sum_product(forest, forest.features @ self.weights, self.potentials)[0]


def sum_product(
    forest: Forest, scores: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's state 1 marginal and the expected count of each ``potentials`` entry."""
    # Upward pass: accumulate each subtree's log odds at its root and compute P(child = 1 | parent).
    log_odds = scores.astype(np.float64)
    conditionals = []
    for nodes in reversed(forest.levels):
        edge_potentials = potentials[forest.links[nodes]]
        state_one_scores = edge_potentials[:, :, 1] + log_odds[nodes, None]
        message = np.logaddexp(edge_potentials[:, :, 0], state_one_scores)
        np.add.at(log_odds, forest.parents[nodes], message[:, 1] - message[:, 0])
        conditionals.append(np.exp(state_one_scores - message))

    # Downward pass: root marginals now account for the whole tree, so propagate them to the leaves.
    marginals = sigmoid(log_odds)
    expected_counts = np.zeros(potentials.shape)
    for nodes, conditional in zip(forest.levels, reversed(conditionals)):
        parent_marginals = marginals[forest.parents[nodes]]
        parent_probs = np.column_stack([1 - parent_marginals, parent_marginals])
        joint = parent_probs * conditional
        marginals[nodes] = joint[:, 0] + joint[:, 1]
        edge_one_hot = np.eye(len(potentials))[:, forest.links[nodes]]
        expected_counts += np.stack(
            [edge_one_hot @ (parent_probs - joint), edge_one_hot @ joint], axis=2
        )
    return marginals, expected_counts


def train_crf(
    forest: Forest,
    labels: np.ndarray,
    n_edge_types: int,
    steps: int = 100,
    weight_decay: float = 0.1,
) -> TreeCrf:
    """Maximise the likelihood of the labelled nodes, marginalising over the unlabelled ones.

    The gradient is the unconstrained model expectation minus the expectation with labels clamped.
    """
    clamp_scores = np.select([labels == 1, labels == 0], [_CLAMP_SCORE, -_CLAMP_SCORE])

    def compute_gradients(params: Weights) -> Weights:
        weights, potentials = params
        scores = forest.features @ weights.astype(forest.features.dtype)
        free_marginals, free_counts = sum_product(forest, scores, potentials)
        clamped_marginals, clamped_counts = sum_product(
            forest, scores + clamp_scores, potentials
        )
        weight_grad = (free_marginals - clamped_marginals).astype(
            forest.features.dtype
        ) @ forest.features
        return (
            weight_grad + weight_decay * weights,
            free_counts - clamped_counts + weight_decay * potentials,
        )

    initial_params = np.zeros(forest.features.shape[1]), np.tile(
        np.eye(2), (n_edge_types, 1, 1)
    )
    return TreeCrf(*optimize_adam(initial_params, compute_gradients, steps, rate=0.3))
