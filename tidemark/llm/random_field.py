"""A conditional random field over an arbitrary token graph, using loopy belief propagation.

The score of a labelling is the sum of each token's feature weights for its label, minus a cost for
each edge whose endpoints have different labels. Edges of the same type share a cost matrix. Costs
are non-negative, so edges only propagate existing evidence: if every token prefers the same label,
assigning that label to all tokens is optimal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNLABELLED = -1
# Initial sweeps use only acyclic edges, so early beliefs cannot reinforce themselves via a cycle.
BURN_IN_SWEEPS = 2

# The score boost that clamps a token to its observed label, and the maximum edge cost.
_CERTAIN, _MAX_COST = 1e4, 24.0
# Adagrad learning rate and smoothing term, and the L2 penalty on the feature weights.
_RATE, _SMOOTHING, _RIDGE = 2.5, 1.0, 0.0005
# Features seen on fewer training tokens than this get no weight.
_MIN_TOKENS = 20
_DROPOUT = 0.25


class Graph(NamedTuple):
    """A graph of tokens connected by typed edges.

    ``features`` has one row per template with a 64-bit hash for each token. ``given`` holds each
    token's observed label, or ``UNLABELLED``. ``edges`` has two rows per edge type: source and
    target indices. The first ``loop_free`` edge types together form an acyclic graph.
    """

    features: np.ndarray
    given: np.ndarray
    edges: list[np.ndarray]
    loop_free: int


@dataclass(frozen=True)
class RandomField:
    """A CRF with ``weights[feature, label]`` and ``costs[edge type, source label, target label]``.

    Features are indexed by ``vocabulary``, with a final row of zeros for out-of-vocabulary ones.
    Each message-passing sweep propagates evidence by one edge. The number of ``sweeps`` is fixed so
    that a token's result never depends on disconnected tokens in the same batch.
    """

    vocabulary: pa.Array
    weights: np.ndarray
    costs: np.ndarray
    sweeps: int

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the unary scores from each token's own features, with one row per label."""
        first_ids, *remaining_ids = self._numbered(features)
        scores = self.weights.take(first_ids, axis=0)
        for feature_ids in remaining_ids:
            scores += self.weights.take(feature_ids, axis=0)
        return scores.T

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return per-token marginal probabilities, one row per label. Exact on shallow trees."""
        return _softmax(self._propagate(graph)[0])

    def gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and cost gradients of the Bethe approximation to the log-likelihood."""
        beliefs, incoming = self._propagate(graph)
        one_hot = np.eye(len(beliefs))[:, labels]
        residuals = np.tile(one_hot - _softmax(beliefs), len(graph.features))
        feature_ids = self._numbered(graph.features).reshape(-1)
        weight_grad = np.array(
            [np.bincount(feature_ids, row, len(self.weights)) for row in residuals]
        ).T
        weight_grad[-1] = 0
        cost_grad = np.zeros(self.costs.shape)
        potentials = np.exp(-self.costs)
        for edges, messages, potential, grad in zip(
            graph.edges, incoming, potentials, cost_grad
        ):
            src, dst = (
                _softmax(beliefs[:, nodes] - msg) for nodes, msg in zip(edges, messages)
            )
            expected = potential * (src / (src * (potential @ dst)).sum(axis=0) @ dst.T)
            grad[:] = expected - one_hot[:, edges[0]] @ one_hot[:, edges[1]].T
        return weight_grad, cost_grad

    def _numbered(self, features: np.ndarray) -> np.ndarray:
        indices = pc.index_in(features.reshape(-1), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        return indices.to_numpy().reshape(features.shape)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Return log beliefs and, per edge type, the log messages into source and target nodes."""
        unary_scores = np.ascontiguousarray(self.evidence(graph.features))
        observed = np.flatnonzero(graph.given != UNLABELLED)
        unary_scores[graph.given[observed], observed] += _CERTAIN
        beliefs, potentials = unary_scores, np.exp(-self.costs)
        incoming = [[0, 0] for _ in graph.edges]
        for sweep in range(self.sweeps):
            updated = unary_scores.copy()
            active_edges = (
                graph.edges[: graph.loop_free]
                if sweep < BURN_IN_SWEEPS
                else graph.edges
            )
            for edges, messages, potential in zip(active_edges, incoming, potentials):
                src, dst = (
                    _softmax(beliefs.take(nodes, axis=1) - msg)
                    for nodes, msg in zip(edges, messages)
                )
                messages[:] = np.log(potential @ dst), np.log(potential.T @ src)
                for nodes, message in zip(edges, messages):
                    for label_beliefs, row in zip(updated, message):
                        np.add.at(label_beliefs, nodes, row)
            beliefs = updated
        return beliefs, incoming


def train_random_field(
    batches: Sequence[tuple[Graph, np.ndarray]], num_labels: int, sweeps: int
) -> RandomField:
    """Train a CRF by maximising conditional likelihood, with one Adagrad step per labelled graph.

    Feature dropout is applied to tokens with label 0, so that unseen contexts never count as
    evidence for another label. Parameters are averaged over the last third of the steps to reduce
    noise.
    """
    feature_hashes, counts = np.unique_counts(
        np.hstack([graph.features for graph, _ in batches])
    )
    vocabulary = pa.array(feature_hashes[counts >= _MIN_TOKENS])
    weights = np.zeros((len(vocabulary) + 1, num_labels), np.float32)
    costs = np.zeros(
        (max(len(graph.edges) for graph, _ in batches), num_labels, num_labels),
        np.float32,
    )
    model = RandomField(vocabulary, weights, costs, sweeps)
    rng = np.random.default_rng(0)
    parameters = (weights, costs)
    averaging_steps = range(2 * len(batches) // 3, len(batches))
    grad_sq_sums, means = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step, (graph, labels) in enumerate(batches):
        masked = graph.features * (
            (labels != 0) | (rng.random(graph.features.shape) >= _DROPOUT)
        )
        weight_grad, cost_grad = model.gradients(
            graph._replace(features=masked), labels
        )
        grads = weight_grad - _RIDGE * weights, cost_grad
        for param, grad_sq_sum, grad in zip(parameters, grad_sq_sums, grads):
            grad_sq_sum += grad**2
            param += _RATE * grad / (np.sqrt(grad_sq_sum) + _SMOOTHING)
        np.clip(costs, 0, _MAX_COST * (1 - np.eye(num_labels)), out=costs)
        if step in averaging_steps:
            means = [
                mean + param / len(averaging_steps)
                for mean, param in zip(means, parameters)
            ]
    return RandomField(vocabulary, *means, sweeps)


def _softmax(scores: np.ndarray) -> np.ndarray:
    probs = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    probs /= probs.sum(axis=0)
    return probs
