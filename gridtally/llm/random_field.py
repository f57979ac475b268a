"""A conditional random field (CRF) over a cyclic graph, decoded with loopy belief propagation."""

from typing import NamedTuple

import numpy as np

# Use a fixed iteration count so that a text's labels do not depend on the other texts in its batch.
SWEEPS = 8


class Graph(NamedTuple):
    """A graph with one row of feature indices per node and edges from `heads` to `tails`.

    Edges of the same kind share their potentials. `say` is an exponent, at most 1, applied to each
    tail-to-head message. It down-weights tails that would otherwise double-count the same evidence.
    """

    features: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    kinds: np.ndarray
    say: np.ndarray


class RandomField(NamedTuple):
    """CRF log-potentials, indexed by (feature, label) and by (edge kind, head label, tail label)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Estimate node and edge label marginals using loopy sum-product message passing."""
        unary_scores = self.node_weights[graph.features].sum(axis=1)
        potentials = np.exp(self.edge_weights)[graph.kinds]
        to_head = to_tail = np.zeros((len(graph.kinds), unary_scores.shape[1]))
        log_beliefs = unary_scores
        for _ in range(SWEEPS):
            from_head = _softmax(log_beliefs[graph.heads] - to_head)
            from_tail = _softmax(log_beliefs[graph.tails] - to_tail)
            to_tail = np.log(np.einsum("eh,eht->et", from_head, potentials))
            to_head = (
                np.log(np.einsum("et,eht->eh", from_tail, potentials))
                * graph.say[:, None]
            )
            log_beliefs = unary_scores + _sum_rows_by_group(
                to_head, graph.heads, len(unary_scores)
            )
            log_beliefs += _sum_rows_by_group(to_tail, graph.tails, len(unary_scores))
        edge_beliefs = from_head[:, :, None] * potentials * from_tail[:, None, :]
        return _softmax(log_beliefs), edge_beliefs / edge_beliefs.sum(
            axis=(1, 2), keepdims=True
        )


def train_random_field(
    graph: Graph,
    labels: np.ndarray,
    initial_model: RandomField,
    n_steps: int = 40,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.2,
) -> RandomField:
    """Maximize the likelihood of `labels` with Adam, using beliefs as the expected counts.

    `l2_penalty` is the L2 regularization strength.
    """
    n_features, n_labels = initial_model.node_weights.shape
    node_targets = np.eye(n_labels)[labels]
    edge_targets = (
        node_targets[graph.heads, :, None] * node_targets[graph.tails, None, :]
    )
    model = RandomField(*(weights.copy() for weights in initial_model))
    moments = [np.zeros((2, *weights.shape)) for weights in model]
    for step in range(1, n_steps + 1):
        node_beliefs, edge_beliefs = model.beliefs(graph)
        edge_residuals = (edge_targets - edge_beliefs).reshape(
            len(edge_beliefs), n_labels**2
        )
        gradients = (
            sum(
                _sum_rows_by_group(node_targets - node_beliefs, column, n_features)
                for column in graph.features.T
            ),
            _sum_rows_by_group(edge_residuals, graph.kinds, len(model.edge_weights)),
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            gradient = gradient.reshape(weights.shape) - l2_penalty * weights
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8
            weights += (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * first_moment
                / (1 - 0.8**step)
                / rms
            )
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    )
