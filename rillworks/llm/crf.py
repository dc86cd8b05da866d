"""A conditional random field over an arbitrary graph with typed edges, using loopy belief propagation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_INFERENCE_ITERATIONS = 5
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.7
_L2_PENALTY = 0.05


class Graph(NamedTuple):
    """A CRF input graph: ``features`` has a row of feature ids per node, ``edges`` two endpoint arrays per edge type.

    Edge types in ``one_way`` are directed: they condition the target node on the source without updating the source's
    belief.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]
    one_way: Sequence[int] = ()


class Crf(NamedTuple):
    """CRF weights: ``unary`` per label and feature, and ``pairwise`` per edge type and label pair."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_features: int,
        n_labels: int,
        smoothing_type: int,
    ) -> Crf:
        """Maximise the L2-regularised likelihood with AdaGrad, using beliefs to approximate the exact marginals.

        Edges of ``smoothing_type`` can only penalise label disagreement, so group size alone cannot favour a label.
        """
        model = cls(
            np.zeros((n_labels, n_features)),
            np.zeros((len(graph.edges), n_labels, n_labels)),
        )
        targets = np.eye(n_labels)[:, labels]
        sq_grad_sums = [np.full_like(weights, 1e-3) for weights in model]
        for _ in range(_TRAINING_STEPS):
            for weights, grad, sq_grad_sum in zip(
                model, model._gradients(graph, targets), sq_grad_sums, strict=True
            ):
                grad -= _L2_PENALTY * weights
                sq_grad_sum += grad**2
                weights += _LEARNING_RATE * grad / np.sqrt(sq_grad_sum)
            model.pairwise[smoothing_type] = np.minimum(
                model.pairwise[smoothing_type], 0
            ) * (1 - np.eye(n_labels))
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label (rows) at each node (columns)."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list]:
        """Return the log beliefs and, for each edge type, the log messages sent to its source and target nodes."""
        unary = beliefs = np.array(
            [sum(weights[ids] for ids in graph.features.T) for weights in self.unary]
        )
        nodes = np.concatenate(
            [endpoint for endpoints in graph.edges for endpoint in endpoints]
        )
        messages = [(0.0, 0.0)] * len(graph.edges)
        for _ in range(_INFERENCE_ITERATIONS):
            # Unlike fancy indexing, take() keeps each label's row contiguous, making the softmax several times faster.
            messages = [
                (
                    np.log(potential @ _softmax(beliefs.take(dst, axis=1) - to_dst)),
                    np.log(potential.T @ _softmax(beliefs.take(src, axis=1) - to_src)),
                )
                for (src, dst), (to_src, to_dst), potential in zip(
                    graph.edges, messages, np.exp(self.pairwise), strict=True
                )
            ]
            masked = [
                (bwd * (edge_type not in graph.one_way), fwd)
                for edge_type, (bwd, fwd) in enumerate(messages)
            ]
            by_label = zip(
                *(message for pair in masked for message in pair), strict=True
            )
            beliefs = unary + np.array(
                [
                    np.bincount(nodes, np.concatenate(rows), unary.shape[1])
                    for rows in by_label
                ]
            )
        return beliefs, messages

    def _gradients(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the unary and pairwise gradients as observed minus expected counts."""
        beliefs, messages = self._propagate(graph)
        features = graph.features.T.ravel()
        residuals = (
            np.tile(row, graph.features.shape[1]) for row in targets - _softmax(beliefs)
        )
        unary = np.array(
            [np.bincount(features, row, self.unary.shape[1]) for row in residuals],
            float,
        )
        pairwise = np.zeros_like(self.pairwise)
        for edge_type, ((src, dst), (to_src, to_dst)) in enumerate(
            zip(graph.edges, messages, strict=True)
        ):
            src_probs = _softmax(beliefs[:, src] - to_src)
            dst_probs = _softmax(beliefs[:, dst] - to_dst)
            potential = np.exp(self.pairwise[edge_type])
            expected = potential * (
                (src_probs / (src_probs * (potential @ dst_probs)).sum(axis=0))
                @ dst_probs.T
            )
            pairwise[edge_type] = targets[:, src] @ targets[:, dst].T - expected
        return unary, pairwise


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
