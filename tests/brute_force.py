"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Sequence

import numpy as np


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that are ranked correctly."""
    is_positive = np.asarray(labels) == 1
    values = np.asarray(scores)
    pair_signs = np.sign(values[is_positive, None] - values[None, ~is_positive])
    return float((pair_signs.mean() + 1) / 2)


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank equations for ``(source, target, weight)`` edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    transitions = damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transitions, teleport).tolist())
    )
