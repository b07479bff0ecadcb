"""A generalised additive model with pairwise interactions (Lou et al., 2013) for binary classification.

The log odds are a sum of terms, with one lookup table per feature and one per selected feature pair. The tables are
trained by cyclic gradient boosting of shallow trees, one term at a time. Each can be plotted and interpreted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 256
_PAIR_BINS = 16
_MAX_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian to shrink leaves with few samples toward zero.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose intercept and terms sum to the log odds of label 1."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive(
    samples: np.ndarray, labels: np.ndarray, cycles: int = 60, pairs: int = 8
) -> AdditiveModel:
    """Fit main effects, then the top ``pairs`` interactions on the residuals. With no samples, the model predicts 0.5."""
    if not len(samples):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(samples), intercept)
    main_effects = [
        _init_term((feature,), [_quantile_bin_edges(column, _BINS)])
        for feature, column in enumerate(samples.T)
    ]
    _boost(main_effects, samples, labels, logits, cycles)

    coarse_edges = [_quantile_bin_edges(column, _PAIR_BINS) for column in samples.T]
    candidates = [
        _init_term((a, b), [coarse_edges[a], coarse_edges[b]])
        for a, b in combinations(range(len(coarse_edges)), 2)
    ]
    gains = [
        _fit_tree(term, term.cells(samples), labels, logits)[1] for term in candidates
    ]
    interactions = [
        candidates[index]
        for index in np.argsort(np.negative(gains), kind="stable")[:pairs]
    ]
    _boost(interactions, samples, labels, logits, cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    return Term(
        features,
        tuple(edges),
        np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
    )


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute edges for roughly equal-frequency bins, each midway between two adjacent observed values."""
    distinct = np.unique(values)
    lower_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    lower_indices = (
        np.unique(np.minimum(lower_indices, len(distinct) - 2))
        if len(distinct) > 1
        else lower_indices[:0]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    cycles: int,
) -> None:
    """Run cyclic boosting with one tree per term per cycle, updating the tables and ``logits`` in place."""
    cell_indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            step = _LEARNING_RATE * _fit_tree(term, cell_indices, labels, logits)[0]
            term.table[...] += step
            logits += step.take(cell_indices)


def _fit_tree(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, float]:
    probabilities = _sigmoid(logits)
    gradient, hessian = (
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    )
    return _grow_tree(gradient, hessian, _MAX_TREE_DEPTH)


def _grow_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Grow a greedy tree from gradient and Hessian histograms. Return its per-bin Newton step and its gain."""
    total_gradient = gradient.sum()
    total_hessian = hessian.sum()
    best_gain, best_split = _gain(total_gradient, total_hessian), None
    for axis in range(gradient.ndim if depth else 0):
        histograms = np.stack(
            [
                np.moveaxis(values, axis, 0).reshape(values.shape[axis], -1)
                for values in (gradient, hessian)
            ]
        )
        # Score a non-final split jointly with the next one, since neither reveals an interaction on its own.
        left_sums = (
            histograms if depth > 1 else histograms.sum(axis=2, keepdims=True)
        ).cumsum(axis=1)
        gains = _best_split_gain_per_row(left_sums[:, :-1]) + _best_split_gain_per_row(
            left_sums[:, -1:] - left_sums[:, :-1]
        )
        if gains.max(initial=0) > best_gain:
            best_gain, best_split = gains.max(), ([gains.argmax() + 1], axis)
    if best_split is None:
        return (
            np.full(
                gradient.shape, total_gradient / (total_hessian + _L2_REGULARIZATION)
            ),
            best_gain,
        )
    steps, gains = zip(
        *(
            _grow_tree(*child, depth - 1)
            for child in zip(
                np.split(gradient, *best_split), np.split(hessian, *best_split)
            )
        )
    )
    return np.concatenate(steps, best_split[1]), sum(gains)


def _best_split_gain_per_row(histograms: np.ndarray) -> np.ndarray:
    """Return the best gain for each row of the gradient and Hessian histograms, including the no-split option."""
    left_sums = histograms.cumsum(axis=2)
    return (_gain(*left_sums) + _gain(*(left_sums[:, :, -1:] - left_sums))).max(axis=1)


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_REGULARIZATION)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
