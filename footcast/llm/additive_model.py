"""A generalised additive model with pairwise interactions, trained by cyclic boosting (Lou et al., 2013).

A row's log-odds are a sum of table lookups: one table per feature and one per selected feature pair, indexed by the
binned feature values. Each table can be interpreted as that term's full contribution to the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64

# Number of adjacent bins merged along each axis of an interaction table.
_BIN_COARSENING_FACTOR = 4
_FEATURE_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape ``(n_features, n_samples)``."""
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_cells(bins, term))
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 8,
    n_rounds: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit labels in [0, 1]: main effects first, then the pairwise interactions that best explain the residuals.

    Each boosting round fits one shallow tree per term in round-robin order, so that feature order does not bias the
    attribution. With no training rows, the model predicts 0.5.
    """
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    model = AdditiveModel(
        [_bin_edges(values) for values in features.T], float(np.log(odds)), {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def build_histograms(term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and the Hessians of the loss for each cell of a term's table."""
        shape = (
            (FEATURE_BINS,)
            if len(term) == 1
            else (FEATURE_BINS // _BIN_COARSENING_FACTOR,) * 2
        )
        predicted = _sigmoid(log_odds)
        stats = (labels - predicted, predicted * (1 - predicted))
        return np.stack(
            [
                np.bincount(cell_indices, stat, np.prod(shape)).reshape(shape)
                for stat in stats
            ]
        ).astype(float)

    def boost(terms: list[Term]) -> None:
        cell_indices = {term: _cells(bins, term) for term in terms}
        for term in terms * n_rounds:
            hist = build_histograms(term, cell_indices[term])
            step = learning_rate * (
                _fit_feature_tree(hist, _FEATURE_TREE_DEPTH)
                if len(term) == 1
                else _fit_pair_tree(hist)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.take(cell_indices[term])

    boost([(feature,) for feature in range(len(bins))])
    pairs = combinations(range(len(bins)), 2)
    boost(
        sorted(
            pairs,
            key=lambda pair: -_fit_pair_tree(
                build_histograms(pair, _cells(bins, pair))
            )[0],
        )[:n_pairs]
    )
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between each quantile and the next distinct value, and in the widest value gaps."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return np.empty(0)
    n_gaps = FEATURE_BINS // 8
    quantiles = np.quantile(
        values, np.linspace(0, 1, FEATURE_BINS - 1 - n_gaps), method="lower"
    )
    lower_indices = np.union1d(
        np.searchsorted(unique_values[:-2], quantiles),
        np.argsort(np.diff(unique_values))[-n_gaps:],
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row_bins, col_bins = bins[list(term)] // _BIN_COARSENING_FACTOR
    return row_bins * (FEATURE_BINS // _BIN_COARSENING_FACTOR) + col_bins


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Compute the gain of each candidate split along the last axis."""
    cumulative = hist.cumsum(axis=-1)
    child_sums = (cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1])
    return sum(
        gradient**2 / (hessian + _LEAF_PENALTY) for gradient, hessian in child_sums
    )


def _fit_feature_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value (Newton step) for each bin."""
    if depth == 0 or hist.shape[1] == 1:
        return np.full(hist.shape[1], hist[0].sum() / (hist[1].sum() + _LEAF_PENALTY))
    split = _split_gains(hist).argmax() + 1
    return np.concatenate(
        [
            _fit_feature_tree(hist[:, :split], depth - 1),
            _fit_feature_tree(hist[:, split:], depth - 1),
        ]
    )


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then on the other in each child."""
    candidates = []
    for transposed in (False, True):
        oriented_hist = hist.swapaxes(1, 2) if transposed else hist
        cumulative = oriented_hist.cumsum(axis=1)
        left = cumulative[:, :-1]
        right = cumulative[:, -1:] - cumulative[:, :-1]
        gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
        split = gains.argmax()
        steps = np.where(
            np.arange(oriented_hist.shape[1])[:, None] <= split,
            _fit_feature_tree(left[:, split], 1),
            _fit_feature_tree(right[:, split], 1),
        )
        candidates.append((float(gains[split]), steps.T if transposed else steps))
    return max(candidates, key=lambda candidate: candidate[0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
