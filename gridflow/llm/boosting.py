"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree level samples ``feature_share`` of the features so that none dominates."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row of each array. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, traversing all trees together one level at a time."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimising logistic loss with Newton steps. With no samples, the model predicts 0.5."""
    num_internal = 2**params.depth - 1
    positives = labels.sum()
    model = TreeEnsemble(
        bias=float(np.log((positives + 1) / (len(labels) - positives + 1))),
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    if not len(labels):
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), model.bias)
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        probs = _sigmoid(margins)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            width = 2**level
            feature_subset = rng.permutation(len(binned))[
                : math.ceil(params.feature_share * len(binned))
            ]
            best_idx, split_bins = _find_best_splits(
                binned[feature_subset], nodes, width, gradients, hessians, params
            )
            features = feature_subset[best_idx]
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
        steps = -np.bincount(nodes, gradients, num_internal + 1) / (
            np.bincount(nodes, hessians, num_internal + 1) + params.l2
        )
        model.leaves[tree] = params.learning_rate * steps
        margins += model.leaves[tree, nodes]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent distinct values. The last edge is infinite.

    Most edges are at quantiles. A few are in the widest gaps so that no bin spans two distant clusters.
    """
    distinct = np.unique(values)
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    quantiles = np.quantile(
        values,
        np.linspace(0, 1, num_bins - len(gap_idx) - 1, endpoint=False),
        method="lower",
    )
    lower_idx = np.union1d(np.searchsorted(distinct, quantiles), gap_idx)
    bin_edges = (distinct[lower_idx] + np.append(distinct, np.inf)[lower_idx + 1]) / 2
    return np.pad(bin_edges, (0, num_bins - len(bin_edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histogram_idx = nodes * params.bins + binned

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(column, weights, width * params.bins)
                for column in histogram_idx
            ]
        )
        left = (
            histograms.reshape(len(binned), width, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    scores = (sum_by_child(gradients) ** 2 / (sum_by_child(hessians) + params.l2)).sum(
        axis=0
    )
    is_valid = sum_by_child(None).min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )
