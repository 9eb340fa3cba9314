"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from gridlake.llm.fitting import (
    QuantileBinner,
    derivative_histograms,
    prior_logit,
    sigmoid,
    split_gains,
)

_BINS = 64
_RIDGE = 1.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. Node ``n`` has children ``2n`` and ``2n + 1`` on the next level."""

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(bins.shape[1], np.int64)
        for features, thresholds in zip(self.features, self.cuts, strict=True):
            nodes = _route_to_children(nodes, bins, features, thresholds)
        return self.leaves[nodes]


def _route_to_children(
    nodes: np.ndarray, bins: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        bins[features[nodes], np.arange(len(nodes))] > thresholds[nodes]
    )


def _fit_tree(
    bins: np.ndarray,
    probs: np.ndarray,
    labels: np.ndarray,
    depth: int,
    learning_rate: float,
) -> _Tree:
    nodes = np.zeros(len(labels), np.int64)
    features, thresholds = [], []
    for level in range(depth):
        gains = []
        for column in bins:
            histograms = derivative_histograms(
                nodes * _BINS + column, _BINS << level, probs, labels
            )
            gains.append(
                split_gains(*(hist.reshape(-1, _BINS) for hist in histograms), _RIDGE)
            )
        # Splitting after the last bin has zero gain, so a node stays unsplit if no split helps.
        best_features, best_thresholds = np.divmod(
            np.hstack(gains).argmax(axis=1), _BINS
        )
        features.append(best_features)
        thresholds.append(best_thresholds)
        nodes = _route_to_children(nodes, bins, best_features, best_thresholds)
    gradients, hessians = derivative_histograms(nodes, 1 << depth, probs, labels)
    return _Tree(features, thresholds, learning_rate * gradients / (hessians + _RIDGE))


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose logit is ``intercept`` plus one leaf value from each tree."""

    binning: QuantileBinner
    intercept: float
    trees: list[_Tree]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        bins = self.binning.apply(samples)
        tree_scores = (tree.predict(bins) for tree in self.trees)
        return sigmoid(sum(tree_scores, np.full(len(samples), self.intercept)))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit ``n_trees`` trees on the logistic loss, scaling each Newton step by ``learning_rate``."""
    binner = QuantileBinner(samples, _BINS)
    bins = binner.apply(samples)
    logits = np.full(len(labels), prior_logit(labels))
    trees = []
    for _ in range(n_trees):
        trees.append(_fit_tree(bins, sigmoid(logits), labels, depth, learning_rate))
        logits += trees[-1].predict(bins)
    return BoostedTrees(binner, prior_logit(labels), trees)
