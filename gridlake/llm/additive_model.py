"""A logistic additive model with pairwise interactions, stored as lookup tables.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Cyclic boosting fits a shallow tree to one feature at a time and adds it to that feature's
table. The feature pairs that best explain the residuals are then boosted in the same way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from gridlake.llm.fitting import (
    QuantileBinner,
    derivative_histograms,
    log_loss,
    prior_logit,
    sigmoid,
    split_gains,
)

# Feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]

_BINS = 32
_RIDGE = 2.0
_LEARNING_RATE = 0.1
_MAX_CYCLES = 100
_EARLY_STOPPING_ROUNDS = 5
# Every Nth example is held out from tree fitting and used for early stopping.
_VALIDATION_STRIDE = 8


def _fit_univariate_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    gains = split_gains(gradients, hessians, _RIDGE)[:-1]
    if depth == 0 or not (gains > 0).any():
        return np.full(len(gradients), gradients.sum() / (hessians.sum() + _RIDGE))
    split = gains.argmax() + 1
    sides = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_univariate_tree(gradients[side], hessians[side], depth - 1)
            for side in sides
        ]
    )


def _find_best_row_split(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain and index of the best row split, with each side then split by column."""
    gains = split_gains(gradients.sum(axis=1), hessians.sum(axis=1), _RIDGE)
    upper = gradients.cumsum(axis=0), hessians.cumsum(axis=0)
    lower = upper[0][-1] - upper[0], upper[1][-1] - upper[1]
    for side in (upper, lower):
        gains = gains + split_gains(*side, _RIDGE).max(axis=1)
    return gains[:-1].max(), gains[:-1].argmax() + 1


def _interaction_gain(gradients: np.ndarray, hessians: np.ndarray) -> float:
    return max(
        _find_best_row_split(gradients, hessians),
        _find_best_row_split(gradients.T, hessians.T),
    )[0]


def _fit_interaction_tree(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Fit the best four-leaf tree on two features and return the Newton step for each cell."""
    steps = np.empty_like(gradients)
    views = [(gradients, hessians, steps), (gradients.T, hessians.T, steps.T)]
    splits = [_find_best_row_split(*view[:2]) for view in views]
    (_, split), (gradients, hessians, out) = max(
        zip(splits, views, strict=True), key=lambda x: x[0]
    )
    for side in (slice(split), slice(split, None)):
        out[side] = _fit_univariate_tree(
            gradients[side].sum(axis=0), hessians[side].sum(axis=0), depth=1
        )
    return steps


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose logit is ``intercept`` plus one entry from each lookup table."""

    binning: QuantileBinner
    intercept: float
    tables: dict[Term, np.ndarray]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        bins = self.binning.apply(samples)
        term_scores = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sigmoid(sum(term_scores, np.full(len(samples), self.intercept)))


class _Booster:
    """Boosting state: the binned examples and their current logits."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray):
        is_validation = (
            np.arange(len(labels)) % _VALIDATION_STRIDE == _VALIDATION_STRIDE - 1
        )
        order = np.argsort(is_validation, kind="stable")
        self._fitted = np.count_nonzero(~is_validation)
        self._bins = bins[:, order]
        self._labels = labels[order]
        self._logits = np.full(len(labels), prior_logit(labels))

    def _cells(self, term: Term) -> np.ndarray:
        return sum(
            self._bins[feature] * _BINS**power
            for power, feature in enumerate(term[::-1])
        )

    def histograms(self, term: Term) -> list[np.ndarray]:
        train = slice(self._fitted)
        cells = self._cells(term)[train]
        probs = sigmoid(self._logits[train])
        histograms = derivative_histograms(
            cells, _BINS ** len(term), probs, self._labels[train]
        )
        return [hist.reshape((_BINS,) * len(term)) for hist in histograms]

    def boost(self, terms: list[Term], fit_tree: Callable) -> dict[Term, np.ndarray]:
        """Boost ``terms`` cyclically until validation loss plateaus, up to ``_MAX_CYCLES``."""
        tables = {term: np.zeros((_BINS,) * len(term)) for term in terms}
        losses = []
        for _ in range(_MAX_CYCLES):
            for term, table in tables.items():
                steps = _LEARNING_RATE * fit_tree(*self.histograms(term))
                table += steps
                self._logits += steps.ravel()[self._cells(term)]
            losses.append(
                log_loss(self._logits[self._fitted :], self._labels[self._fitted :])
            )
            if (
                len(losses) > _EARLY_STOPPING_ROUNDS
                and losses[-1] > 0.99 * losses[-1 - _EARLY_STOPPING_ROUNDS]
            ):
                break
        return tables


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, n_pairs: int = 6
) -> AdditiveModel:
    """Fit a main effect for each feature, then the top ``n_pairs`` pairwise interactions."""
    binner = QuantileBinner(samples, _BINS)
    booster = _Booster(binner.apply(samples), labels)
    features = range(samples.shape[1])
    tables = booster.boost([(feature,) for feature in features], _fit_univariate_tree)
    ranked_pairs = sorted(
        combinations(features, 2),
        key=lambda pair: -_interaction_gain(*booster.histograms(pair)),
    )
    return AdditiveModel(
        binner,
        prior_logit(labels),
        tables | booster.boost(ranked_pairs[:n_pairs], _fit_interaction_tree),
    )
