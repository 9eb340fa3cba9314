"""Numerical utilities shared by the lightweight models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product without starting BLAS threads that would compete with Spark's."""
    return np.einsum("i,i", a, b)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping the logits to avoid overflow."""
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the logistic loss summed over all examples."""
    return float((np.logaddexp(0, logits) - labels * logits).sum())


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the latest (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - dot(grad_diff, direction) / dot(step, grad_diff)
        )
    return direction


def minimize(objective: Objective, x0: np.ndarray, max_steps: int = 100) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` must return ``(value, gradient)``."""
    x, (value, gradient) = x0, objective(x0)
    history: deque = deque(maxlen=10)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        if -dot(gradient, step) <= 1e-7 * max(abs(value), 1.0):
            break
        for _ in range(30):
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * dot(gradient, step):
                break
            step = step / 2
        else:
            break
        if dot(step, next_gradient - gradient) > 1e-12:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


class QuantileBinner:
    """Discretizes each feature into at most ``size`` bins of roughly equal frequency."""

    def __init__(self, features: np.ndarray, size: int):
        self.size = size
        self.edges = [self._edges(column) for column in features.T]

    def _edges(self, column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column, return_counts=True)
        edges = (values[:-1] + values[1:]) / 2
        if len(values) <= self.size:
            return edges
        ranks = np.arange(1, self.size) * len(column) / self.size
        return np.unique(
            edges[np.minimum(np.searchsorted(counts.cumsum(), ranks), len(edges) - 1)]
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(n_features, n_rows)``."""
        pairs = zip(self.edges, features.T, strict=True)
        return np.array([np.searchsorted(edges, column) for edges, column in pairs])


def split_gains(
    gradients: np.ndarray, hessians: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the second-order gain from splitting after each bin, along the last axis.

    ``gradients`` and ``hessians`` are histograms of the first and second derivatives of the loss.
    """
    left_gradient = gradients.cumsum(axis=-1)
    left_hessian = hessians.cumsum(axis=-1)
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    return (
        left_gradient**2 / (left_hessian + l2_penalty)
        + (total_gradient - left_gradient) ** 2
        / (total_hessian - left_hessian + l2_penalty)
        - total_gradient**2 / (total_hessian + l2_penalty)
    )


def derivative_histograms(
    bin_ids: np.ndarray, size: int, probs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the residuals and Hessians of the logistic loss in each of ``size`` bins."""
    return (
        np.bincount(bin_ids, labels - probs, size).astype(float),
        np.bincount(bin_ids, probs * (1 - probs), size).astype(float),
    )
