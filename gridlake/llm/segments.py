"""Find all maximal-scoring segments of a sequence and estimate their statistical significance.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999),
and Karlin and Altschul, "Methods for Assessing the Statistical Significance of Molecular Sequence
Features by Using General Scoring Schemes" (1990).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    """A segment over which the cumulative score increases from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float
    # Stack index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def maximal_segments(
    positive_elements: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    The input must contain only the elements with a positive score, in order, each as a tuple of its
    position and the cumulative score (over all elements) before and after it.
    """
    stack: list[_CandidateSegment] = []
    for position, low, high in positive_elements:
        first, lower_idx = position, len(stack) - 1
        while lower_idx >= 0 and stack[lower_idx].low >= low:
            lower_idx = stack[lower_idx].lower
        while lower_idx >= 0 and stack[lower_idx].high < high:
            merge_idx = lower_idx
            first, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append(_CandidateSegment(first, position, low, high, lower_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null model: expect ``rate * n * exp(-decay * s)`` segments above score s in n elements."""

    rate: float = 1e-3
    decay: float = 1.0

    @classmethod
    def fit(
        cls, n_elements: int, n_segments: int, total_score: float
    ) -> "ExtremeValues":
        """Fit the distribution by maximum likelihood to segments from sequences with no signal.

        Smooths with one pseudo-observation under the defaults, whose decay assumes exact log-odds.
        """
        return cls(
            (n_segments + 1) / (n_elements + 1 / cls.rate),
            (n_segments + 1) / (total_score + 1),
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the surprisal, -log P(a sequence's best segment scores at least this high)."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores
        p_values = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
        return -np.where(log_expected < -30, log_expected, np.log(p_values))
