"""A linear-chain conditional random field for tagging rare spans in long token sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A batch of texts is
concatenated into one sequence, with ``CONTEXT_RADIUS`` padding tokens (``is_border``) before,
between and after the texts. State 0 means "outside any span", and padding is constrained to it.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridlake.llm.arrays import is_run_start, runs
from gridlake.llm.fitting import dot, minimize

# Number of tokens on each side whose features contribute to a token's emission scores.
CONTEXT_RADIUS = 3

_OFFSETS = range(2 * CONTEXT_RADIUS + 1)
_FORBIDDEN_SCORE = -1e4
_TOKENS_PER_BATCH = 1 << 14


class TokenSequence(NamedTuple):
    """Tokens encoded as ``symbols``. Each row of ``features`` holds one symbol's feature IDs."""

    symbols: np.ndarray
    features: np.ndarray
    is_border: np.ndarray


def _positions_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return the token positions of all active runs at each timestep, longest runs first."""
    order = np.argsort(starts - ends, kind="stable")
    lengths = (ends - starts)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    starts = starts[order]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _make_emission_scorer(
    weights: np.ndarray, tokens: TokenSequence
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes per-state emission scores for positions in ``tokens``."""
    symbol_scores = weights[:, tokens.features].sum(axis=2)

    def score_emissions(positions: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(positions), weights.shape[-1]), weights.dtype)
        for offset in _OFFSETS:
            neighbors = tokens.symbols.take(
                positions + offset - CONTEXT_RADIUS, mode="wrap"
            )
            scores += symbol_scores[offset].take(neighbors, axis=0)
        is_border = tokens.is_border[positions]
        scores[is_border, 0], scores[is_border, 1:] = 0, _FORBIDDEN_SCORE
        return scores

    return score_emissions


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF model.

    ``weights`` is indexed by (window offset, feature, state) and ``transitions`` by
    (previous state, next state).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, tokens: TokenSequence) -> np.ndarray:
        """Return the emission score of each state at each token."""
        return _make_emission_scorer(self.weights, tokens)(
            np.arange(len(tokens.symbols))
        )

    def _contested(self, emission_batches: Iterable[np.ndarray]) -> np.ndarray:
        """Return a mask of candidate tokens, where the best path may leave state 0.

        The path only leaves state 0 over a span that scores better than staying in it, and prefix
        sums give an upper bound on each span's gain. This pruning is exact and eliminates nearly
        all tokens.
        """
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_incoming = relative_transitions[1:, 1:].max(axis=0)
        boundary_gain = (
            relative_transitions[0, 1:] - max_incoming
        ).max() + relative_transitions[1:, 0].max()
        gains = [
            (batch[:, 1:] + max_incoming).max(axis=1) - batch[:, 0]
            for batch in emission_batches
        ]
        prefix_sums = np.concatenate([[0], *gains]).cumsum(dtype=float)
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + boundary_gain >= 0

    def _viterbi(self, scores: np.ndarray, timesteps: list[np.ndarray]) -> np.ndarray:
        """Viterbi-decode all runs at once, assuming each is bounded by tokens in state 0."""
        for step, positions in enumerate(timesteps):
            incoming = scores[positions - 1, :, None] + self.transitions
            scores[positions] += incoming.max(axis=1) if step else self.transitions[0]
            scores[positions] -= scores[positions].max(axis=1, keepdims=True)
        states = np.zeros(len(scores), np.int64)
        for positions in reversed(timesteps):
            states[positions] = (
                scores[positions] + self.transitions.T[states[positions + 1]]
            ).argmax(axis=1)
        return states

    def decode(self, tokens: TokenSequence) -> np.ndarray:
        """Return the most likely state sequence.

        Pruning runs in batches, so only the candidate tokens' scores are held in memory together.
        """
        score_emissions = _make_emission_scorer(self.weights, tokens)
        n_tokens = len(tokens.symbols)
        batches = np.array_split(np.arange(n_tokens), n_tokens // _TOKENS_PER_BATCH + 1)
        is_candidate = (
            self._contested(map(score_emissions, batches)) & ~tokens.is_border
        )
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        states = np.zeros(n_tokens, np.int64)
        states[positions] = self._viterbi(
            score_emissions(positions),
            _positions_by_timestep(*runs(is_candidate[positions])),
        )
        return states


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    timesteps: list[np.ndarray],
    is_border: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, state marginals and expected transition counts.

    Each run in ``timesteps`` must end on the padding token that follows its text.
    """
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    forward = exp_emissions * is_border[:, None]
    backward = np.ones_like(exp_emissions)
    scales = np.ones_like(max_emissions)
    for positions in timesteps:
        unnormalized = (
            forward[positions - 1] @ exp_transitions * exp_emissions[positions]
        )
        scales[positions] = unnormalized.sum(axis=1, keepdims=True)
        forward[positions] = unnormalized / scales[positions]
    transition_sums = np.zeros_like(exp_transitions)
    for positions in reversed(timesteps):
        weighted_backward = (
            exp_emissions[positions] * backward[positions] / scales[positions]
        )
        transition_sums += forward[positions - 1].T @ weighted_backward
        backward[positions - 1] = weighted_backward @ exp_transitions.T
    return (
        (np.log(scales) + max_emissions).sum(),
        forward * backward,
        transition_sums * exp_transitions,
    )


def fit_crf(
    tokens: TokenSequence,
    states: np.ndarray,
    n_features: int,
    allowed: np.ndarray,
    ridge: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``states``.

    ``allowed[a, b]`` indicates whether state ``b`` may follow state ``a``. This is enforced only
    during decoding, so the feature weights must still learn to penalize incorrect states.
    """
    n_states = len(allowed)
    shape = len(_OFFSETS), n_features, n_states
    starts, ends = runs(~tokens.is_border)
    timesteps = _positions_by_timestep(starts, ends + 1)
    one_hot_states = np.eye(n_states)[states]
    observed_transitions = np.zeros((n_states, n_states))
    for positions in timesteps:
        np.add.at(observed_transitions, (states[positions - 1], states[positions]), 1)
    symbol_order = np.argsort(tokens.symbols, kind="stable")
    group_starts = np.flatnonzero(is_run_start(tokens.symbols[symbol_order]))
    features = tokens.features[tokens.symbols[symbol_order[group_starts]]]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[allowed.size :].reshape(shape), params[: allowed.size].reshape(
            allowed.shape
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        emissions = LinearChainCRF(weights, transitions).emissions(tokens)
        log_partition, marginals, expected_transitions = _forward_backward(
            emissions, transitions, timesteps, tokens.is_border
        )
        errors = marginals - one_hot_states
        weight_gradients = np.zeros(shape)
        for offset in _OFFSETS:
            shifted_errors = errors.take(
                symbol_order + CONTEXT_RADIUS - offset, axis=0, mode="wrap"
            )
            np.add.at(
                weight_gradients[offset],
                features,
                np.add.reduceat(shifted_errors, group_starts)[:, None],
            )
        gold_score = (emissions * one_hot_states).sum() + (
            transitions * observed_transitions
        ).sum()
        gradient = (
            np.append(expected_transitions - observed_transitions, weight_gradients)
            + ridge * params
        )
        return log_partition - gold_score + ridge * dot(params, params) / 2, gradient

    fitted_params = minimize(
        compute_loss_and_gradient, np.zeros(allowed.size + np.prod(shape)), max_steps=50
    )
    weights, transitions = unpack(fitted_params.astype(np.float32))
    return LinearChainCRF(weights, np.where(allowed, transitions, _FORBIDDEN_SCORE))
