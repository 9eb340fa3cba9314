"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

import numpy as np


def solve_dense_ridge(
    observations: Sequence[tuple[Sequence, float]], penalty: float
) -> dict:
    """Solve the dense ridge normal equations and return mean outcome plus coefficient per term."""
    terms = sorted({term for row_terms, _ in observations for term in row_terms})
    design = np.array(
        [[term in row_terms for term in terms] for row_terms, _ in observations], float
    )
    outcomes = np.array([outcome for _, outcome in observations], float)
    gram = design.T @ design + penalty * np.eye(len(terms))
    coefficients = np.linalg.solve(gram, design.T @ (outcomes - outcomes.mean()))
    return dict(zip(terms, (outcomes.mean() + coefficients).tolist(), strict=True))


def assert_approximate_neighbors(
    rows: Sequence[tuple], vectors: Mapping[Hashable, np.ndarray], k: int
) -> None:
    """Check (id, neighbor, rank, distance) rows against exact k-NN, requiring 80% recall."""
    neighbors_by_key = defaultdict(list)
    for key, neighbor, rank, distance in rows:
        assert abs(np.linalg.norm(vectors[key] - vectors[neighbor]) - distance) < 1e-9
        neighbors_by_key[key].append((rank, distance, neighbor))

    all_vectors = np.stack(list(vectors.values()))
    hits = 0
    for key, vector in vectors.items():
        ranks, distances, neighbors = zip(*sorted(neighbors_by_key[key]), strict=True)
        assert ranks == tuple(range(1, k + 1))
        assert list(distances) == sorted(distances)
        assert len(set(neighbors) - {key}) == k
        kth_distance = np.sort(np.linalg.norm(all_vectors - vector, axis=1))[k]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    assert hits >= 0.8 * len(rows)
