"""Scan a block of vectors a few dimensions at a time, pruning candidates early by partial distance.

After a random rotation, the distance over the first ``d`` of ``D`` dimensions, scaled by ``sqrt(D / d)``,
estimates the full distance with a relative deviation of about ``sqrt((1 - d / D) / (2 d))``. A candidate is
pruned when that estimate rejects the hypothesis that it lies within the query's radius (Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison
Operations", 2023).
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Rotated vectors are stored in single precision. This tolerance, relative to their norm, covers the rounding error.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: IDs, original components, and rotated components split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    columns: list[np.ndarray]

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(
            self.ids[indices],
            self.originals[indices],
            [block[indices] for block in self.columns],
        )


def rejection_factors(block_widths: list[int], significance: float) -> np.ndarray:
    """Return the partial-distance pruning threshold after each column block, as a fraction of the radius.

    ``significance`` is the probability that one test prunes a candidate exactly at the radius. At 0, pruning is exact.
    """
    cumulative_dims = np.cumsum(block_widths)
    if not significance:
        return np.ones(len(cumulative_dims))
    dim_fraction = cumulative_dims / cumulative_dims[-1]
    deviations = NormalDist().inv_cdf(1 - significance) * np.sqrt(
        (1 - dim_fraction) / (2 * cumulative_dims)
    )
    return np.minimum(np.sqrt(dim_fraction) * (1 + deviations), 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances between two sets of vectors."""
    left = left.astype(np.float64, copy=False)
    right = right.astype(np.float64, copy=False)
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left.astype(np.float64) - right).sum(axis=-1))


def prune_candidates(
    queries: Vectors, radii: np.ndarray, block: Vectors, k: int, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every pruning test, excluding self-matches.

    The top ``k`` after the first column block are never pruned, and their exact distances may tighten the radius.
    """
    is_self_match = queries.ids[:, None] == block.ids
    partial_sq_dists = np.where(
        is_self_match, np.inf, squared_distances(queries.columns[0], block.columns[0])
    )
    if len(block.ids) > k:
        row_idx = np.arange(len(radii))[:, None]
        top_k_idx = np.argpartition(partial_sq_dists, k - 1, axis=1)[:, :k]
        top_k_dists = _exact_distances(
            queries.originals[row_idx], block.originals[top_k_idx]
        )
        top_k_radii = np.where(
            is_self_match[row_idx, top_k_idx], np.inf, top_k_dists
        ).max(axis=1)
        partial_sq_dists[row_idx, top_k_idx] = -np.inf
        radii = np.minimum(radii, top_k_radii)
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        radii + _exact_distances(queries.originals, 0)
    )
    query_idx, candidate_idx = np.nonzero(
        (partial_sq_dists <= np.square(padded_radii * factors[0])[:, None])
        & ~is_self_match
    )
    partial_sq_dists = partial_sq_dists[query_idx, candidate_idx]
    for query_cols, candidate_cols, factor in zip(
        queries.columns[1:], block.columns[1:], factors[1:]
    ):
        differences = (
            query_cols.astype(np.float64)[query_idx] - candidate_cols[candidate_idx]
        )
        partial_sq_dists += np.einsum("ij,ij->i", differences, differences)
        keep_mask = partial_sq_dists <= np.square(padded_radii * factor)[query_idx]
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        partial_sq_dists = partial_sq_dists[keep_mask]
    return query_idx, candidate_idx


def nearest_in_block(
    queries: Vectors, radii: np.ndarray, block: Vectors, k: int, factors: np.ndarray
) -> list[np.ndarray]:
    """Return query IDs, candidate IDs and exact distances for each query's top ``k`` unpruned matches in its radius."""
    query_idx, candidate_idx = prune_candidates(queries, radii, block, k, factors)
    distances = _exact_distances(
        queries.originals[query_idx], block.originals[candidate_idx]
    )
    within_radius = distances <= radii[query_idx]
    return top_k_per_query(
        queries.ids[query_idx[within_radius]],
        block.ids[candidate_idx[within_radius]],
        distances[within_radius],
        k,
    )


def top_k_per_query(
    query_ids: np.ndarray, candidate_ids: np.ndarray, distances: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` nearest candidates per query, breaking ties by the smaller candidate ID."""
    order = np.lexsort((candidate_ids, distances, query_ids))
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return [query_ids[top_k_idx], candidate_ids[top_k_idx], distances[top_k_idx]]
