"""Inverted file (IVF) index training: fit a rotation, list centroids and the probe count from a sample."""

import math
from dataclasses import dataclass

import numpy as np

from yenbook.llm.dimension_scan import squared_distances

_BLOCK_WIDTH = 16
_SAMPLE_ROWS_PER_LIST = 32
_LLOYD_STEPS = 10
_VALIDATION_QUERIES = 200
_VALIDATION_NEIGHBOURS = 10
_ROWS_PER_MATMUL = 2048


@dataclass(frozen=True)
class IvfModel:
    """A fitted IVF model. ``sizes`` counts the sample rows in each list, and ``distinct`` their distinct vectors."""

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    distinct: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return len(self.rotation)

    @property
    def widths(self) -> list[int]:
        """The number of dimensions in each column block."""
        return [
            min(_BLOCK_WIDTH, self.dimensions - start)
            for start in range(0, self.dimensions, _BLOCK_WIDTH)
        ]

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors, cast them to float32 and split them into column blocks."""
        float32_max = np.finfo(np.float32).max
        rotated = np.clip(vectors @ self.rotation, -float32_max, float32_max).astype(
            np.float32
        )
        return np.split(rotated, np.cumsum(self.widths)[:-1], axis=1)

    def list_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the inverted list that each vector is assigned to."""
        return _nearest_centroids(vectors, self.centroids)

    def nearest_lists(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a query-by-list mask of the nearest lists that together are guaranteed to hold ``k`` other rows."""
        order = np.argsort(
            squared_distances(queries, self.centroids), axis=1, kind="stable"
        )
        rows_before = np.cumsum(self.distinct[order], axis=1) - self.distinct[order]
        return np.take_along_axis(rows_before <= k, np.argsort(order, axis=1), axis=1)

    def further_lists(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a query-by-list mask of the remaining lists to probe after ``nearest_lists``."""
        return (
            _list_ranks(queries, self.centroids) < self.probes
        ) & ~self.nearest_lists(queries, k)


def fit_ivf_model(
    sample: np.ndarray, num_rows: int, target_recall: float, seed: int
) -> IvfModel:
    """Fit about ``sqrt(num_rows)`` inverted lists with k-means. The sample must already be in random order.

    Part of the sample is held out as validation queries, whose exact neighbours determine how many lists to probe.
    """
    sample = sample.astype(np.float64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((sample.shape[1],) * 2)
    )
    holdout, training = np.split(sample, [min(_VALIDATION_QUERIES, len(sample) // 4)])
    centroids = _k_means(
        training,
        max(min(math.isqrt(num_rows), len(training) // _SAMPLE_ROWS_PER_LIST), 1),
    )
    centroids = centroids[np.unique(_nearest_centroids(sample, centroids))]
    list_ids = _nearest_centroids(sample, centroids)
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    sizes, distinct = (
        np.bincount(ids, minlength=len(centroids))
        for ids in (list_ids, list_ids[unique_indices])
    )
    num_probes = len(centroids)
    if len(centroids) > 1:
        nearest = np.argpartition(
            squared_distances(holdout, training), _VALIDATION_NEIGHBOURS, axis=1
        )[:, :_VALIDATION_NEIGHBOURS]
        ranks = np.take_along_axis(
            _list_ranks(holdout, centroids), list_ids[len(holdout) :][nearest], axis=1
        )
        num_probes = int(np.quantile(ranks, target_recall, method="higher")) + 1
    return IvfModel(rotation, centroids, np.maximum(sizes, 1), distinct, num_probes)


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, weights=values) for values in points.T]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_MATMUL))
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _list_ranks(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.argsort(squared_distances(queries, centroids), axis=1, kind="stable"), axis=1
    )
