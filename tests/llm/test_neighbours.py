"""Tests for the vector index and its adaptive scan against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import records, with_conflicting_columns, write_tables
from yenbook.llm import queries
from yenbook.llm.dimension_scan import Vectors, rejection_factors, prune_candidates
from yenbook.llm.neighbours import (
    Layout,
    build_index,
    measure_recall,
    route_queries,
    search,
)
from yenbook.llm.vector_lists import fit_ivf_model


def _embedding_table(vectors: list, ids: list | None = None) -> pa.Table:
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


def _recall(rows: list[dict], vectors: np.ndarray) -> float:
    """Return recall@10, asserting that scores are exact and each query's results are sorted."""
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        distances[query_id] = np.inf
        neighbours = [
            (row["score"], row["vec_id"]) for row in rows if row["query_id"] == query_id
        ]
        scores, neighbour_ids = map(list, zip(*neighbours))
        assert (
            len(neighbours) == 10
            and neighbours == sorted(neighbours)
            and scores == pytest.approx(distances[neighbour_ids], rel=1e-12)
        )
        hits += [
            expected_id in neighbour_ids
            for expected_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_pruning_rejects_far_candidates_early_and_keeps_near_ones():
    directions = np.random.default_rng(0).standard_normal((4_000, 64))
    points = (
        directions
        / np.linalg.norm(directions, axis=1)[:, None]
        * np.repeat([0.999, 2.5], 2_000)[:, None]
    )
    factors = rejection_factors([16] * 4, 0.005)
    origin = Vectors(
        np.array([-1]), np.zeros((1, 64)), np.split(np.zeros((1, 64)), 4, axis=1)
    )

    def get_remaining_candidates(num_blocks: int) -> np.ndarray:
        candidates = Vectors(
            np.arange(4_000), points, np.split(points, 4, axis=1)[:num_blocks]
        )
        return prune_candidates(origin, np.ones(1), candidates, 4_000, factors)[1]

    assert np.sum(get_remaining_candidates(1) >= 2_000) < 40
    assert 1_950 < len(get_remaining_candidates(4)) <= 2_000


def test_recall_with_one_third_duplicate_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).standard_normal((6_000, 40)).astype(np.float32)
    vectors[::3] = vectors[0]
    result_df = queries.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=_embedding_table(list(vectors)))
    )
    rows = records(result_df, "query_id", "rank")
    assert _recall(rows, vectors) >= 0.9
    assert [row["vec_id"] for row in rows if row["query_id"] == 300] == list(
        range(0, 30, 3)
    )


def test_measured_recall_matches_brute_force_on_sample(spark, sample):
    embeddings_df = queries.read_corpus_table(spark, sample, "embeddings")
    vectors = np.array([row["embedding"] for row in records(embeddings_df, "vec_id")])
    index = build_index(embeddings_df, sample_rows=400)
    query_df = embeddings_df.filter("vec_id % 100 = 0")
    recall = _recall(records(search(index, query_df), "query_id", "rank"), vectors)
    assert recall >= 0.9 and measure_recall(index, query_df) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, 2, 3],
        [5, 5],
    ]
    table = _embedding_table(
        [[1, 0], [1, 0], [4, 4], [4, 4], [1, -5], *invalid_vectors],
        [0, 0, 2, 2, 1, *range(3, 10), None],
    )
    embeddings_df = with_conflicting_columns(spark.createDataFrame(table))
    rows = records(
        search(
            build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (1, 2)")
        ),
        "rank",
    )
    assert [tuple(row.values()) for row in rows] == [(0, 1, 1, 5.0), (0, 2, 2, 5.0)]


def test_search_only_matches_vectors_of_same_dimension(spark):
    embeddings_df = spark.createDataFrame(
        _embedding_table([[1, 0], [1, 2], [4, 4], [1, 1, 1], [1, 1, 8], [5]])
    )
    rows = records(search(build_index(embeddings_df), embeddings_df, k=1), "query_id")
    assert [(row["query_id"], row["vec_id"]) for row in rows] == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 4),
        (4, 3),
    ]


def test_query_is_routed_once_per_shard_at_ten_million_rows():
    vectors = np.random.default_rng(2).standard_normal((5_000, 64)).astype(np.float32)
    num_rows = 10_000_000
    layout = Layout.plan(
        fit_ivf_model(vectors, num_rows, 0.98, 0), num_rows, cores=4_000
    )
    query_batch = pa.record_batch(
        {"query_id": range(100), "vector": list(vectors[:100]), "radius": [1.0] * 100}
    )
    routed = route_queries(
        query_batch,
        layout,
        lambda query_vectors: layout.model.further_lists(query_vectors, 10),
    )
    assert 100 < sum(len(batch["query_ids"][0]) for batch in routed) <= 100 * 153


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    assert (
        queries.nearest_embeddings(
            spark, write_tables(tmp_path, embeddings=_embedding_table([]))
        ).count()
        == 0
    )
