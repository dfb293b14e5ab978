"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    lower_ascii,
    prose,
    records,
    with_conflicting_columns,
    words,
    write_tables,
)
from yenbook.llm import queries
from yenbook.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from yenbook.llm.pivot_tables import (
    generate_pivots,
    find_near_duplicate_edges,
    find_near_pairs,
)


def _reference_simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def _reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def _brute_force_near_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def _clustered_fingerprints() -> list[int]:
    """Generate random fingerprints plus a dense cluster, a full 6-bit hypercube and a long chain."""
    rng = random.Random(1)
    centre, corner, start = (rng.getrandbits(64) for _ in range(3))
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(250)
    ]
    hypercube = [
        corner ^ sum((vertex >> i & 1) << (4 * i) for i in range(6))
        for vertex in range(64)
    ]
    chain = [start ^ (4**step - 1) for step in range(33)]
    fingerprints = list(
        {
            *cluster,
            *hypercube,
            *chain,
            *(rng.getrandbits(64) for _ in range(100)),
            0,
            1 << 63,
        }
    )
    rng.shuffle(fingerprints)
    return fingerprints


def _to_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_pivot_filtering_finds_all_near_pairs(radius):
    fingerprints = _clustered_fingerprints()
    pairs = find_near_pairs(
        _to_int64(fingerprints),
        np.zeros(len(fingerprints), int),
        generate_pivots(32),
        radius,
    )
    assert sorted(map(tuple, np.sort(pairs).tolist())) == _brute_force_near_pairs(
        fingerprints, radius
    )


@pytest.mark.parametrize(("radius", "cell_rows"), [(2, 24), (3, 256)])
def test_cell_partitioning_preserves_connected_components(spark, radius, cell_rows):
    fingerprints = _clustered_fingerprints()
    nodes_df = spark.createDataFrame(
        list(enumerate(_to_int64(fingerprints).tolist())), "node long, fingerprint long"
    )
    edges = find_near_duplicate_edges(nodes_df, radius, cell_rows=cell_rows).collect()
    assert _reference_connected_components(
        len(fingerprints), edges
    ) == _reference_connected_components(
        len(fingerprints), _brute_force_near_pairs(fingerprints, radius)
    )


def test_components_match_brute_force(spark, tmp_path):
    variants = [f"{prose(7, 900)} {prose(seed, seed)}" for seed in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[3].upper(),
        *(prose(size, size) for size in (3, 4, 128, 129, 130)),
        "a " * 300,
    ]
    fingerprints = [_reference_simhash(text) for text in texts]
    components = _reference_connected_components(
        len(texts), _brute_force_near_pairs(fingerprints, 2)
    )
    assert len(set(components)) < len(set(fingerprints))
    result_df = queries.near_copy_components(
        spark, write_tables(tmp_path, documents=document_table(texts))
    )
    assert [
        (row["fingerprint"], row["component_id"])
        for row in records(result_df, "doc_id")
    ] == [
        (f"{fingerprint:016x}", component)
        for fingerprint, component in zip(fingerprints, components)
    ]


def test_keeps_one_row_per_group_when_skewed_groups_are_split(spark, as_if_huge):
    texts = [prose(1)] * 40 + [prose(2), prose(2), None, "", prose(1), prose(3)]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(40), 50, 50, 61, 60, None, None])
    )
    deduplicated = records(drop_near_duplicates(docs), "doc_id")
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        (0, prose(1)),
        (50, prose(2)),
        (60, ""),
        (None, prose(3)),
    ]
    assert (
        list(deduplicated[0]) == docs.columns and deduplicated[0]["identity"] == "mine"
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
