"""Tests for Merkle manifests, checked against in-memory reference trees built level by level."""

import hashlib
import random
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    records,
    uses_python_udf,
    with_conflicting_columns,
)
from yenbook.llm import queries
from yenbook.llm.manifests import (
    Manifest,
    ManifestSpec,
    build_manifest,
    build_proofs,
    verify_manifest,
)
from yenbook.llm.merkle import TreeShape, compute_root_from_proof

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(doc: dict) -> str:
    return sha256(
        *(
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        )
    )


def _reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[dict]]]:
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        children = list(batched(nodes, arity))
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                {
                    "left": "".join(children[parent][:offset]),
                    "right": "".join(children[parent][offset + 1 :]),
                }
            )
        nodes, positions = [sha256(*siblings) for siblings in children], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(docs: list[dict], arity: int = 2) -> list[dict]:
    def sort_key(doc: dict) -> tuple:
        lang, doc_id = doc["lang"], doc["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_by_hand(doc),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc["lang"])
    ]
    subtrees = [
        _reference_merkle_tree(list(map(leaf_by_hand, group)), arity)
        for group in groups
    ]
    root, top_proofs = _reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        {
            "doc_id": doc["doc_id"],
            "leaf": leaf_by_hand(doc),
            "subroot": subroot,
            "root": root,
            "proof": proof + top_proof,
        }
        for group, (subroot, proofs), top_proof in zip(groups, subtrees, top_proofs)
        for doc, proof in zip(group, proofs)
    ]


def _assert_proofs_match_reference(docs, shape: TreeShape) -> None:
    actual = records(
        build_proofs(
            build_manifest(
                with_conflicting_columns(docs), ManifestSpec(FIELDS, shape=shape)
            )
        )
    )
    assert sorted(actual, key=repr) == sorted(
        reference_proofs(records(docs), shape.arity), key=repr
    )


def _make_grouped_docs(spark, group_sizes: dict):
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    docs = documents(spark, [f"text {i}" for i in range(len(langs))])
    lang_column = F.get(F.lit(langs).cast("array<string>"), "doc_id")
    return docs.withColumns({"lang": lang_column, "doc_id": 9 - F.col("doc_id")})


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 1), TreeShape(2, 2), TreeShape(3, 2)]
)
def test_proofs_match_reference_for_group_sizes_near_block_boundaries(spark, shape):
    # The last two group keys would sort in the opposite order in UTF-16.
    group_sizes = {
        None: 17,
        "": 1,
        "Z": 2,
        "a": 3,
        "b": 4,
        "c": 5,
        "d": 9,
        "e": 10,
        "é": 16,
        "～": 28,
        "😀": 33,
    }
    _assert_proofs_match_reference(_make_grouped_docs(spark, group_sizes), shape)


def test_single_leaf_equals_subroot_and_root(spark):
    [row] = records(
        build_proofs(build_manifest(documents(spark, ["alone"]), ManifestSpec(FIELDS)))
    )
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []


def test_handles_edge_case_rows_and_skewed_duplicates(spark, as_if_huge):
    texts = [*EDGE_CASE_TEXTS, "b", "a", *["copy"] * 20, *map(str, range(30))]
    docs = documents(
        spark,
        texts,
        [None, None, *range(5), 7, 7, *[8] * 20, *range(10, 40)],
        [None] * len(texts),
    )
    _assert_proofs_match_reference(docs, TreeShape(2, 3))
    results = records(
        verify_manifest(
            with_conflicting_columns(docs).repartition(3),
            build_manifest(docs, ManifestSpec(FIELDS)),
        )
    )
    assert [row["status"] for row in results] == ["intact"] * len(texts)


def test_stored_manifest_detects_changed_missing_and_unlisted_rows(spark, tmp_path):
    original_docs = documents(spark, ["a", "b", "", "d"])
    build_manifest(original_docs, ManifestSpec(FIELDS, shape=TreeShape(3, 1))).write(
        f"{tmp_path}/manifest"
    )
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    results = records(
        verify_manifest(
            documents(spark, ["a", "B", None, "e"], [0, 1, 2, 4]), manifest
        ),
        "doc_id",
    )
    assert [row["status"] for row in results] == [
        "intact",
        "changed",
        "changed",
        "missing",
        "unlisted",
    ]
    assert [row["folded_root"] == manifest.root for row in results] == [
        row["verified"] for row in results
    ]
    assert [row["verified"] for row in results] == [True, False, False, False, False]


@pytest.mark.parametrize("is_huge", [False, True])
def test_flags_only_mismatched_rows_for_duplicate_keys(spark, request, is_huge):
    def make_docs(rows: Counter):
        keys, texts = map(list, zip(*rows.elements()))
        return documents(spark, texts, keys, [None] * len(texts))

    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(5)
    old, new = (
        Counter(
            (rng.choice([None, 1, 2, 3]), rng.choice("abcdefgh")) for _ in range(60)
        )
        for _ in range(2)
    )
    intact, removed, added = (
        Counter(key for key, _ in rows.elements())
        for rows in (old & new, old - new, new - old)
    )
    expected = {
        "intact": intact,
        "changed": removed & added,
        "missing": removed - added,
        "unlisted": added - removed,
    }
    results = records(
        verify_manifest(
            make_docs(new), build_manifest(make_docs(old), ManifestSpec(FIELDS))
        )
    )
    for status, key_counts in expected.items():
        assert (
            key_counts
            and Counter(row["doc_id"] for row in results if row["status"] == status)
            == key_counts
        )


def test_verifies_row_subset_using_only_proofs_and_root(spark):
    docs = _make_grouped_docs(spark, {"de": 5, "en": 20})
    manifest = build_manifest(docs, ManifestSpec(FIELDS))
    subset_df = docs.join(
        build_proofs(manifest, documents(spark, [""] * 4, [7, -3, -3, 99])), "doc_id"
    )
    assert (
        subset_df.select(
            compute_root_from_proof(manifest.scheme.leaf(), "proof")
        ).collect()
        == [(manifest.root,)] * 2
    )
    updated_manifest = build_manifest(docs.filter("doc_id != 7"), manifest.scheme)
    assert [
        row["lang"]
        for row in records(updated_manifest.subroots().subtract(manifest.subroots()))
    ] == ["de"]


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(documents(spark, []), ManifestSpec(FIELDS))
    assert (
        manifest.root is None
        and build_proofs(manifest).count()
        == verify_manifest(documents(spark, []), manifest).count()
        == 0
    )
    with pytest.raises(ValueError):
        TreeShape(arity=1)


def test_sample_proofs_match_reference_without_python_udfs_or_broadcasts(spark, sample):
    proofs = queries.document_proofs(spark, sample)
    docs = queries.read_corpus_table(spark, sample, "documents")
    assert not uses_python_udf(proofs) and "Broadcast" not in physical_plan(proofs)
    assert records(proofs, "doc_id") == sorted(
        reference_proofs(records(docs)), key=lambda row: row["doc_id"]
    )
