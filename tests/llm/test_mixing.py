"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and integer copy counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    records,
    with_conflicting_columns,
    words,
    write_tables,
)
from yenbook.llm import queries
from yenbook.llm.mixing import MixConfig, mix, named_weights, plan_mix


def _redistributed_targets(sizes: dict, weights: dict) -> dict:
    """Iteratively cap the targets and redistribute the excess until no target exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory) -> tuple[list, list[dict]]:
    rng = random.Random(3)
    doc_counts = {"Z": 2, "a": 300, "b": 40, "c": 60, "é": 25, "日": 70, None: 45}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    texts = ["w " * int(rng.lognormvariate(6, 1)) for _ in sources]
    texts, sources = texts + EDGE_CASE_TEXTS, sources + ["empty"] * 3 + ["a"] * 4
    input_dir = write_tables(
        tmp_path_factory.mktemp("mix"), documents=document_table(texts, sources=sources)
    )
    return texts, records(queries.source_mix(spark, input_dir), "doc_id")


def test_targets_match_iterative_redistribution(mixed):
    texts, rows = mixed
    assert [row["size"] for row in rows] == [len(words(text)) for text in texts]
    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
    sorted_sources = sorted(source_sizes, key=lambda name: (name is None, name))
    expected = _redistributed_targets(
        source_sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    )
    assert {row["source"]: row["source_size"] for row in rows} == dict(source_sizes)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(expected)


def test_rates_are_exponentially_tilted_and_copies_meet_targets(mixed):
    _, rows = mixed
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        for row in rows
    )
    for source in {row["source"] for row in rows}:
        group = [row for row in rows if row["source"] == source]
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if 1e-9 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], rel=1e-4
        )
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.01
        )


def _rates_by_bisection(sizes: list[int], target: float) -> list[float]:
    def compute_rates(tilt: float) -> list[float]:
        return [size and math.exp(min(tilt * size, math.log(3))) for size in sizes]

    low, high = -50.0, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if np.dot(compute_rates(mid), sizes) < target else (low, mid)
        )
    return compute_rates(high)


def test_rates_and_copies_match_reference_bisection_and_rounding(mixed):
    for source in {row["source"] for row in mixed[1]}:
        group = sorted(
            (row for row in mixed[1] if row["source"] == source),
            key=lambda row: -row["size"],
        )
        sizes = [row["size"] for row in group]
        rates = [row["rate"] for row in group]
        assert rates == pytest.approx(
            _rates_by_bisection(sizes, group[0]["target"]), rel=0.01, abs=1e-6
        )
        residual = group[0]["target"] - np.dot(rates, sizes)
        for (size, rate), count in Counter(zip(sizes, rates)).items():
            rounded_copies = round(rate * count + residual / size) if size else 0
            copies = min(
                max(rounded_copies, math.floor(rate) * count), math.ceil(rate) * count
            )
            assert sum(row["copies"] for row in group if row["size"] == size) == copies
            residual += (rate * count - copies) * size


def test_plan_is_independent_of_partitioning(spark, request):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, NULL, 'big') AS source", "id % 5 + 1 AS tokens"
    )
    config = MixConfig(named_weights({"big": 1, None: 1}), budget=0.8, length_power=0)
    plan = records(plan_mix(docs, config, size=F.col("tokens")), "doc_id")
    assert {row["source"]: row["rate"] for row in plan} == pytest.approx(
        {"big": 240 / 450, None: 240 / 150}
    )
    request.getfixturevalue("as_if_huge")
    repartitioned_plan = records(
        plan_mix(docs.repartition(3), config, size=F.col("tokens")), "doc_id"
    )
    assert [row["copies"] for row in repartitioned_plan] == [
        row["copies"] for row in plan
    ]


def test_upsampling_replicates_rows_with_all_columns(spark):
    texts = ["a b", "a b", "c", None, "d " * 50]
    sources = ["rare", "rare", "rare", "rare", "unwanted"]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, 3, 4], sources)
    )
    rows = records(mix(docs, MixConfig(named_weights({"rare": 1}))))
    assert Counter(row["doc_id"] for row in rows) == {1: 6, None: 3}
    assert list(rows[0]) == docs.columns and rows[0]["size"] == "mine"


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), queries.MIX_CONFIG).count() == 0


def test_downsampling_equal_length_documents_approximates_budget(spark):
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'web' AS source")
    plan = plan_mix(
        docs, MixConfig(named_weights({"web": 1}), budget=0.01), size=F.lit(10)
    )
    assert plan.agg(F.sum("copies")).first()[0] == pytest.approx(2_000, abs=40)
