"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    prose,
    records,
    with_conflicting_columns,
    words,
)
from yenbook.llm import queries
from yenbook.llm.lyndon import compute_lyndon_array
from yenbook.llm.repetitions import collapse_runs, examine_texts, find_runs


def reference_runs(
    tokens: list[str], least_words: int = 6, least_periods: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    min_period_by_span = {}
    for period in range(1, len(tokens) // least_periods + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(tokens, tokens[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(least_words, least_periods * period):
                min_period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_remove_repeats(
    tokens: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [token for i, token in enumerate(tokens) if i not in dropped_indices]


def _run_tuples(row: dict) -> list[tuple[int, int, int]]:
    return [tuple(run.values()) for run in row["runs"]]


def _assert_runs_match_reference(
    texts: list[str], least_words: int, least_periods: int
) -> None:
    rows = examine_texts(
        pa.array(texts, pa.string()), least_words, least_periods
    ).to_pylist()
    for tokens, row in zip(map(words, texts), rows, strict=True):
        runs = reference_runs(tokens, least_words, least_periods)
        assert (row["n_words"], _run_tuples(row), words(row["collapsed"])) == (
            len(tokens),
            runs,
            reference_remove_repeats(tokens, runs),
        )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_lyndon_array_matches_brute_force(letters):
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[start:] for start in range(1, len(word)))

    suffixes = (letters[i:] for i in range(len(letters)))
    expected = [
        max(
            length for length in range(1, len(suffix) + 1) if is_lyndon(suffix[:length])
        )
        for suffix in suffixes
    ]
    assert compute_lyndon_array(np.array(letters, np.int64)).tolist() == expected


@pytest.mark.parametrize(("least_words", "least_periods"), [(2, 2), (6, 4), (9, 3)])
def test_random_nested_repeats_match_reference(least_words, least_periods):
    rng = random.Random(least_words)

    def generate_nested_repeats(depth: int) -> str:
        if not depth:
            return rng.choice(["a ", "b\n", "A\t ", "é "])
        return "".join(
            generate_nested_repeats(rng.randrange(depth)) * rng.randint(1, 5)
            for _ in range(rng.randint(1, 3))
        )

    _assert_runs_match_reference(
        [generate_nested_repeats(rng.randint(1, 3)).strip() for _ in range(600)],
        least_words,
        least_periods,
    )


def test_fibonacci_word_runs_match_reference():
    previous, current = "a ", "a b "
    for _ in range(12):
        previous, current = current, current + previous
    _assert_runs_match_reference([current], 2, 2)


def test_scales_to_very_long_runs_and_periods():
    period = " ".join(map(str, range(20_000)))
    texts = [
        "a " * 100_000 + "b " + "a " * 100_000,
        " ".join([period] * 4),
        " ".join([period] * 4)[:-6],
    ]
    rows = examine_texts(pa.array(texts), 6, 4).to_pylist()
    assert list(map(_run_tuples, rows)) == [
        [(0, 100_000, 1), (100_001, 100_000, 1)],
        [(0, 80_000, 20_000)],
        [],
    ]
    assert [row["collapsed"] for row in rows] == ["a b a ", period, texts[2]]


def test_collapse_runs_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark,
        [
            "Title\n\nbuy now\nbuy now\nbuy now\nbuy now\nbuy\n\nThe end. ",
            "no no no no no",
        ],
    )
    collapsed_df = collapse_runs(docs)
    assert [row["text"] for row in records(collapsed_df, "doc_id")] == [
        "Title\n\nbuy now\n\nThe end. ",
        "no no no no no",
    ]
    assert collapsed_df.columns == docs.columns
    with pytest.raises(ValueError):
        collapse_runs(docs, least_periods=1)


def test_handles_edge_cases_and_conflicting_columns(spark):
    repetitive_text = f"{prose(1)} {'ha ' * 7}"
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, repetitive_text, repetitive_text],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    docs = with_conflicting_columns(docs).withColumn("Runs", F.lit(1))
    *edge_case_rows, first, second = records(find_runs(docs), "doc_id")
    assert [
        (row["n_words"], row["runs"], row["collapsed"]) for row in edge_case_rows
    ] == [(len(words(text)), [], text) for text in EDGE_CASE_TEXTS]
    assert (
        first == second
        and _run_tuples(first) == [(120, 7, 1)]
        and first["odd.name"] == "mine"
        and "Runs" not in first
    )
    assert find_runs(docs.limit(0)).count() == 0


def test_finds_runs_in_sample_in_one_pass_without_shuffle(spark, sample):
    result_df = queries.repeated_runs(spark, sample)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("EvalPython") == 1
    )
    docs = records(queries.read_corpus_table(spark, sample, "documents"), "doc_id")
    rows = records(result_df, "doc_id")
    assert list(map(_run_tuples, rows)) == [
        reference_runs(words(doc["text"])) for doc in docs
    ]
    assert any(map(_run_tuples, rows))
