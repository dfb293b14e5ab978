"""Tests for streaming exact deduplication."""

import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    records,
    uses_python_udf,
    with_conflicting_columns,
    write_tables,
)
from tests.support import diff_results, sorted_tuples
from yenbook.llm import queries
from yenbook.llm.exact_copies import StreamingDeduplicator, drop_exact_duplicates
from yenbook.session import BATCH_BYTES


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def _make_deduplicator(spark, tmp_path, **options) -> StreamingDeduplicator:
    schema = documents(spark, []).schema
    return StreamingDeduplicator(
        spark,
        write_tables(tmp_path / "in box"),
        schema,
        str(tmp_path / "store"),
        **options
    )


def _collect_dedup_results(deduplicator: StreamingDeduplicator) -> list[tuple]:
    return sorted_tuples(
        deduplicator.groups(), "doc_id", "keep_id", "group_size", "kept"
    )


def test_matches_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "Two \n Words",
        "two words",
        "Two Words",
        " one",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    table = document_table(texts, list(range(len(texts), 0, -1)))
    actual_df = queries.exact_copies(spark, write_tables(tmp_path, documents=table))
    expected = (
        duckdb.connect()
        .register("documents", table)
        .sql(queries.EXACT_DUPLICATES_SQL)
        .to_arrow_table()
    )
    assert diff_results(actual_df.toArrow(), expected) == "" and not uses_python_udf(
        actual_df
    )


def test_multi_batch_deduplication_matches_brute_force(spark, tmp_path, configure):
    configure({BATCH_BYTES: "1"})
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices("aé \t\n\xa0", k=rng.randrange(5))) for _ in range(299)),
    ]
    table = document_table(texts).take(rng.sample(range(300), 300))
    write_tables(tmp_path / "documents.parquet", first=table[:100], second=table[100:])
    normalized = [re.sub(r"[ \t\n]+", " ", text or "").encode() for text in texts]
    assert sorted_tuples(queries.exact_copies(spark, str(tmp_path))) == [
        (
            i,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == i,
            hashlib.sha256(text).hexdigest(),
        )
        for i, text in enumerate(normalized)
    ]


def test_checkpointed_state_survives_restarts_and_failed_batch(
    spark, tmp_path, stopped_at_commit
):
    write_tables(tmp_path / "in box", first=document_table(["a", "b", "a"], [5, 6, 7]))
    _make_deduplicator(spark, tmp_path).catch_up()
    assert list((tmp_path / "store").rglob("*.changelog"))
    write_tables(tmp_path / "in box", second=document_table(["b", "a", "c"], [8, 2, 9]))
    with stopped_at_commit():
        _make_deduplicator(spark, tmp_path).catch_up()
    _make_deduplicator(spark, tmp_path).catch_up()
    assert _collect_dedup_results(_make_deduplicator(spark, tmp_path)) == [
        (2, 2, 3, True),
        (5, 2, 3, False),
        (6, 6, 2, True),
        (7, 2, 3, False),
        (8, 6, 2, False),
        (9, 9, 1, True),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    deduplicator = _make_deduplicator(spark, tmp_path, digest=F.length)
    early = document_table(["aa", "bb", "c"], [4, 5, 6])
    late = document_table(["bb", "aa", "dd", "c"], [1, 7, 8, 9])
    write_tables(tmp_path / "in box", early=early, late=late)
    deduplicator.catch_up(batch_bytes=1)
    assert [row[:3] for row in _collect_dedup_results(deduplicator)] == [
        (1, 1, 2),
        (4, 4, 2),
        (5, 1, 2),
        (6, 6, 2),
        (7, 4, 2),
        (8, 8, 1),
        (9, 6, 2),
    ]


def test_keeps_one_row_per_text_when_skewed_groups_are_split(spark, as_if_huge):
    docs = with_conflicting_columns(
        documents(
            spark,
            ["hot"] * 41 + ["b", "b", None, "c"],
            [None, *range(40), 50, 50, 60, None],
        )
    )
    deduplicated = records(drop_exact_duplicates(docs), "doc_id")
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        (0, "hot"),
        (50, "b"),
        (60, None),
        (None, "c"),
    ]
    assert (
        list(deduplicated[0]) == docs.columns and deduplicated[0]["_metadata"] == "mine"
    )


def test_empty_directory_and_empty_input_return_no_rows(spark, tmp_path):
    deduplicator = _make_deduplicator(spark, tmp_path)
    deduplicator.catch_up()
    assert _collect_dedup_results(deduplicator) == []
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
