"""Tests for the pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXT,
    document_table,
    documents,
    low_quality_text,
    prose,
    records,
    with_conflicting_columns,
    write_tables,
)
from yenbook.llm.queries import read_corpus_table
from yenbook.sources.scratch import materialize


def _label_table(labels: dict[int, int]) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(list(labels), pa.int64()),
            "quality": pa.array(labels.values(), pa.int32()),
        }
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 100 + 10 * doc_id) for doc_id in range(1, 61)} | {
        61: LONG_TEXT
    }
    low_quality = (
        {doc_id: low_quality_text(doc_id) for doc_id in range(100, 130)}
        | dict.fromkeys(range(130, 140))
        | {140: ""}
    )
    duplicates = {200: clean[1].replace(" ", "\t"), 201: clean[2]}
    near_duplicates = {300: f"{LONG_TEXT} More."}
    rows = [
        *(clean | low_quality | duplicates | near_duplicates).items(),
        (3, clean[3]),
    ]
    ids = [doc_id for doc_id, _ in rows]
    table = document_table(
        [text for _, text in rows],
        ids,
        [("a", "b", None)[doc_id % 3] for doc_id in ids],
    )
    table = table.append_column("score", pa.array(["mine"] * len(rows))).append_column(
        "row", pa.array(ids)
    )
    input_dir = write_tables(
        tmp_path,
        documents=table,
        labels=_label_table(dict.fromkeys(clean, 1) | dict.fromkeys(low_quality, 0)),
    )

    docs, stage_counts = read_corpus_table(spark, input_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialize(stage(spark, docs, input_dir))
        stage_counts.append(
            Counter(row["doc_id"] for row in records(docs) if not row.get("start"))
        )
    filtered, exact_deduped, near_deduped, mixed, packed = stage_counts
    assert filtered == Counter([*clean, *duplicates, *near_duplicates, 3])
    assert exact_deduped == Counter(
        [*clean, *near_duplicates]
    ) and near_deduped == Counter(list(clean))
    assert mixed.keys() <= clean.keys() and 1 < max(mixed.values()) <= 3
    assert packed == mixed


def test_empty_input_returns_no_chunks(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, documents=document_table([]), labels=_label_table({})),
    )
    assert chunks_df.columns == [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.count() == 0


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_classifier", {None, *range(1, 12)}),
        ("exact_dedup", {None, 1, 3, *range(5, 12)}),
        ("simhash_near_dedup", {None, 1, 3, *range(5, 12)}),
        ("source_mixing", {None, *range(3, 12)}),
        ("packing", {None, *range(1, 12)}),
    ],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns_on_large_table_path(
    spark, tmp_path, as_if_huge, name, ids
):
    texts = [
        None,
        "",
        LONG_TEXT,
        LONG_TEXT,
        *map(prose, range(5, 12)),
        *[prose(11)] * 5,
        prose(12),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(1, 12), *[11] * 5, None], [None] * len(texts))
    )
    input_dir = write_tables(
        tmp_path, documents=document_table([]), labels=_label_table({})
    )
    output_rows = records(
        dict(corpus_pipeline.STAGES)[name](spark, materialize(docs), input_dir)
    )
    counts = Counter(
        row["doc_id"] for row in output_rows if name != "packing" or row["start"] == 0
    )
    assert counts.keys() == ids and counts[11] == (1 if "dedup" in name else 6)
    assert name == "packing" or set(map(repr, output_rows)) <= set(
        map(repr, records(docs))
    )
