"""Tests for tokenization, bin packing by the differencing method, and sequence assembly."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    prose,
    records,
    with_conflicting_columns,
    write_tables,
)
from yenbook.llm import queries, tokens
from yenbook.llm.differencing import (
    balanced_windows,
    pack_within_capacity,
    pack_with_padding_limit,
)
from yenbook.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
    pack_chunks,
)
from yenbook.llm.tokens import Encoder
from yenbook.workers import map_batches


def _edge_case_texts(count: int) -> list[str]:
    parts = [
        *"ab Z  \n\t\r.,'1é日😀\xa0\x85 　\x1c\x00",
        "'s",
        "'ll",
        " the",
        "\n\n",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def _ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 5_000)
    tokenizer_json = (
        Path(queries.tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = pa.array(EDGE_CASE_TEXTS[:-1] + _edge_case_texts(6_000))
    for batch in [
        texts[:2],
        *(texts[start : start + 500] for start in range(0, len(texts), 500)),
    ]:
        ids, offsets = encoder.encode(batch)
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [_ids(tokenizer, text) for text in batch.to_pylist()]


def test_encoder_ignores_tokenizer_truncation():
    config = json.loads(Path(queries.tokenizer_file()).read_text(encoding="utf-8"))
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    assert len(Encoder(json.dumps(config)).encode(pa.array(["😀" * 10]))[0]) >= 10


def test_differencing_on_known_examples():
    assert sorted(total for total, _ in balanced_windows([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(total for total, _ in balanced_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]
    assert [
        len(pack_within_capacity([8, 7, 6, 5, 4], capacity))
        for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    with pytest.raises(ValueError):
        pack_within_capacity([9], 8)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packing_assigns_each_item_once_within_capacity(lengths):
    windows = pack_within_capacity(lengths, 50)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )
    assert all(
        total == sum(lengths[item] for item in items) <= 50 for total, items in windows
    )


def test_keeping_full_windows_reduces_padding_with_few_short_chunks():
    rng = random.Random(0)
    lengths = [min(round(rng.lognormvariate(6.5, 0.8)), 2048) for _ in range(2_000)]
    assert sum(lengths) / len(pack_within_capacity(lengths, 2048)) > 0.98 * 2048


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=80),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_packing_assigns_each_token_once_within_padding_limit(lengths, max_padding):
    windows = pack_with_padding_limit(lengths, 50, max_padding)
    chunks = sorted(chunk for window in windows for chunk in window)
    packed_positions = [
        (item, pos)
        for item, start, length in chunks
        for pos in range(start, start + length)
    ]
    assert packed_positions == [
        (item, pos) for item, length in enumerate(lengths) for pos in range(length)
    ]
    assert {item for item, _, _ in chunks} == set(range(len(lengths))) and len(
        chunks
    ) < len(lengths) + len(windows)
    assert all(sum(length for _, _, length in window) <= 50 for window in windows)
    assert 50 * len(windows) - sum(lengths) <= max(
        50 * len(windows) * max_padding + 1e-9, 50
    )


def test_items_are_not_split_when_they_fit_exactly():
    assert sorted(map(sorted, pack_with_padding_limit([6, 4, 7, 3], 10, 0))) == [
        [(0, 0, 6), (1, 0, 4)],
        [(2, 0, 7), (3, 0, 3)],
    ]


def _texts_in_length_range(shortest: int, longest: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(
            rng.choices([" a", " the", " of"], k=rng.randint(shortest, longest) - 1)
        )
        for _ in range(400)
    ]


@pytest.mark.parametrize("span", [None, (1_100, 1_100), (1_025, 1_500), (700, 900)])
def test_chunks_cover_each_token_once_with_low_padding(spark, tmp_path, span):
    texts = (
        _texts_in_length_range(*span)
        if span
        else EDGE_CASE_TEXTS + [prose(n, 5 + n**3 // 20_000) for n in range(300)]
    )
    chunks = records(
        queries.packed_pieces(
            spark, write_tables(tmp_path, documents=document_table(texts))
        ),
        "start",
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    ids = [np.array([*_ids(tokenizer, text), 1], "<u4") for text in texts]
    next_start = [0] * len(texts)
    for doc_id, start, length, checksum, doc_tokens, *_ in (
        chunk.values() for chunk in chunks
    ):
        expected_ids = ids[doc_id]
        assert (start, checksum, doc_tokens) == (
            next_start[doc_id],
            zlib.crc32(expected_ids[start : start + length]),
            len(expected_ids),
        )
        next_start[doc_id] += length
    assert next_start == list(map(len, ids)) and all(
        chunk["length"] for chunk in chunks
    )
    lengths = _sequence_lengths(chunks)
    assert max(lengths) == 2048 and np.mean(lengths) >= 0.99 * 2048


def test_sequences_decode_to_original_documents(spark):
    texts = [prose(1, 40), "Twice.", "Twice.", None, "No id."]
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    docs = with_conflicting_columns(documents(spark, texts, [1, 2, 2, 3, None]))
    chunks = []
    for row in records(
        assemble_sequences(pack_documents(docs, queries.tokenizer_file(), 1, 16), 7, 16)
    ):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids[row["tokens"] :] == [7] * (16 - row["tokens"])
        chunks += [
            (chunk["start"], chunk["doc_id"], ids[chunk["offset"] :][: chunk["length"]])
            for chunk in row["pieces"]
        ]
    ids_by_doc = defaultdict(list)
    for _, doc_id, ids in sorted(chunks, key=lambda chunk: chunk[0]):
        ids_by_doc[doc_id] += ids
    eos = tokenizer.decode([1])
    decoded = {doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {
        1: texts[0] + eos,
        2: f"Twice.{eos}" * 2,
        3: eos,
        None: f"No id.{eos}",
    }


def test_uint16_and_uint32_token_ids_are_both_packed_as_uint32(spark):
    docs = documents(spark, ["Two words"])
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    uint16_df, uint32_df = (
        tokenize_and_chunk(docs, queries.tokenizer_file(), eos_id, narrow=True)
        for eos_id in (65_535, 65_536)
    )
    assert sorted(
        len(chunk["ids"]) / chunk["length"]
        for chunk in records(uint16_df.union(uint32_df))
    ) == [2, 4]
    packed_ids = sorted(
        np.frombuffer(chunk["ids"], "<u4").tolist()
        for chunk in records(pack_chunks(uint16_df.union(uint32_df)))
    )
    assert packed_ids == [
        [*_ids(tokenizer, "Two words"), eos_id] for eos_id in (65_535, 65_536)
    ]


def test_skewed_key_is_distributed_across_pools(spark):
    chunks_df = spark.range(2_000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "0 AS start", "id % 9 + 1 AS length"
    )
    packed = records(pack_chunks(chunks_df, capacity=20, pool_pieces=100))
    assert len(packed) == 2_000 and max(_sequence_lengths(packed)) <= 20
    assert max(Counter(chunk["sequence_id"] >> 24 for chunk in packed).values()) < 200
    repartitioned = records(
        pack_chunks(chunks_df.repartition(5), capacity=20, pool_pieces=100)
    )
    assert sorted(repartitioned, key=repr) == sorted(packed, key=repr)


def test_workers_receive_long_texts_untruncated_in_small_batches(spark):
    def report_sizes(batch):
        for row in batch.to_pylist():
            chunk = {
                "doc_id": row["id"],
                "start": 0,
                "length": 1,
                "size": len(row["text"]),
                "batch": len(batch),
            }
            yield pa.RecordBatch.from_pylist([chunk])

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(0, 6, 1, 1).selectExpr(
        "id", "repeat('a', if(id = 0, 5000000, 1000000)) AS text"
    )
    chunks_df = map_batches(
        texts_df,
        report_sizes,
        "doc_id long, start long, length long, size long, batch long",
    )
    packed = records(pack_chunks(chunks_df), "doc_id")
    assert [chunk["size"] for chunk in packed] == [5_000_000] + [1_000_000] * 5
    assert max(chunk["batch"] for chunk in packed) <= 2
    assert spark.conf.get(config_key) == original_value


def test_empty_input_returns_no_chunks(spark):
    chunks_df = pack_documents(documents(spark, []), queries.tokenizer_file(), 1)
    assert (
        chunks_df.count()
        == assemble_sequences(
            chunks_df.selectExpr("*", "1 AS parts", "1 AS tokens"), 0
        ).count()
        == 0
    )
