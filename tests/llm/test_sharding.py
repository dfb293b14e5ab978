"""Tests for weighted rendezvous hashing."""

import math
import zlib
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    records,
    uses_python_udf,
    with_conflicting_columns,
    write_tables,
)
from yenbook.llm import queries
from yenbook.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_rows,
    shard_for_key,
    write_shards,
)


def _has_contiguous_slots(rows: list[dict]) -> bool:
    shard_sizes = Counter(row["shard"] for row in rows)
    return sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_assigns_shard_with_highest_rendezvous_score(spark):
    def rendezvous_score(key: int | None, shard: int) -> float:
        key_hash = xxhash.xxh64_intdigest(bytes(4), 42)
        key_hash = (
            key_hash if key is None else xxhash.xxh64_intdigest(b"%d" % key, key_hash)
        )
        seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
        uniform_hash = (
            (xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5
        ) / 2**52
        return weights[shard] / -math.log(uniform_hash)

    weights = {0: 1, 1: 2.5, 7: 0.5, 8: 1}
    keys = [*range(-500, 500), None]
    rows = records(
        assign_shards(documents(spark, [""] * len(keys), keys), weights), "doc_id"
    )
    assert [row["shard"] for row in rows] == [
        max(weights, key=lambda shard: rendezvous_score(key, shard)) for key in keys
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(shard_for_key("id", {0: 1, 1: 2, 5: 5, 9: 0}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 5_000, 1: 10_000, 5: 25_000}, rel=0.05)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (uniform_shard_weights(9), "new_shard", 8, 1 / 9),
        (uniform_shard_weights(8) | {3: 0}, "old_shard", 3, 1 / 8),
        (uniform_shard_weights(8) | {2: 3}, "new_shard", 2, 3 / 10 - 1 / 8),
    ],
)
def test_resharding_only_moves_rows_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moved_counts = dict(
        find_moved_rows(spark.range(40_000), uniform_shard_weights(8), after, "id")
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == pytest.approx({shard: 40_000 * share}, rel=0.05)


def test_manifest_size_and_checksum_cover_full_text(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + ["same"] * 60
    manifest = queries.document_shards(
        spark, write_tables(tmp_path, documents=document_table(texts))
    )
    rows = records(manifest, "doc_id")
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert _has_contiguous_slots(rows) and not uses_python_udf(manifest)


def test_slots_are_independent_of_partitioning(spark, request):
    keys_df = spark.range(300)
    expected = records(assign_shards(keys_df, uniform_shard_weights(2), "id"), "id")
    request.getfixturevalue("as_if_huge")
    assert (
        records(
            assign_shards(keys_df.repartition(5), uniform_shard_weights(2), "id"), "id"
        )
        == expected
    )


def test_slot_assignment_spreads_skewed_key_across_tasks(spark, as_if_huge, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(
        spark.range(2_000).selectExpr("7 AS doc_id"), uniform_shard_weights(8)
    )
    rows = records(sharded_df.selectExpr("*", "spark_partition_id() AS task"))
    assert (
        _has_contiguous_slots(rows)
        and max(Counter(row["task"] for row in rows).values()) < 800
    )


def test_handles_null_keys_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", None, "b"], [1, 1, None, None])
    )
    rows = records(assign_shards(docs, uniform_shard_weights(8)), "doc_id")
    assert (
        rows[0]["shard"] == rows[1]["shard"]
        and rows[2]["shard"] == rows[3]["shard"]
        and _has_contiguous_slots(rows)
    )
    assert "Shard" not in rows[0] and rows[0]["row"] == rows[0]["odd.name"] == "mine"
    assert assign_shards(documents(spark, []), uniform_shard_weights(8)).count() == 0


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        spark.range(100), str(tmp_path / "shards"), uniform_shard_weights(3), "id"
    )
    expected_df = spark.range(100).withColumn(
        "shard", shard_for_key("id", uniform_shard_weights(3))
    )
    assert records(spark.read.parquet(str(tmp_path / "shards")), "id") == records(
        expected_df, "id"
    )


def test_resharding_and_writing_handle_empty_input_and_conflicting_columns(
    spark, tmp_path
):
    docs = with_conflicting_columns(documents(spark, ["a"])).selectExpr(
        "*", "'mine' AS new_shard"
    )
    [moved_row] = records(find_moved_rows(docs, {0: 1}, {1: 1}))
    assert (moved_row["old_shard"], moved_row["new_shard"], moved_row["Shard"]) == (
        0,
        1,
        "mine",
    )
    assert find_moved_rows(docs.limit(0), {0: 1}, {1: 1}).isEmpty()
    with pytest.raises(ValueError, match="named shard"):
        write_shards(docs, str(tmp_path / "shards"), uniform_shard_weights(3))
    write_shards(
        documents(spark, []), str(tmp_path / "shards"), uniform_shard_weights(3)
    )
    assert not list((tmp_path / "shards").glob("shard=*"))


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1, 1: 2}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)
