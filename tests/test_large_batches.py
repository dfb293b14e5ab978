"""Tests that a batch too large to broadcast shuffles the affected entries rather than the whole ledger."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.stages import recorded_stages
from tests.support import table, sorted_tuples
from yenbook.functions.fingerprints import pack_hash, unpack_hash
from yenbook.jobs.entries import apply_patches, load_requests
from yenbook.jobs.ledger_keys import (
    KEY_COLUMNS,
    LedgerKeys,
    LedgerKeyScanner,
    audit_keys,
)
from yenbook.jobs.statements import commit_staging
from yenbook.operators.months import is_clustered_by_month
from yenbook.operators.sieves import split_by_bloom_filter
from yenbook.operators.statements import with_source_hash
from yenbook.session import BROADCAST_BYTES, SLICE_ROWS
from yenbook.sources.books import Books, Replace

ENTRIES, BATCH = 20_000, 200
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
EDITS = [{"entry_id": 100 * i, "trade_date": "2025-06-09"} for i in range(1, BATCH + 1)]


@pytest.fixture
def books(spark, make_books, configure) -> Books:
    """Return a store with one month of entries, the first BATCH of which are restaged with a different category."""
    configure(
        {
            BROADCAST_BYTES: "10000",
            SLICE_ROWS: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    staged_df = table(spark, "staged_rows", [{"category2": "new"}] * ENTRIES)
    hashes = sorted_tuples(with_source_hash(staged_df), "id", "source_hash")
    store = make_books(
        ledger=[{"id": entry_id, "source_hash": digest} for entry_id, digest in hashes]
    )
    store.commit(staged_rows=Replace(staged_df.filter(F.col("id") <= BATCH)))
    return store


def test_patches_upserts_and_audit_have_bounded_shuffle(spark, books):
    key_index = LedgerKeys(books)
    with recorded_stages(spark) as index_stages:
        for key in KEY_COLUMNS:
            key_index.everything(key)
    assert sum(stage.bytes_sent for stage in index_stages) < 2 * 32 * ENTRIES

    with recorded_stages(spark) as update_stages:
        apply_patches(books, table(spark, "entry_patches", EDITS), keys=key_index)
        commit_staging(books, keys=key_index)
    assert sum(stage.rows_sent for stage in update_stages) < ENTRIES / 2
    assert sorted_tuples(
        books.read("ledger").filter("category2_name = 'new'"), "id"
    ) == [(n,) for n in range(1, BATCH + 1)]
    assert sorted_tuples(books.read("ledger", [JUNE]), "id") == [
        (n,) for n in range(300, ENTRIES + 1, 100)
    ]

    with recorded_stages(spark) as audit_stages:
        assert sorted_tuples(audit_keys(books)) == [
            (JUNE, 198, 198, 198, 0),
            (JULY, *[ENTRIES - 198] * 3, 0),
        ]
    assert sum(stage.rows_sent for stage in audit_stages) < 3.1 * ENTRIES


def test_close_jobs_do_not_shuffle_scanned_keys(spark, books):
    scanner = LedgerKeyScanner(books)
    requests_df = table(
        spark, "entry_requests", [{"amount": str(n + 1)} for n in range(BATCH)]
    )
    with recorded_stages(spark) as stages:
        report_df = apply_patches(
            books, table(spark, "entry_patches", EDITS), keys=scanner
        )
        actions = sorted_tuples(
            commit_staging(books, keys=scanner).groupBy("action").count()
        )
        receipts_df = load_requests(books, requests_df, keys=scanner)
    assert sum(stage.rows_sent for stage in stages) < ENTRIES / 2
    assert sorted_tuples(report_df) == [("applied", BATCH)] and actions == [
        ("kept", ENTRIES - BATCH),
        ("updated", BATCH),
    ]
    assert sorted_tuples(receipts_df, "entry_id", "status") == [
        (ENTRIES + 1 + n, "created") for n in range(BATCH)
    ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_passing"), [(10_000, 1_500), (1_000, 5_000), (0, 20_000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, configure, broadcast_bytes, most_passing
):
    configure({BROADCAST_BYTES: str(broadcast_bytes)})
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 7) AS id")
    batch_df = spark.range(-10_000, 10_000, 20).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(df, batch_df, "id", 1_000)
    candidates = sorted_tuples(candidates_df)
    assert (
        set(sorted_tuples(batch_df)) <= set(candidates)
        and len(candidates) <= most_passing
    )
    assert sorted_tuples(candidates_df.union(unmatched_df)) == sorted_tuples(df)


def test_interleaved_months_are_not_considered_clustered(spark, configure):
    configure({SLICE_ROWS: "500"})
    date_template = "add_months(DATE '2025-01-15', int({})) AS trade_date"
    entries_df = spark.range(8_000, numPartitions=4)
    assert is_clustered_by_month(
        entries_df.selectExpr(date_template.format("id div 1000"))
    )
    assert not is_clustered_by_month(
        entries_df.selectExpr(date_template.format("id % 8"))
    )


def test_pack_hash_round_trips_without_collisions(spark):
    texts = [
        None,
        "",
        "0" * 32,
        "ab" * 16,
        "AB" * 16,
        "zz" * 16,
        "a" * 31,
        "a" * 16,
        "\0" * 16,
        "円",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    packed_df = df.select(pack_hash("text").alias("text"))
    assert len(set(sorted_tuples(packed_df))) == len(texts) and (
        b"\xab" * 16,
    ) in sorted_tuples(packed_df)
    assert sorted_tuples(packed_df.select(unpack_hash("text"))) == sorted_tuples(df)
