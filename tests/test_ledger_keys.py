"""Tests that loads look up entries through the key index, so their cost scales with batch size."""

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import table, sorted_tuples
from yenbook.jobs.entries import (
    apply_patches,
    backfill_category,
    load_requests,
    publish_ledger,
)
from yenbook.jobs.ledger_keys import LedgerKeys, audit_keys
from yenbook.jobs.rates import revalue_ledger
from yenbook.jobs.statements import (
    audit_staging,
    commit_staging,
    preview_overwrites,
    load_uploads,
)
from yenbook.session import KEYS_PER_BUCKET
from yenbook.sources.books import Append, Books, Replace
from yenbook.sources.key_tables import KeyBatch, KeyTable

ENTRY_COUNT = 200_000
JULY, MARCH = date(2025, 7, 1), date(2020, 3, 1)


@contextmanager
def counting_rows_read(spark):
    """Yield a list that, on exit, holds the total rows read from files by tasks started in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().nextJobId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    # Long-running sessions evict skipped stages from the status store. They read no rows, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    counts.append(
        sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )
    )


@pytest.fixture(scope="module")
def large_books(spark, tmp_path_factory) -> Books:
    """Return a store with a 100-month ledger, after one initial load and one patch."""
    store = Books(spark, tmp_path_factory.mktemp("large") / "the books")
    [entry_json] = (
        table(spark, "ledger", [{"amount": 1, "rate": 1}])
        .select(F.to_json(F.struct("*")))
        .first()
    )
    ledger_df = spark.range(1, ENTRY_COUNT + 1).toDF("number")
    ledger_df = ledger_df.select(
        "number",
        F.inline(F.array(F.from_json(F.lit(entry_json), store.read("ledger").schema))),
    )
    trade_date = F.expr("add_months(DATE '2010-01-05', int(number % 100))")
    key_columns = {"id": F.col("number"), "source_hash": F.hex("number")}
    publish_ledger(
        store, ledger_df.withColumns(key_columns).withColumn("trade_date", trade_date)
    )
    load_requests(store, table(spark, "entry_requests", [{}]))
    apply_patches(store, table(spark, "entry_patches", [{"memo": "first"}]))
    return store


def _add_entries(books: Books) -> None:
    receipts_df = load_requests(
        books,
        table(
            books.spark, "entry_requests", [{"amount": str(n)} for n in range(1, 21)]
        ),
    )
    assert sorted_tuples(receipts_df.groupBy("status").count()) == [
        ("created", 19),
        ("existing", 1),
    ]


def _commit(books: Books) -> None:
    books.commit(staged_rows=Replace(table(books.spark, "staged_rows", [{}] * 20)))
    assert sorted_tuples(audit_staging(books), "to_insert") == [(20,)]
    commit_staging(books)


def _load_twice(books: Books) -> None:
    uploads_df = table(
        books.spark, "statement_files", [{"body": "date\n2010-01-09\n2025-07-09"}]
    )
    assert [
        sorted_tuples(load_uploads(books, uploads_df), "updated", "inserted")
        for _ in range(2)
    ] == [[(0, 2)], [(2, 0)]]


def _apply_edits(books: Books, clearing: bool = False) -> None:
    patches = [
        {"patch_id": 100 * clearing + n, "entry_id": 9_900 * n, "amount": "7"}
        for n in range(2, 23)
    ]
    report_df = apply_patches(
        books, table(books.spark, "entry_patches", patches), clearing
    )
    assert sorted_tuples(report_df) == [("applied", 19), ("not_found", 2)]


def _apply_clearing_edits(books: Books) -> None:
    _apply_edits(books, clearing=True)


@pytest.mark.parametrize(
    "small_job",
    [_add_entries, _commit, _load_twice, _apply_edits, _apply_clearing_edits],
)
def test_small_batch_avoids_full_ledger_scan(spark, large_books, small_job):
    with counting_rows_read(spark) as rows_read:
        small_job(Books(spark, large_books.root))
    assert 0 < rows_read[0] < ENTRY_COUNT / 10


@pytest.mark.parametrize("key", ["source_hash", "id"])
def test_lookup_of_missing_keys_reads_no_rows(spark, tmp_path, configure, key):
    def make_keys(start: int, end: int, step: int = 1):
        return spark.range(start, end, step).selectExpr(
            "id * 2 AS id", "md5(string(id)) AS source_hash"
        )

    configure({KEYS_PER_BUCKET: "10000"})
    key_table = KeyTable.write(make_keys(0, 70_000), key, 70_000, str(tmp_path))
    missing_keys = KeyBatch(make_keys(-3_000, 0), key)
    existing_keys = KeyBatch(make_keys(0, 70_000, 3_500), key)
    with counting_rows_read(spark) as rows_read:
        assert missing_keys.rows_of(key_table, str(tmp_path)).collect() == []
    assert rows_read == [0] and key_table.buckets == 8
    with counting_rows_read(spark) as rows_read:
        matched_rows = sorted_tuples(existing_keys.rows_of(key_table, str(tmp_path)))
    assert (
        matched_rows == sorted_tuples(make_keys(0, 70_000, 3_500))
        and rows_read[0] <= 20 * 200
    )
    assert not spark.catalog.listTables(pattern="yenbook*")


@pytest.mark.parametrize(("batch_rows", "shuffles"), [(3_000, 1), (30_000, 2)])
def test_key_table_is_shuffled_only_when_batch_is_much_larger(
    spark, tmp_path, as_if_huge, configure, batch_rows, shuffles
):
    configure({KEYS_PER_BUCKET: "3000"})
    key_table = KeyTable.write(spark.range(10_000), "id", 10_000, str(tmp_path))
    matched_df = KeyBatch(spark.range(0, 5 * batch_rows, 5), "id").rows_of(
        key_table, str(tmp_path)
    )
    assert (
        len(
            re.findall(
                "Exchange", matched_df._jdf.queryExecution().executedPlan().toString()
            )
        )
        == shuffles
    )
    assert sorted_tuples(matched_df) == [
        (entry_id,) for entry_id in range(0, 10_000, 5)
    ]


def test_large_batch_is_not_shuffled_for_small_key_table(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_table = KeyTable.write(spark.range(-5, 5), "id", 10, str(tmp_path))
    matched_df = KeyBatch(spark.range(10_000), "id").rows_of(key_table, str(tmp_path))
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_tuples(matched_df) == sorted_tuples(spark.range(5))


def _is_shuffled_before_join(node, is_moving: bool = False) -> bool:
    """Return whether a ledger key scan feeds a shuffle before a join has filtered it to the batch's entries."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if not children:
        is_file_scan = "FileSource" in node.getClass().getName()
        scan_path = (
            node.relation().location().rootPaths().mkString() if is_file_scan else ""
        )
        return (
            is_moving
            and bool(re.search("/(keys|ledger)/", scan_path))
            and "memo" not in node.schema().fieldNames()
        )
    is_moving = node.nodeName() == "Exchange" or (
        is_moving and "Join" not in node.nodeName()
    )
    return any(_is_shuffled_before_join(child, is_moving) for child in children)


def test_large_batches_do_not_shuffle_ledger_keys(
    spark, large_books, as_if_huge, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_write(self, path),
    )
    large_books.refresh()
    load_requests(large_books, table(spark, "entry_requests", [{"amount": "77"}]))
    load_uploads(
        large_books,
        table(spark, "statement_files", [{"upload_id": 7, "body": "date\n2011-01-09"}]),
    )
    apply_patches(
        large_books, table(spark, "entry_patches", [{"patch_id": 777, "memo": "late"}])
    )
    plans = [df._jdf.queryExecution().executedPlan() for df in written_dfs]
    plans = [
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        for plan in plans
    ]
    assert sum("Bucketed: true" in plan.toString() for plan in plans) == 3
    assert not any(map(_is_shuffled_before_join, plans))


def _key_index_dirs(books: Books) -> set[str]:
    return {
        path.rpartition("/")[0]
        for path in LedgerKeys(books).everything("source_hash").inputFiles()
    }


def test_index_tracks_entry_moved_across_partitions_by_patches_and_statements(
    spark, make_books
):
    def stage_and_commit() -> list[tuple]:
        store.commit(staged_rows=Replace(table(spark, "staged_rows", [{}])))
        overwrites = sorted_tuples(
            preview_overwrites(store),
            "column_name",
            "old_value",
            "new_value",
            "lost_patch_id",
            "revives",
        )
        commit_staging(store)
        return overwrites

    store = make_books(
        ledger=[
            {"id": entry_id, "trade_date": "2025-01-01"} for entry_id in range(31, 41)
        ]
    )
    assert stage_and_commit() == []
    patches = [
        {"entry_id": 41, "trade_date": "2020-03-03"},
        {"patch_id": 2, "entry_id": 41, "memo": "削除済み"},
    ]
    for patch in patches:
        apply_patches(store, table(spark, "entry_patches", [patch]))
    assert sorted_tuples(store.read("ledger", [MARCH]), "id", "memo") == [
        (41, "削除済み")
    ]
    assert stage_and_commit() == [
        ("memo", "削除済み", "", 2, True),
        ("trade_date", "2020-03-03", "2025-07-01", 1, False),
    ]
    apply_patches(
        store,
        table(
            spark, "entry_patches", [{"patch_id": 3, "entry_id": 41, "memo": "back"}]
        ),
    )
    assert sorted_tuples(
        store.read("ledger").filter("id > 40"), "trade_date", "memo"
    ) == [(JULY, "back")]
    assert sorted_tuples(audit_keys(store)) == [
        (date(2025, 1, 1), 10, 10, 10, 0),
        (JULY, 1, 1, 1, 0),
    ]


def test_key_tables_are_compacted_and_reused_after_revaluation(spark, make_books):
    store = make_books(ledger=[{}] * 50)
    for request_id in range(1, 6):
        load_requests(
            store,
            table(
                spark,
                "entry_requests",
                [{"request_id": request_id, "amount": str(request_id)}],
            ),
        )
    index_dirs = _key_index_dirs(store)
    assert (
        len(index_dirs) <= 3
        and len(index_dirs) + len(LedgerKeys(store).retired_folders()) == 6
    )
    revalue_ledger(store)
    backfill_category(store, "2025-07", "IN", 2)
    assert _key_index_dirs(store) == index_dirs and LedgerKeys(store).last_id == 55


def test_ids_and_hashes_stay_unique_after_interruptions_and_external_writes(
    spark, make_books, stopped_at_commit, monkeypatch
):
    def load_amounts(*amounts: str) -> None:
        store.refresh()
        load_requests(
            store,
            table(spark, "entry_requests", [{"amount": amount} for amount in amounts]),
        )

    def raise_interrupted(_) -> None:
        raise InterruptedError

    store = make_books(ledger=[{"id": 10}])
    load_amounts("1")
    with stopped_at_commit():
        load_amounts("2")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(LedgerKeys, "record", raise_interrupted)
        load_amounts("3")
    load_amounts("2", "3")
    key_index = LedgerKeys(store)
    store.commit(ledger=Append(table(spark, "ledger", [{"id": 70}])))
    assert key_index.last_id == 70
    load_amounts("1", "4")
    assert sorted_tuples(store.read("ledger"), "id", "amount") == [
        (10, None),
        (11, 1),
        (12, 3),
        (13, 2),
        (70, None),
        (71, 4),
    ]
