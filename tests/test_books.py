"""Tests for the table store: atomic commits, monthly partition overwrites and schema validation."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import table, sorted_tuples
from yenbook.jobs.entries import publish_ledger
from yenbook.session import MAX_FOLDERS
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.scratch import (
    materialize,
    materialize_all,
    get_checkpoint_folder,
    short_lived_scratch,
    run_materialized_stages,
)
from yenbook.sources.tables import SchemaMismatchError

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
ENTRIES = [
    {"trade_date": "2025-06-30", "memo": None},
    {"trade_date": "2025-07-01"},
    {"trade_date": "2025-07-31"},
]


def _update_july_memos(store: Books) -> None:
    store.commit(
        ledger=Replace(
            store.read("ledger", [JULY]).withColumn("memo", F.lit("seen")), [JULY]
        )
    )


def test_publish_ledger_is_idempotent(spark, tmp_path):
    ledger = table(spark, "ledger", ENTRIES)
    for _ in range(2):
        publish_ledger(Books(spark, tmp_path), ledger)
    assert sorted_tuples(Books(spark, tmp_path).read("ledger")) == sorted_tuples(ledger)


def test_reads_and_overwrites_single_partition(spark, tmp_path):
    store = Books(spark, tmp_path)
    publish_ledger(store, table(spark, "ledger", ENTRIES))
    june_files = store.read("ledger", [JUNE]).inputFiles()
    _update_july_memos(store)
    assert all("month_start=2025-06-01" in path for path in june_files)
    assert store.read("ledger", [JUNE]).inputFiles() == june_files
    assert sorted_tuples(store.read("ledger"), "id", "memo") == [
        (1, None),
        (2, "seen"),
        (3, "seen"),
    ]


def test_external_table_is_not_modified(make_books, tmp_path):
    store = make_books(ledger=ENTRIES)
    original_bytes = (tmp_path / "inputs" / "ledger.parquet").read_bytes()
    _update_july_memos(store)
    assert sorted_tuples(store.read("ledger"), "id", "memo") == [
        (1, None),
        (2, "seen"),
        (3, "seen"),
    ]
    assert (tmp_path / "inputs" / "ledger.parquet").read_bytes() == original_bytes


def test_external_table_is_not_scanned_for_overwritten_partitions(make_books):
    def scans_external_table(months: list[date] | None) -> bool:
        return any(
            path.endswith("/ledger.parquet")
            for path in store.read("ledger", months).inputFiles()
        )

    store = make_books(ledger=ENTRIES)
    _update_july_memos(store)
    assert (
        scans_external_table([JUNE]),
        scans_external_table([JULY]),
        scans_external_table(None),
    ) == (True, False, True)
    store.compact("ledger", [JUNE])
    assert not scans_external_table(None)
    assert sorted_tuples(store.read("ledger"), "id", "memo") == [
        (1, None),
        (2, "seen"),
        (3, "seen"),
    ]


def test_commit_is_atomic_on_write_failure(spark, make_books):
    store = make_books(ledger=ENTRIES)
    failing_df = spark.range(1).select(
        F.raise_error("no space left").cast("string").alias("text")
    )
    with pytest.raises(Exception, match="no space left"):
        store.commit(
            CommitStep("run", 0),
            ledger=Replace(store.read("ledger").limit(1)),
            notes=Replace(failing_df),
        )
    reopened_store = Books(spark, store.root)
    assert reopened_store.read("ledger").count() == 3
    assert not reopened_store.has("notes") and not reopened_store.has_taken(
        CommitStep("run", 0)
    )


def test_rejects_commit_from_stale_version(spark, make_books):
    store = make_books(ledger=ENTRIES)
    stale_store = Books(spark, store.root)
    _update_july_memos(store)
    with pytest.raises(RuntimeError, match="another job"):
        stale_store.commit(ledger=Replace(stale_store.read("ledger").limit(0)))
    assert Books(spark, store.root).read("ledger").count() == 3


def test_append_skips_existing_keys(spark, tmp_path):
    store = Books(spark, tmp_path)
    for df in (spark.range(3), spark.range(2, 4)):
        store.commit(notes=Append(df, key=["id"]))
    assert sorted_tuples(store.read("notes")) == [(0,), (1,), (2,), (3,)]


def test_partition_compaction_preserves_rows(spark, tmp_path):
    store = Books(spark, tmp_path)
    for entry_id, entry in enumerate(ENTRIES, 1):
        store.commit(ledger=Append(table(spark, "ledger", [{"id": entry_id, **entry}])))
    store.compact("ledger", [JULY])
    assert len(store.folders("ledger")) == 2
    assert sorted_tuples(store.read("ledger")) == sorted_tuples(
        table(spark, "ledger", ENTRIES)
    )


def test_compacts_only_partitions_and_tables_over_folder_limit(
    spark, tmp_path, configure
):
    configure({MAX_FOLDERS: "1"})
    store = Books(spark, tmp_path)
    for entry_id, entry in enumerate(ENTRIES, 1):
        store.commit(
            ledger=Append(table(spark, "ledger", [{"id": entry_id, **entry}])),
            notes=Append(spark.range(1)),
        )
    [june_folder] = [
        folder for folder in store.folders("ledger") if folder.endswith(str(JUNE))
    ]
    folders_to_compact = {*store.folders("ledger"), *store.folders("notes")} - {
        june_folder
    }
    assert store.retired_folders() == []
    store.compact_crowded()
    assert store.retired_folders() == sorted(folders_to_compact)
    assert june_folder in store.folders("ledger") and len(store.folders("ledger")) == 2
    assert sorted_tuples(store.read("ledger")) == sorted_tuples(
        table(spark, "ledger", ENTRIES)
    )
    assert (store.read("notes").count(), len(store.folders("notes"))) == (3, 1)


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, tmp_path, configure
):
    configure({MAX_FOLDERS: "2"})
    store = Books(spark, tmp_path)
    store.commit(notes=Append(spark.range(100_000)))
    [large_folder] = store.folders("notes")
    for _ in range(3):
        store.commit(notes=Append(spark.range(1)))
        store.compact_crowded()
    assert large_folder in store.folders("notes") and len(store.folders("notes")) == 2
    assert store.read("notes").count() == 100_003


def test_note_column_is_null_after_next_commit(spark, tmp_path):
    store = Books(spark, tmp_path)
    annotated_df = table(spark, "ledger", [{}]).selectExpr("*", "'new' AS action")
    store.commit(ledger=Replace(annotated_df, note="action"))
    assert sorted_tuples(
        store.read_with_note("ledger", "action", "string")
    ) == sorted_tuples(annotated_df)
    store.commit(notes=Append(spark.range(1)))
    assert sorted_tuples(
        store.read_with_note("ledger", "action", "string"), "id", "action"
    ) == [(1, None)]


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    ledger = (
        table(spark, "ledger", ENTRIES)
        .drop("memo")
        .withColumn("amount", F.col("amount").cast("double"))
    )
    ledger.write.parquet(str(tmp_path / "ledger.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match=r"amount is double, not decimal\(20,8\); memo is missing",
    ):
        Books(spark, tmp_path / "books").adopt(tmp_path, "ledger")


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    written_files = materialize(spark.range(1)).inputFiles()
    assert written_files and all(
        Path(path.removeprefix("file:")).is_relative_to(checkpoint_folder)
        for path in written_files
    )


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        temp_files = [
            path
            for df in materialize_all(outer_df, outer_df)
            for path in df.inputFiles()
        ]
    assert temp_files and not any(
        Path(path.removeprefix("file:")).exists() for path in temp_files
    )
    assert outer_df.count() == materialize(outer_df).count() == 1


def test_materialized_stages_delete_intermediate_results(spark):
    def double_ids(df):
        stage_inputs.append(
            [Path(path.removeprefix("file:")) for path in df.inputFiles()]
        )
        return materialize(df.selectExpr("id * 2 AS id"))

    stage_inputs = []
    assert sorted_tuples(
        run_materialized_stages(materialize(spark.range(1, 2)), [double_ids] * 3)
    ) == [(8,)]
    assert [all(path.exists() for path in paths) for paths in stage_inputs] == [
        True,
        False,
        False,
    ]


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
