"""Test that streaming results match the batch jobs, regardless of arrival order or restarts."""

import os
from datetime import date
from itertools import count

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    run_reference_sql,
    diff_results,
    table,
    sorted_tuples,
)
from yenbook.jobs.entries import load_requests
from yenbook.plans.streams import queries
from yenbook.session import MAX_FOLDERS
from yenbook.sources.books import Books
from yenbook.sources.inbox import stream_statement_folder
from yenbook.streaming import bookings, totals
from yenbook.streaming.feeds import catch_up, read_feed


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new input file, then restart the stream from its checkpoint and process all available data."""
    inbox, file_counter = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_and_process(
        books: Books, build_writer, table_name: str, rows: list[dict]
    ) -> None:
        pq.write_table(
            arrow_table(table_name, rows), inbox / f"{next(file_counter)}.parquet"
        )
        catch_up(
            build_writer(Books(spark, books.root), read_feed(spark, inbox, table_name))
        )
        books.refresh()

    return write_and_process


@pytest.fixture
def dying_after_commit(monkeypatch):
    """Fail the stream after the next commit succeeds but before Spark checkpoints the batch as complete."""

    def inject_failure() -> None:
        original_commit = Books.commit

        def commit_then_fail(*args, **kwargs):
            monkeypatch.setattr(Books, "commit", original_commit)
            original_commit(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Books, "commit", commit_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.stream_statement_commit, "uploaded_ledger"),
        (queries.stream_manual_entries, "created_entries"),
    ],
)
def test_streaming_loads_match_batch_except_for_new_ids(
    spark, folder, query, definition
):
    max_existing_id = pc.max(
        pq.read_table(f"{folder}/ledger.parquet", columns=["id"])["id"]
    ).as_py()

    def mask_new_ids(entries):
        return entries.set_column(
            0, "id", pc.min_element_wise(entries["id"], max_existing_id + 1)
        )

    actual = query(spark, folder).toArrow()
    assert len(actual["id"].unique()) == actual.num_rows
    assert (
        diff_results(
            mask_new_ids(actual), mask_new_ids(run_reference_sql(folder, definition))
        )
        == ""
    )


def test_out_of_order_upload_does_not_overwrite_correction(
    make_books, deliver, stopped_at_commit
):
    def make_upload(upload_id: int, category: str) -> dict:
        return {
            "upload_id": upload_id,
            "body": f"date,category2\n2025-07-01,{category}\nnever,",
        }

    books = make_books()
    with stopped_at_commit():
        deliver(
            books,
            bookings.book_uploads,
            "statement_files",
            [make_upload(2, "corrected")],
        )
    deliver(
        books, bookings.book_uploads, "statement_files", [make_upload(1, "mistaken")]
    )
    assert sorted_tuples(books.read("ledger"), "id", "category2_name") == [
        (1, "corrected")
    ]
    assert sorted_tuples(books.read("rejected_records"), "upload_id", "row_num") == [
        (1, 2),
        (2, 2),
    ]


def test_new_csv_files_are_loaded_regardless_of_modification_time(spark, tmp_path):
    inbox = tmp_path / "statements"
    books = Books(spark, tmp_path / "books")

    def write_and_process(**files: tuple[str, int, str]) -> None:
        for subfolder, (filename, epoch_day, category) in files.items():
            (inbox / subfolder).mkdir(parents=True)
            (inbox / subfolder / filename).write_text(
                f"日付,カテゴリ2\n2025/7/1,{category}\n", encoding="utf-8"
            )
            os.utime(
                inbox / subfolder / filename, (epoch_day * 86400, epoch_day * 86400)
            )
        catch_up(
            bookings.book_uploads(
                books, stream_statement_folder(spark, inbox, tmp_path / "spool")
            )
        )

    write_and_process(
        first=("明細.csv", 20_000, "mistaken"),
        other=("notes.txt", 20_000, "not a statement"),
    )
    write_and_process(
        second=("明細.csv", 20_001, "corrected"),
        archive=("old.CSV", 19_000, "found late"),
    )
    assert sorted_tuples(books.read("ledger"), "id", "category2_name") == [
        (1, "corrected"),
        (2, "found late"),
    ]


def test_long_running_stream_respects_max_folders(make_books, deliver, configure):
    configure({MAX_FOLDERS: "2"})
    books = make_books()
    for last_id in range(1, 5):
        deliver(books, totals.watch_late_entries, "entry_requests", [{}] * last_id)
        assert len(books.folders("counted_requests")) <= 2
    assert sorted_tuples(books.read("late_entries"), "requests") == [(4,)]


def test_late_request_retry_is_deduplicated(make_books, deliver, dying_after_commit):
    books = make_books()
    dying_after_commit()
    with pytest.raises(Exception, match="stopped by the test"):
        deliver(books, bookings.book_requests, "entry_requests", [{"amount": "x"}, {}])
    retry = {"request_id": 9, "amount": "2.00", "received_at": "2027-01-01"}
    deliver(books, bookings.book_requests, "entry_requests", [{"amount": "x"}, retry])
    assert sorted_tuples(books.read("ledger"), "id", "amount") == [(1, 2)]
    assert sorted_tuples(books.read("rejected_requests"), "request_id") == [(1,)]


def test_checkpoint_reset_does_not_drop_or_duplicate_entries(
    make_books, deliver, tmp_path
):
    def build_writer_with_new_checkpoint(*args):
        return bookings.book_requests(*args).option(
            "checkpointLocation", str(tmp_path / "new checkpoint")
        )

    books = make_books()
    deliver(books, bookings.book_requests, "entry_requests", [{}])
    deliver(
        books,
        build_writer_with_new_checkpoint,
        "entry_requests",
        [{"request_id": 2, "amount": "3"}],
    )
    assert sorted_tuples(books.read("ledger"), "id", "amount") == [(1, 2), (2, 3)]


def test_late_patch_updates_only_fields_not_set_by_newer_patches(make_books, deliver):
    books = make_books(ledger=[{"amount": 1, "rate": 1}])
    newer = {"patch_id": 5, "amount": "3", "memo": "newer", "trade_date": "2025-01-05"}
    older = {"patch_id": 4, "amount": "9", "memo": "older", "rate": "10"}
    deliver(books, bookings.book_patches, "entry_patches", [{}, newer])
    deliver(books, bookings.book_patches, "entry_patches", [{}, older, newer])
    assert sorted_tuples(books.read("ledger"), "trade_date", "memo", "jpy_amount") == [
        (date(2025, 1, 5), "newer", 30)
    ]
    assert sorted_tuples(books.read("applied_patches"), "patch_id") == [(4,), (5,)]
    assert sorted_tuples(books.read("rejected_patches"), "patch_id") == [(1,)]


def test_totals_count_replayed_batch_once_and_include_backdated_entries(
    make_books, deliver, dying_after_commit
):
    books = make_books()
    dying_after_commit()
    with pytest.raises(Exception, match="stopped by the test"):
        deliver(books, totals.keep_dashboard_totals, "ledger", [{"jpy_amount": 10}])
    next_batch = [
        {"jpy_amount": 3, "flow_type": "OUT"},
        {"jpy_amount": 1, "trade_date": "2019-01-09"},
    ]
    deliver(books, totals.keep_dashboard_totals, "ledger", next_batch)
    actual = sorted_tuples(
        books.read("dashboard_totals"), "month_start", "entries", "net_jpy"
    )
    assert actual == [(date(2019, 1, 1), 1, 1), (date(2025, 7, 1), 2, 7)]


def test_late_entry_counts_deduplicate_requests_across_restarts(
    make_books, deliver, stopped_at_commit
):
    books = make_books()
    with stopped_at_commit():
        deliver(books, totals.watch_late_entries, "entry_requests", [{}])
    next_batch = [
        {},
        {"trade_date": "2025-06-30"},
        {"trade_date": "2025-09-01"},
        {"trade_date": "today"},
    ]
    deliver(books, totals.watch_late_entries, "entry_requests", next_batch)
    assert sorted_tuples(books.read("late_entries")) == [
        (date(2025, 8, 1), 4, 1, 1, 1, 1)
    ]


def test_replaying_rejected_patch_is_noop(spark, make_books, deliver):
    books = make_books()
    deliver(books, bookings.book_patches, "entry_patches", [{"amount": "999"}])
    load_requests(books, table(spark, "entry_requests", [{}]))
    deliver(books, bookings.book_patches, "entry_patches", [{"amount": "999"}])
    assert sorted_tuples(books.read("ledger"), "id", "amount") == [(1, 2)]


def test_entry_uses_text_of_earliest_request_regardless_of_arrival_order(
    make_books, deliver
):
    books = make_books()
    text_variants = [
        (3, "at 12:30:00", "x"),
        (1, "at 12", "30:00:x"),
        (2, "at 12:30", "00:x"),
    ]
    for request_id, content, memo in text_variants:
        deliver(
            books,
            bookings.book_requests,
            "entry_requests",
            [dict(request_id=request_id, content=content, memo=memo)],
        )
    assert sorted_tuples(books.read("ledger"), "id", "content", "memo") == [
        (1, "at 12", "30:00:x")
    ]
