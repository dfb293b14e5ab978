"""Tests for the manual entry, patch, user change and month-end close jobs against a table store."""

import hashlib

import pytest

from tests.support import table, sorted_tuples
from yenbook.jobs import closing
from yenbook.jobs.entries import apply_patches, backfill_category, load_requests
from yenbook.jobs.users import apply_user_changes
from yenbook.sources.books import Books

VALUATION_FIELDS = {"amount": 2, "rate": 100, "jpy_amount": 200}


def test_manual_entries_are_loaded_exactly_once(spark, make_books, stopped_at_commit):
    store = make_books(
        ledger=[{"id": 10}], fx_monthly=[{"currency": "USD", "rate_month_avg": 150}]
    )
    requests = [
        {"currency": "usdt", "received_at": "2025-08-03"},
        {"currency": "USDT", "amount": " 2.0", "received_at": "2025-08-02"},
        {"rate": "3"},
        {"currency": "TWD"},
        {"amount": "1,000"},
    ]
    with stopped_at_commit():
        load_requests(store, table(spark, "entry_requests", requests))
    result_df = load_requests(store, table(spark, "entry_requests", requests))
    assert sorted_tuples(
        result_df, "request_id", "status", "entry_id", "jpy_amount"
    ) == [
        (1, "existing", 12, 300),
        (2, "created", 12, 300),
        (3, "created", 11, 6),
        (4, "rejected", None, None),
        (5, "rejected", None, None),
    ]
    rerun_df = load_requests(store, table(spark, "entry_requests", requests))
    assert (
        rerun_df.filter("status = 'created'").isEmpty()
        and store.read("ledger").count() == 3
    )
    expected_hash = hashlib.md5(b"manual:2025-07-01:A:IN:::2:USDT:150:::").hexdigest()
    assert sorted_tuples(store.read("ledger"), "id", "source", "memo", "source_hash")[
        -1
    ] == (12, "manual", None, expected_hash)
    assert sorted_tuples(
        store.read("rejected_requests"), "amount", "reject_reason"
    ) == [("1,000", "amount"), ("2", "rate")]


def test_patch_moves_entry_across_partitions_idempotently(spark, make_books):
    store = make_books(ledger=[VALUATION_FIELDS, {"trade_date": "2025-03-01"}])
    move_patch = {"trade_date": "2025-03-09", "amount": "3"}
    patches = [
        move_patch,
        {"flow_type": "CF_IN"},
        {"rate": "x"},
        {"entry_id": 7, "memo": ""},
    ]
    for _ in range(2):
        apply_patches(store, table(spark, "entry_patches", patches))
        entries = store.read("ledger").selectExpr(
            "id", "string(trade_date)", "jpy_amount"
        )
        assert sorted_tuples(entries) == [
            (1, "2025-03-09", 300),
            (2, "2025-03-01", None),
        ]
        rejected = sorted_tuples(store.read("rejected_patches"), "patch_id", "status")
        assert rejected == [(2, "empty"), (3, "invalid"), (4, "not_found")]


@pytest.mark.parametrize("clearing", [False, True])
def test_rejected_patch_is_not_applied_to_later_entry_with_same_id(
    spark, make_books, clearing
):
    store = make_books(ledger=[VALUATION_FIELDS])
    patch = table(spark, "entry_patches", [{"entry_id": 2, "amount": "999"}])
    apply_patches(store, patch, clearing)
    load_requests(store, table(spark, "entry_requests", [{}]))
    apply_patches(store, patch, clearing)
    assert (
        sorted_tuples(store.read("ledger"), "id", "amount") == [(1, 2), (2, 2)]
        and store.read("applied_patches").isEmpty()
    )


def test_clearing_amount_revalues_with_previous_amount_then_stops_revaluing(
    spark, make_books
):
    store = make_books(ledger=[VALUATION_FIELDS])
    patches = table(
        spark, "entry_patches", [{"amount": "", "rate": "50"}, {"rate": "70"}]
    )
    for _ in range(2):
        apply_patches(store, patches, clearing=True)
        assert sorted_tuples(store.read("ledger"), "amount", "rate", "jpy_amount") == [
            (None, 70, 100)
        ]


def test_backfill_only_updates_null_categories_of_matching_entries(make_books):
    store = make_books(
        ledger=[
            {},
            {"category_id": 5},
            {"flow_type": "OUT"},
            {"trade_date": "2025-08-01"},
        ]
    )
    original_df = store.read("ledger")
    assert sorted_tuples(backfill_category(store, "2025-07", "IN", 2)) == [(1,)]
    assert backfill_category(store, "2025-07", "IN", 3).isEmpty()
    assert sorted_tuples(store.read("ledger"), "id", "category_id") == [
        (1, 2),
        (2, 5),
        (3, None),
        (4, None),
    ]
    assert sorted_tuples(store.read("ledger").drop("category_id")) == sorted_tuples(
        original_df.drop("category_id")
    )


def test_recreated_user_does_not_inherit_previous_fields(spark, make_books):
    # The users and their email addresses are synthetic.
    existing_user = {
        "name": "old",
        "email": "o@example.test",
        "role": "admin",
        "last_login": "2025-01-01",
    }
    create = {"op": "create", "name": "new", "email": "n@example.test"}
    update = {"op": "update"}
    changes_while_deleted = [{**update, "role": "x"}, {**create, "email": ""}]
    changes = [
        create,
        {"op": "delete"},
        *changes_while_deleted,
        create,
        {**update, "name": ""},
    ]
    store = make_books(app_users=[existing_user])
    for _ in range(2):
        users = apply_user_changes(store, table(spark, "user_changes", changes))
        assert sorted_tuples(users) == [
            (1, "", "n@example.test", "viewer", False, True, None)
        ]
        rejected = sorted_tuples(
            store.read("rejected_user_changes"), "change_id", "reject_reason"
        )
        assert rejected == [
            (1, "id_taken"),
            (3, "not_found"),
            (4, "name_or_email_missing"),
        ]


def test_interrupted_close_resumes_after_last_completed_job(
    spark, make_books, stopped_at_commit, monkeypatch
):
    store = make_books(
        ledger=[{**VALUATION_FIELDS, "currency": "USD"}],
        staged_rows=[
            {"amount": 40, "flow_type": "IN", "segment": "個人資産"},
            {"trade_date": None},
        ],
    )
    snapshot = {
        "kind": "snapshot",
        "base": "EUR",
        "body": '{"rates": {"JPY": 165, "USD": 1.1}}',
    }
    input_dfs = (
        table(spark, "entry_patches", [{"amount": "3"}, {}]),
        table(
            spark,
            "entry_requests",
            [{"segment": "personal", "memo": "typed"}, {"amount": None}],
        ),
        table(spark, "rate_payloads", [snapshot]),
    )
    with stopped_at_commit(4):
        closing.close_books(store, "july", *input_dfs)

    def fail_if_called(*_, **__):
        raise AssertionError("a finished job ran again")

    monkeypatch.setattr(closing, "apply_patches", fail_if_called)
    monkeypatch.setattr(closing, "commit_staging", fail_if_called)
    store = Books(spark, store.root)
    balance_changes = sorted_tuples(
        closing.close_books(store, "july", *input_dfs),
        "view_name",
        "before_jpy",
        "after_jpy",
    )
    assert balance_changes == [
        ("corporate", 200, 450),
        ("personal", 0, 42),
        ("total", 200, 492),
        ("unassigned", 0, 0),
    ]
    assert set(sorted_tuples(store.read("close_report"))) >= {
        ("apply_patches", "empty", 1),
        ("commit_staging", "rejected", 1),
        ("load_requests", "created", 1),
        ("sync_rates", "revalued", 3),
    }
