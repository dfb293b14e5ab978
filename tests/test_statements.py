"""Tests for loading CSV statements into the ledger. All statements, including malformed ones, are synthetic."""

import csv
import hashlib
import io
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import table, sorted_tuples
from yenbook.jobs.statements import (
    commit_staging,
    load_uploads,
    migrate_staging,
    stage_uploads,
)
from yenbook.operators.rate_tables import get_valuation_rates
from yenbook.operators.statements import (
    conform_staging,
    value_statements,
    with_source_hash,
)
from yenbook.operators.upload_checks import (
    header_usage,
    misread_numbers,
    upload_rejections,
)
from yenbook.schemas import STAGED_ROWS_SCHEMA
from yenbook.sources.books import Books, Replace
from yenbook.sources.inbox import read_statement_folder
from yenbook.sources.statements import parse_uploads


def _parse_bodies(spark, *bodies: str):
    return parse_uploads(
        table(spark, "statement_files", [{"body": body} for body in bodies])
    )


def test_cells_round_trip_through_csv_writer(spark):
    rng = random.Random(2)
    bodies, expected = [], []
    for upload_id in range(1, 101):
        records = [
            ["".join(rng.choices('a円,"\n\r \\', k=rng.randrange(6))) for _ in range(2)]
            for _ in range(5)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows([["内容", "memo"], *records])
        bodies.append(buffer.getvalue())
        expected += [
            (upload_id, n, *(cell.strip() or None for cell in cells))
            for n, cells in enumerate(records, 1)
        ]
    assert (
        sorted_tuples(
            _parse_bodies(spark, *bodies), "upload_id", "row_num", "content", "memo"
        )
        == expected
    )


def test_large_file_and_long_cell_are_not_truncated(spark):
    memo = 'a,"\n' * 50_000 + "z"
    escaped_memo = memo.replace('"', '""')
    records = _parse_bodies(
        spark, "amount,memo\n" + '"1,000",x\n' * 50_000 + f'5,"{escaped_memo}"'
    )
    assert records.agg(
        F.count("*"), F.sum("amount"), F.max_by("memo", "row_num")
    ).first() == (50_001, 50_000_005, memo)


def test_each_record_uses_first_non_empty_column_alias(spark):
    body = 'Currency,curr,memo,memo,type,Amount\neur, "usd" ,first,last,,9\neur,,first,,out,9\n'
    actual = sorted_tuples(
        _parse_bodies(spark, body), "row_num", "currency", "memo", "flow_type", "amount"
    )
    assert actual == [(1, "USD", "last", "IN", None), (2, "EUR", None, "OUT", None)]


def test_rejection_reports_first_malformed_record(spark):
    bodies = [
        'a,b\n"1\n1",2\n\n3\n4,5',
        'a,"b\n1,2',
        'a,b\n1,2\n3,4\n5,6"',
        "a,b\n1,2",
        "",
    ]
    actual = upload_rejections(
        table(spark, "statement_files", [{"body": body} for body in bodies])
    )
    expected = [
        (1, "cell_count", 2),
        (2, "broken_quoting", 0),
        (3, "broken_quoting", 3),
    ]
    assert (
        sorted_tuples(actual, "upload_id", "reject_reason", "faulty_row_num")
        == expected
    )


def test_header_usage_reports_unmapped_headers(spark):
    bodies = ["金額,Amount,Amount\n1,2,3\n4,5,6", "Amount\n", "rejected\n1,2"]
    usage = header_usage(
        table(spark, "statement_files", [{"body": body} for body in bodies])
    )
    assert sorted_tuples(usage, "header", "field", "uploads", "records") == [
        ("Amount", None, 2, 2),
        ("金額", "amount", 1, 2),
    ]


def test_detects_misparsed_numbers(spark):
    expected = [
        ("(500)", 500, "sign_lost"),
        ("(500)円", 500, "sign_lost"),
        ("1.234,56", Decimal("1.23456"), "unusual_form"),
        ("1.5k", 1.5, "scale_lost"),
        ("1e3", 13, "scale_lost"),
        ("3 万", 3, "scale_lost"),
        ("3百万円", 3, "scale_lost"),
        ("500²", 5002, "unusual_form"),
        ("n/a", None, "unreadable"),
        ("¥(500)", 500, "sign_lost"),
        ("–500", 500, "sign_lost"),
        ("▲500", 500, "sign_lost"),
        ("ー500", 500, "sign_lost"),
        ("３万円", 3, "scale_lost"),
    ]
    cells = [
        *(cell for cell, _, _ in expected),
        "",
        "-500",
        "▲0",
        "¥1,200",
        "12 EUR",
        "500 (cash)",
        "１，２００円",
    ]
    body = "amount\n" + "\n".join(f'"{cell}"' for cell in cells)
    actual = misread_numbers(table(spark, "statement_files", [{"body": body}]))
    assert sorted_tuples(actual, "cell", "value", "finding") == expected


def test_folder_staging_is_per_file_and_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "july").mkdir(parents=True)
    (inbox / "july" / "明細 (1).CSV").write_text(
        "日付,金額\r\n2025/7/1,１２\r\n2025/7/2,3\r\n", encoding="utf-8-sig"
    )
    (inbox / "ragged.csv").write_text("date,amount\n2025-07-01,1\n2025-07-02\n")
    (inbox / "cut.csv").write_text('date,memo\n2025-07-01,"cut')
    (inbox / "bare.csv").write_text("date\n")
    (inbox / "notes.txt").write_text("date\n2025-07-01\n")
    store = Books(spark, tmp_path / "books")
    for _ in range(2):
        stage_uploads(store, read_statement_folder(spark, inbox))
    staged = sorted_tuples(store.read("staged_rows"), "id", "source_file", "amount")
    assert staged == [(1, "明細 (1).CSV", 12), (2, "明細 (1).CSV", 3)]
    rejected = sorted_tuples(
        store.read("rejected_uploads"), "source_file", "reject_reason"
    )
    assert rejected == [("cut.csv", "broken_quoting"), ("ragged.csv", "cell_count")]
    report = sorted_tuples(store.read("staged_uploads"), "status", "staged")
    assert report == [("empty", 0), ("loaded", 2), ("rejected", 0), ("rejected", 0)]


def test_source_hash_uses_staged_values(spark):
    staged = table(
        spark,
        "staged_rows",
        [{"trade_date": "2025/7/1", "amount": "100.50", "currency": "円", "rate": 10}],
    )
    hash_input = "statement.csv:1:2025/7/1::::100.5:円:10::::"
    assert (
        with_source_hash(staged).first().source_hash
        == hashlib.md5(hash_input.encode()).hexdigest()
    )


def test_valuation_resolves_rate_origin_and_jpy_amount(spark):
    cases = [
        ({"currency": ""}, (1, "table", 2)),
        ({"currency": "USDT"}, (150, "table", 300)),
        ({"currency": "EUR", "rate": 155}, (155, "file", 310)),
        ({"currency": "EUR", "jpy_amount": 999}, (160, "table", 999)),
        ({"currency": "XBT"}, (9_000_000, "table", 18_000_000)),
        ({"currency": "BTC", "rate": 100}, (9_000_000, "table", 200)),
        ({"currency": "TWD"}, (1, "default", 2)),
        ({"currency": "ETH"}, (7, "fx", 0)),
        ({"currency": "ETH", "trade_date": "2020-1-1"}, (1, "default", 0)),
        ({"currency": "USD", "trade_date": "2020-1-1"}, (None, "missing", 0)),
    ]
    rates_by_currency = {"USD": 150, "EUR": 160, "ETH": 7}
    fx = table(
        spark,
        "fx_monthly",
        [
            {"currency": code, "rate_month_avg": rate}
            for code, rate in rates_by_currency.items()
        ],
    )
    rates = get_valuation_rates(
        fx, table(spark, "crypto_monthly", [{"symbol": "BTC", "usd_month_avg": 60_000}])
    )
    valued = value_statements(
        table(spark, "staged_rows", [{"amount": 2, **row} for row, _ in cases]),
        rates,
        fx,
    )
    assert [
        row[1:]
        for row in sorted_tuples(valued, "id", "rate", "rate_origin", "jpy_amount")
    ] == [expected for _, expected in cases]


def test_commit_is_atomic_and_upserts_on_rerun(spark, make_books, stopped_at_commit):
    rows = [
        {"row_num": 1, "category2": "a"},
        {"row_num": 1, "category2": "b"},
        {"row_num": 2},
        {"trade_date": "7/1"},
    ]
    store = make_books(
        ledger=[{"id": 40, "trade_date": "2025-01-01"}], staged_rows=rows
    )
    with stopped_at_commit():
        commit_staging(store)
    store = Books(spark, store.root)
    assert (store.read("ledger").count(), store.read("staged_rows").count()) == (1, 4)

    commit_staging(store)
    assert sorted_tuples(store.read("ledger"), "id", "category2_name") == [
        (40, None),
        (41, "b"),
        (42, None),
    ]
    assert store.read("staged_rows").isEmpty()
    assert sorted_tuples(store.read("commit_report")) == [(4, 1, 1, 0, 2)]

    store.commit(
        staged_rows=Replace(
            table(spark, "staged_rows", [{**row, "category2": None} for row in rows])
        )
    )
    actions = sorted_tuples(commit_staging(store), "id", "category2_name", "action")
    assert actions == [(40, None, "kept"), (41, None, "updated"), (42, None, "updated")]
    assert sorted_tuples(store.read("commit_report")) == [(4, 1, 1, 3, 2)]
    assert sorted_tuples(store.read("rejected_staged_rows"), "id", "reject_reason") == [
        (4, "date_shape")
    ]


def test_load_uploads_is_idempotent(spark, make_books):
    store = make_books(ledger=[{}])
    uploads = table(
        spark,
        "statement_files",
        [{"body": "date,amount\n2025-07-01,5\nsoon,6"}, {"body": '"'}],
    )
    assert sorted_tuples(
        load_uploads(store, uploads), "upload_id", "updated", "inserted"
    ) == [(1, 0, 1), (2, 0, 0)]
    first_load_rows = sorted_tuples(store.read("ledger"))
    assert sorted_tuples(
        load_uploads(store, uploads), "upload_id", "updated", "inserted"
    ) == [(1, 1, 0), (2, 0, 0)]
    assert sorted_tuples(store.read("ledger")) == first_load_rows
    assert sorted_tuples(store.read("rejected_uploads"), "upload_id", "body") == [
        (2, '"')
    ]
    assert sorted_tuples(store.read("rejected_records"), "row_num", "trade_date") == [
        (2, "soon")
    ]


def test_legacy_staging_schemas_are_migrated(spark, make_books, tmp_path):
    base_df = table(
        spark,
        "staged_rows",
        [{"category_name": "one", "category2": "two", "content": ""}],
    )
    legacy_tables = {
        str(tmp_path / "first"): base_df.drop("category_name", "category2", "content"),
        str(tmp_path / "second"): base_df.drop("category2").withColumnRenamed(
            "category_name", "category2_name"
        ),
        str(tmp_path / "third"): base_df.withColumn("category2_name", F.lit("unused")),
        str(tmp_path / "unused"): base_df.limit(0),
    }
    for path, df in legacy_tables.items():
        df.write.parquet(path)
    store = make_books(staged_rows=[{"id": 9, "category_name": "waiting"}])
    for _ in range(2):
        report = migrate_staging(store, list(legacy_tables))
    migrated = store.read("staged_rows")
    expected = [
        (None, None, None),
        ("one", None, ""),
        ("one", "two", ""),
        ("waiting", None, None),
    ]
    assert sorted_tuples(migrated, "category_name", "category2", "content") == expected
    assert sorted_tuples(conform_staging(migrated)) == sorted_tuples(migrated)
    assert sorted_tuples(report) == [
        (path, df.count(), ",".join(df.columns), ",".join(STAGED_ROWS_SCHEMA))
        for path, df in legacy_tables.items()
    ]
