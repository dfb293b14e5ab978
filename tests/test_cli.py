"""End-to-end CLI tests, from store initialization to reporting."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import write_input_tables
from yenbook.cli import main


def test_ingested_statement_appears_in_reports(spark, tmp_path, capsys):
    store_path, inbox, output_path = (
        str(tmp_path / name) for name in ("books", "inbox", "output")
    )
    tables_path = write_input_tables(
        tmp_path / "tables", fx_monthly=[{"currency": "USD", "rate_month_avg": 150}]
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "july.csv").write_text(
        "日付,金額,通貨,区分\n2025/7/3,2,usd,個人資産\n", encoding="utf-8"
    )
    for command in (
        ["init", store_path, tables_path],
        ["stage", store_path, inbox],
        ["preview", store_path],
        ["commit", store_path],
    ):
        main(command)
    main(["backfill-category", store_path, "2025-07", "IN", "2"])
    main(
        [
            "listing",
            store_path,
            "2025-07",
            "--segment",
            "personal",
            "--no-exclude-transfer",
            "--output",
            output_path,
        ]
    )
    [entry] = pq.read_table(output_path).to_pylist()
    assert (entry["jpy_amount"], entry["category_id"]) == (300, 2)
    for report in (
        ["summary", store_path, "2025-08"],
        ["series", store_path, "2025"],
        ["assets", store_path, "2025-07"],
    ):
        capsys.readouterr()
        main(report)
        assert "300.0000" in capsys.readouterr().out
    main(["export-screen", store_path, "2025-07"])
    capsys.readouterr()
    main(["folders", store_path, "screen_rows"])
    exported_files = Path(capsys.readouterr().out.strip()).glob("*.json")
    assert [
        json.loads(line)["jpy_amount"]
        for path in exported_files
        for line in path.read_text().splitlines()
    ] == [300]


def test_validates_loads_and_audits_inbox(spark, tmp_path, capsys):
    def run_cli(*command: str) -> str:
        main(command)
        return capsys.readouterr().out

    store_path = str(tmp_path / "books")
    inbox = str(tmp_path / "inbox")
    (tmp_path / "inbox").mkdir()
    for name in ("july.csv", "july again.csv"):
        (tmp_path / "inbox" / name).write_text(
            "date,amount,currency\n2025/7/3,▲2,CHF\n", encoding="utf-8"
        )
    assert (
        run_cli("check-uploads", store_path, inbox, "--check", "numbers").count(
            "sign_lost"
        )
        == 2
    )
    main(["catch-up-statements", store_path, inbox])
    assert run_cli("ledger-report", store_path, "double-bookings").count("2.0000") == 1
    assert run_cli("valuation-report", store_path, "audit").count("default_rate") == 2
    assert run_cli("retired", store_path) == ""
    run_cli("compact", store_path, "ledger")
    [folder] = run_cli("retired", store_path).splitlines()
    assert folder.endswith("month_start=2025-07-01")


def test_stages_corrected_file_and_previews_changes_before_commit(spark, tmp_path):
    def run_and_collect(*command: str) -> list[tuple]:
        main([*command, store_path, "--output", str(tmp_path / command[0])])
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / command[0]).to_pylist()
        ]

    store_path = str(tmp_path / "books")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "july.csv").write_text("date,category2\n2025/7/3,fod\n")
    main(["load-uploads", store_path, str(inbox)])
    (inbox / "july.csv").write_text("date,category2\n2025/7/3,food\n")
    main(["catch-up-statements", store_path, str(inbox), "--stage-only"])
    assert [row[:3] for row in run_and_collect("already-loaded")] == [
        (1, "july.csv", 1)
    ]
    assert run_and_collect("overwrites") == [
        (1, "category2_name", "fod", "food", 1, None, False)
    ]
    assert [row[1:] for row in run_and_collect("check-keys")] == [(1, 1, 1, 0)]


def test_unknown_report_error_lists_valid_choices(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["ledger-report", str(tmp_path), "twins"])
    assert "double-bookings" in capsys.readouterr().err


def test_rejects_malformed_month_argument(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["summary", str(tmp_path), "July"])
    assert "a month is written YYYY-MM" in capsys.readouterr().err
