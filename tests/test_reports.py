"""Tests for reports, using a twelve-entry ledger with hand-calculated expected values."""

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import table, sorted_tuples
from yenbook.jobs.exports import export_dashboard
from yenbook.operators import accounts, dashboard, periods
from yenbook.plans.audits.queries import account_name_variants
from yenbook.sources.tables import read_table

_COLUMNS = (
    "trade_date",
    "account_name",
    "flow_type",
    "segment",
    "category2_name",
    "memo",
    "jpy_amount",
)
ENTRIES = [
    dict(zip(_COLUMNS, values))
    for values in [
        ("2025-06-30", "A", "IN", "corporate", None, "ok", 400),
        ("2025-06-30", "A", "CF_IN", "corporate", "月末残高", "ok", 7000),
        ("2025-07-01", "A", "IN", "corporate", None, "ok", 1000),
        ("2025-07-02", "A", "OUT", "corporate_invest", None, "ok", 300),
        ("2025-07-03", "B", "IN", "personal", None, None, 50),
        ("2025-07-04", "B", "IN", "personal", None, "x 削除済み", 20),
        ("2025-07-05", "B", "OUT", "personal", "資金移動(送金)", "ok", 900),
        ("2025-07-06", "C", "IN", None, None, "ok", 5),
        ("2025-07-07", "B", "IN", "personal_invest", None, "ok", 200),
        ("2025-07-08", "B", "CF_OUT", "personal_invest", None, "ok", 60),
        ("2025-07-31", "A", "CF_IN", "corporate", "月末残高", "ok", 8000),
        ("2025-08-01", "A", "IN", "corporate", None, "ok", 9),
    ]
]


@pytest.fixture
def ledger(spark):
    return table(spark, "ledger", ENTRIES)


def test_dashboard_summary(ledger):
    actual = sorted_tuples(dashboard.summary(ledger, "2025-07").drop("month_start"))
    assert actual == [
        ("corporate", 700, 400),
        ("personal", 200, 0),
        ("total", 900, 400),
        ("unassigned", 0, 0),
    ]


def test_dashboard_summary_with_null_memos_and_unassigned_entries(ledger):
    actual = dashboard.summary(
        ledger, "2025-07", keep_null_memo=True, include_unassigned=True
    )
    flows = dict(sorted_tuples(actual, "view_name", "now_jpy"))
    assert flows == {"corporate": 700, "personal": 250, "total": 955, "unassigned": 5}


def test_empty_month_is_reported(ledger):
    assert sorted_tuples(dashboard.summary(ledger, "2025-09"))[2] == (
        date(2025, 9, 1),
        "total",
        0,
        9,
    )
    assert sorted_tuples(periods.period_summary(ledger, "2019-01", "personal", "CHF"))[
        0
    ][1:] == ("personal", "CHF", *[0] * 5)


def test_yearly_series_sorts_by_month_and_defaults_unknown_view_to_total(ledger):
    series = dashboard.yearly_series(ledger, "2025", "everything").collect()
    assert [row.total_jpy for row in series] == [0, 0, 0, 0, 0, 400, 900, 9, 0, 0, 0, 0]
    assert {row.view_name for row in series} == {"total"}


def test_malformed_periods_raise_value_error(ledger):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dashboard.summary(ledger, "2025/07")
    with pytest.raises(ValueError, match="YYYY"):
        dashboard.yearly_series(ledger, "25")


@pytest.mark.parametrize(
    ("currency", "shown"), [("USD", [7, 2.7]), ("EUR", [700, 270])]
)
def test_account_ranking(spark, ledger, currency, shown):
    fx = table(spark, "fx_monthly", [{"currency": "USD", "rate_month_avg": 100}])
    ranked = accounts.with_display_currency(
        accounts.rank_accounts(ledger, "2025-07", "total"), fx, currency
    )
    assert sorted_tuples(ranked.drop("month_start", "view_name")) == [
        ("A", "corporate", 700, 3, date(2025, 7, 31), 1, shown[0]),
        ("B", "personal", 270, 4, date(2025, 7, 8), 2, shown[1]),
    ]


def test_entry_listing(ledger):
    def list_entry_ids(**filters) -> list[int]:
        return [
            entry_id
            for _, entry_id in sorted_tuples(
                periods.list_entries(ledger, "2025-07", **filters),
                "list_position",
                "id",
            )
        ]

    assert list_entry_ids() == [3, 4, 5, 6, 8, 9, 10, 11]
    assert list_entry_ids(
        segment="personal", currency="JPY", exclude_transfer=False
    ) == [5, 6, 7]


def test_balances_count_as_income_only_in_reporting_month(ledger):
    assert sorted_tuples(periods.period_summary(ledger, "2025-07", "total", "ALL"))[0][
        3:
    ] == (9275, 300, 8975, 400, 8575)
    assert (
        periods.period_summary(
            ledger, "2025-07", "personal", "JPY", exclude_transfer=False
        )
        .first()
        .out_jpy
        == 900
    )


def test_flow_breakdown(ledger):
    [actual] = sorted_tuples(
        periods.flow_breakdown(ledger, "2025-07", "total", exclude_transfer=True)
    )
    assert actual[3:] == (9275, 300, 60, 9635)


def test_gross_totals_look_back_across_year_boundary(spark):
    ledger = table(
        spark,
        "ledger",
        [{"trade_date": "2024-12-31", "jpy_amount": 5, "flow_type": "OUT"}],
    )
    actual = sorted_tuples(periods.gross_totals(ledger, 2025, "corporate"))
    assert len(actual) == 12 and actual[0] == (date(2025, 1, 1), "corporate", 0, 5)


def test_dashboard_export_is_idempotent_and_preserves_decimal_precision(make_books):
    amount = Decimal("9007199254740993.0001")
    store = make_books(ledger=[{"trade_date": "2025-05-01", "jpy_amount": amount}, {}])
    for _ in range(2):
        export_dashboard(store)
    exported_files = [
        path
        for path in Path(store.root).rglob("*.json")
        if path.parent.name != "versions"
    ]
    lines = [
        line
        for path in exported_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    documents = sorted(
        (json.loads(line, parse_float=Decimal) for line in lines),
        key=lambda document: document["month"],
    )
    assert [document["month"] for document in documents] == [
        "2025-05",
        "2025-06",
        "2025-07",
    ]
    zero_totals = {"now": 0, "prev": 0}
    active_totals = {"now": 0, "prev": amount}
    by_view = {
        "total": active_totals,
        "corporate": active_totals,
        "personal": zero_totals,
        "unassigned": zero_totals,
    }
    assert documents[1] == {"month": "2025-06", "rate_mode": "avg", "by_view": by_view}


def test_name_variants(spark):
    names = [
        "Ｍａｉｎ\N{IDEOGRAPHIC SPACE}1",
        "main 1",
        "main 1",
        "MAIN①",
        "ｶﾞｽ",
        "ガス",
        "alone",
        "",
        " ",
        "\t",
    ]
    variants = accounts.name_variants(
        table(spark, "ledger", [{"account_name": name} for name in names])
    )
    assert sorted_tuples(variants) == [
        ("MAIN①", "main1", "main 1", 1),
        ("main 1", "main1", "main 1", 2),
        ("ガス", "ガス", "ガス", 1),
        (names[0], "main1", "main 1", 1),
        ("ｶﾞｽ", "ガス", "ガス", 1),
    ]


def test_name_variants_match_python_reference(spark, folder):
    entry_counts = Counter(
        name
        for (name,) in sorted_tuples(
            read_table(spark, folder, "ledger"), "account_name"
        )
    )
    variants = defaultdict(list)
    for name in sorted(entry_counts):
        variants["".join(unicodedata.normalize("NFKC", name).lower().split())].append(
            name
        )
    expected = [
        (name, normalized_name, max(names, key=entry_counts.get), entry_counts[name])
        for normalized_name, names in variants.items()
        if normalized_name and len(names) > 1
        for name in names
    ]
    assert expected and sorted_tuples(account_name_variants(spark, folder)) == sorted(
        expected
    )
