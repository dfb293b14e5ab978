"""Edge-case tests for audits and valuations, using small inputs and hand-calculated expected results."""

import hashlib
import json
from datetime import date

import pytest

from tests.support import chart, euro_snapshot, table, sorted_tuples, write_input_tables
from yenbook.operators.categories import build_legacy_entry_screen
from yenbook.plans.audits import queries as audits
from yenbook.plans.entries import queries as entries
from yenbook.plans.holdings import queries as holdings
from yenbook.plans.rates import queries as rates
from yenbook.plans.reports import queries as reports
from yenbook.plans.statements import queries as statements

MAY, JUNE, JULY, AUGUST = (date(2025, month, 1) for month in (5, 6, 7, 8))
USD_RATE_100 = [{"currency": "USD", "rate_month_avg": 100}]
DELETED = {"memo": "(削除済み)"}
COIN_TRADES = [
    {"currency": "BTC", "flow_type": flow, "amount": amount, "jpy_amount": jpy_amount}
    for flow, amount, jpy_amount in [
        ("IN", 2, 200),
        ("IN", 2, 600),
        ("OUT", 3, 900),
        ("OUT", 2, 800),
        ("IN", 1, 50),
    ]
]
CATEGORIES = [
    {"category_name": name} for name in ("Food", "資金移動", "資金移動(送金)", None)
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given input tables and return the selected columns as sorted tuples."""
    return lambda query, columns, **tables: sorted_tuples(
        query(spark, write_input_tables(tmp_path, **tables)), *columns.split()
    )


def _usd_entry(rate, jpy_amount, **overrides) -> dict:
    return {
        "currency": "USD",
        "amount": 1,
        "rate": rate,
        "jpy_amount": jpy_amount,
        **overrides,
    }


def test_valuation_audit(run):
    valid = [_usd_entry(105, 106), _usd_entry(95, 94)]
    invalid = [
        _usd_entry(0, None),
        _usd_entry(0, 0),
        _usd_entry(1, 9),
        _usd_entry(100, "101.0001"),
        _usd_entry("105.0001", 105),
    ]
    actual = run(
        audits.valuation_audit,
        "id finding",
        ledger=valid + invalid,
        fx_monthly=USD_RATE_100,
    )
    assert actual == list(
        enumerate(
            ["incomplete", "bad_rate", "default_rate", "product_mismatch", "off_table"],
            3,
        )
    )


def test_stored_rate_audit(run):
    snapshots = [
        euro_snapshot("2025-07-09", JPY=yen, USD=2, EUR=5, TWD=0)
        for yen in (200, 200, 300, 800)
    ]
    payloads = [
        *snapshots,
        {**snapshots[3], "payload_id": 4},
        euro_snapshot("2025-07-09", USD=9),
        chart({"2025-07-31": 7}),
    ]
    stored_rates = {
        "EUR": 808,
        "JPY": "1.02",
        "TWD": 5,
        "USD": 99,
        "USDC": None,
        "USDT": "98.9",
    }
    actual = run(
        rates.stored_rate_audit,
        "code observations low_rate median_rate high_rate status",
        fx_monthly=[
            {"currency": code, "rate_month_avg": rate}
            for code, rate in stored_rates.items()
        ],
        crypto_monthly=[{"symbol": "BTC", "usd_month_avg": 7}],
        rate_payloads=payloads,
    )
    assert actual == [
        ("BTC", 1, 7, 7, 7, "ok"),
        ("EUR", 4, 200, 250, 800, "ok"),
        ("JPY", 4, 1, 1, 1, "too_high"),
        ("TWD", 0, None, None, None, "unchecked"),
        ("USD", 4, 100, 125, 400, "ok"),
        ("USDC", 4, 100, 125, 400, "no_rate"),
        ("USDT", 4, 100, 125, 400, "too_low"),
    ]


def test_double_booked_entries(run):
    ledger = [
        DELETED,
        {"memo": None},
        {"content": ""},
        {"source": "manual"},
        {"content": " "},
        {"amount": 0},
    ]
    actual = run(
        audits.double_booked_entries,
        "id original_id group_size same_source",
        ledger=ledger,
    )
    assert actual == [(3, 2, 3, True), (4, 2, 3, False)]


def test_amount_outliers(run):
    large_group = [
        {"jpy_amount": value} for value in ("-19.5", 2, 3, 4, 5, 6, 7, 8, 9, 33)
    ]
    small_group = [
        {"jpy_amount": value, "category2_name": ""}
        for value in (1, 2, 3, 4, 5, 6, 7, 8, 9000)
    ]
    assert run(
        audits.amount_outliers,
        "id median_jpy mad_jpy score",
        ledger=large_group + small_group,
    ) == [(10, 5.5, 2.5, 11)]


def test_balance_reconciliation(run):
    balance = {"flow_type": "CF_IN", "category2_name": "月末残高"}
    june = [
        {"trade_date": JUNE, "amount": amount, **overrides}
        for amount, overrides in [(5, balance), (100, balance), (7, {})]
    ]
    july = [
        {"amount": 125, **balance},
        {"amount": 30},
        {"amount": 10, "flow_type": "CF_OUT"},
        {"amount": 9, **DELETED},
    ]
    actual = run(
        holdings.balance_reconciliation,
        "stated prev_date expected difference",
        ledger=june + july,
    )
    assert actual == [(100, None, None, None), (125, JUNE, 120, 5)]


def test_currency_exposure(run):
    ledger = [
        _usd_entry(90, 270, amount=3, trade_date=MAY),
        _usd_entry(None, None, flow_type="OUT", trade_date=JUNE),
        {},
    ]
    actual = run(holdings.currency_exposure, "", ledger=ledger, fx_monthly=USD_RATE_100)
    assert actual == [
        ("USD", MAY, 3, 270, None),
        ("USD", JUNE, 2, 270, None),
        ("USD", JULY, 2, 270, 200),
    ]


def test_transfer_matching(run):
    legs = [
        ("送金", "A", 1),
        ("送金", "A", 1),
        ("受取", "B", 4),
        ("受取", "B", 5),
        ("受取", "A", 1),
    ]
    ledger = [
        {
            "category2_name": f"資金移動({leg})",
            "account_name": account,
            "trade_date": date(2025, 7, day),
        }
        | {"content": "slip", "amount": 5}
        for leg, account, day in legs
    ]
    assert run(
        holdings.transfer_matching, "id status partner_id lag_days", ledger=ledger
    ) == [
        (1, "paired", 3, 3),
        (2, "contested", None, None),
        (3, "paired", 1, 3),
        (4, "unmatched", None, None),
        (5, "unmatched", None, None),
    ]


def test_crypto_fifo_cost(run):
    actual = run(
        holdings.crypto_fifo_cost, "id covered uncovered cost_jpy", ledger=COIN_TRADES
    )
    assert actual == [(3, 3, 0, 500), (4, 1, 1, 300)]


def test_crypto_moving_average_cost(run):
    columns = "id units_held cost_held_jpy cost_released_jpy"
    actual = run(holdings.crypto_moving_average_cost, columns, ledger=COIN_TRADES)
    assert actual == [
        (1, 2, 200, 0),
        (2, 4, 800, 0),
        (3, 1, 200, 600),
        (4, 0, 0, 200),
        (5, 1, 50, 0),
    ]


def test_entry_version_history(run):
    patches = [
        {"rate": "3", "received_at": "2025-08-02"},
        {"memo": ""},
        {"amount": "x"},
        {"patch_id": 2, "memo": ""},
    ]
    ledger = [_usd_entry(100, 99), {}]
    columns = "id version_no patch_id jpy_amount"
    actual = run(
        entries.entry_version_history, columns, ledger=ledger, entry_patches=patches
    )
    assert actual == [(1, 0, None, 99), (1, 1, 2, 99), (1, 2, 1, 3)]


def test_entry_missing_fields(run):
    usd_request = {"segment": "personal", "currency": "USD", "trade_date": "any day"}
    requests = [
        {"trade_date": " ", "amount": "x"},
        usd_request,
        {**usd_request, "amount": "-5", "rate": "0.5"},
    ]
    actual = run(entries.entry_missing_fields, "", entry_requests=requests)
    assert actual == [
        (1, "trade_date,amount,segment", 3, None),
        (2, "", 0, None),
        (3, "", 0, -2),
    ]


def test_trade_day_valuation(run):
    bodies = (
        json.dumps({"rates": {"2025-07-02": {"USD": quote}}}) for quote in (1, 0.5)
    )
    payloads = [{"kind": "timeseries", "body": body} for body in bodies]
    ledger = [
        {"currency": "USDT", "amount": 3, "trade_date": date(2025, 7, day)}
        for day in (1, 2, 9, 10)
    ] + [{}]
    actual = run(
        rates.trade_day_valuation, "id day_jpy", ledger=ledger, rate_payloads=payloads
    )
    assert actual == [(1, None), (2, 6), (3, 6), (4, None)]


def test_carried_rate_valuation(run):
    ledger = [
        _usd_entry(7, 8, trade_date=date(2025, month, 9)) for month in (6, 7, 8, 9)
    ]
    fx = [
        *USD_RATE_100,
        {"currency": "USD", "month_start": AUGUST, "rate_month_avg": 0},
    ]
    actual = run(rates.carried_rate_valuation, "", ledger=ledger, fx_monthly=fx)
    assert actual == [
        (1, "missing", 7, 8),
        (2, "own", 100, 100),
        (3, "carried", 100, 100),
        (4, "missing", 7, 8),
    ]


def test_revaluation_impact(run):
    ledger = [
        _usd_entry(100, 100),
        _usd_entry(90, None),
        _usd_entry(90, 90, flow_type="OUT"),
        _usd_entry(1, 1, memo=None),
    ]
    ledger.append(_usd_entry(5, 5, trade_date=JUNE))
    actual = run(rates.revaluation_impact, "", ledger=ledger, fx_monthly=USD_RATE_100)
    assert actual == [
        (JUNE, "corporate", "USD", 1, 1, 0, 5, 5, 0),
        (JULY, "corporate", "USD", 3, 0, 2, 10, 100, 90),
    ]


def test_rate_coverage(run):
    ledger = [{"trade_date": MAY}, _usd_entry(1, 1, trade_date=AUGUST)]
    actual = run(
        rates.rate_coverage,
        "month_start has_rate entries gap_months",
        ledger=ledger,
        fx_monthly=USD_RATE_100,
    )
    assert actual == [
        (MAY, False, 0, 2),
        (JUNE, False, 0, 2),
        (JULY, True, 0, 0),
        (AUGUST, False, 1, 1),
    ]


def test_import_audit(run):
    staged = [
        {"row_num": 1},
        {"row_num": 1, "category2": "corrected"},
        {"trade_date": "2025-02-30"},
        {},
    ]
    ledger = [
        {
            "source_hash": hashlib.md5(
                b"statement.csv:1:2025-07-01" + b":" * 10
            ).hexdigest()
        }
    ]
    assert run(statements.import_audit, "", staged_rows=staged, ledger=ledger) == [
        ("statement.csv", 4, 1, 2, 1, 1, 1)
    ]


def test_legacy_category_report(run):
    cases = [
        (1, "IN"),
        (1, "OUT"),
        (1, "CF"),
        (1, "CF_IN"),
        (2, "IN"),
        (3, "IN"),
        (4, "IN"),
        (9, "IN"),
        (None, "IN"),
    ]
    ledger = [
        {"category_id": category_id, "flow_type": flow, "jpy_amount": 10}
        for category_id, flow in cases
    ]
    assert run(
        reports.legacy_category_report, "", ledger=ledger, entry_categories=CATEGORIES
    ) == [
        (JULY, "", 3, 30, 0, 0, 30),
        (JULY, "Food", 4, 10, 10, 10, 40),
        (JULY, "資金移動(送金)", 1, 10, 0, 0, 10),
    ]


@pytest.mark.parametrize(
    ("options", "listed"),
    [
        ({}, [(1, "Food"), (3, "資金移動(送金)"), (4, ""), (5, "")]),
        ({"exclude_transfer": False, "segment": "personal"}, [(2, "資金移動")]),
        (
            {"fall_back_to_text": True, "currency": "JPY"},
            [(2, "資金移動"), (3, "資金移動(送金)"), (4, "Rent")],
        ),
    ],
)
def test_legacy_entry_screen(spark, options, listed):
    ledger = [
        {"category_id": 1, "category2_name": "資金移動"},
        {"category_id": 2, "segment": "personal"},
        {"category_id": 3, **DELETED},
        {"category_id": 4, "category2_name": "Rent"},
        {"currency": "USD", "segment": None},
    ]
    ledger_df = table(spark, "ledger", [{**row, "jpy_amount": 7} for row in ledger])
    entries_df, totals_df = build_legacy_entry_screen(
        ledger_df, table(spark, "entry_categories", CATEGORIES), "2025-07", **options
    )
    assert sorted_tuples(entries_df, "id", "category_name") == listed
    assert sorted_tuples(totals_df) == [(JULY, 7 * len(listed), 0, 0, 7 * len(listed))]


def test_report_reconciliation(run):
    cases = [
        {"flow_type": "OUT"},
        {"segment": None, "memo": None},
        {"memo": None},
        DELETED,
    ]
    cases += [
        {"flow_type": "CF_IN", "category2_name": "月末残高"},
        {"category2_name": "資金移動(送金)"},
    ]
    ledger = [
        {**overrides, "jpy_amount": 10**exponent}
        for exponent, overrides in enumerate(cases)
    ]
    assert run(reports.report_reconciliation, "", ledger=ledger) == [
        (JULY, -1, 10, 100, 1_000, 10_000, 11_109)
    ]


def test_closed_month_restatements(run):
    ledger = [_usd_entry(100, 100), {"jpy_amount": 1_000}]
    after_close = {"received_at": "2025-09-01"}
    patches = [
        {"rate": "110", "received_at": "2025-08-31T23:59:59"},
        {"content": "x", **after_close},
    ]
    patches += [
        {"segment": "personal_invest", **after_close},
        {"trade_date": "2025-08-01", **after_close},
    ]
    columns = "patch_id month_start view_name before_jpy after_jpy"
    assert run(
        entries.closed_month_restatements, columns, ledger=ledger, entry_patches=patches
    ) == [
        (3, JULY, "corporate", 1_110, 1_000),
        (3, JULY, "personal", 0, 110),
        (4, JULY, "personal", 110, 0),
    ]


def test_rate_revision_history(run):
    fetches = {
        "2025-08-01T19:10:00": 150,
        "2025-08-01T19:10:01": 160,
        "2025-08-31T19:10:01": 170,
    }
    snapshots = [
        {**euro_snapshot("2025-07-31", JPY=yen, USD=2), "fetched_at": ts}
        for ts, yen in fetches.items()
    ]
    charts = [
        chart(
            {"2025-07-01": 10, "2025-07-02": 20, "2025-07-31T00:01": 99},
            fetched_at="2025-06-20",
        ),
        chart({"2025-07-02": 40}, fetched_at="2025-07-05"),
    ]
    actual = run(
        rates.rate_revision_history,
        "code version_no rate run_at",
        rate_payloads=snapshots + charts,
    )
    assert [(*row[:3], f"{row[3]:%m-%d %H:%M}") for row in actual] == [
        ("BTC", 1, 15, "07-01 19:10"),
        ("BTC", 2, 25, "07-05 19:10"),
        ("USD", 1, 75, "08-01 19:10"),
        ("USD", 2, 80, "08-02 19:10"),
    ]
