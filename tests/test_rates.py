"""Tests for rate ingestion and ledger revaluation. All payloads, including malformed ones, are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import chart, euro_snapshot, table, sorted_tuples
from yenbook.jobs import rates as jobs
from yenbook.jobs.entries import publish_ledger
from yenbook.operators import quotes, rate_reports
from yenbook.operators.cross_rates import cross_rates
from yenbook.operators.rate_tables import forward_fill_rates
from yenbook.sources.payloads import fiat_quotes, payload_outcomes

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)
USD_ENTRY = {"currency": "USD", "amount": 2, "rate": 100, "jpy_amount": 200}


def _timeseries_payload(code: str, *daily_quotes, **overrides) -> dict:
    rates_by_date = {
        f"2025-07-{day:02}": {code: quote} for day, quote in enumerate(daily_quotes, 1)
    }
    return {
        "kind": "timeseries",
        "symbol": code,
        "body": json.dumps({"rates": rates_by_date}),
        **overrides,
    }


def test_payload_outcome_classification(spark):
    outcomes = {
        '{"result": 1}': "ok",
        '{"result": 0, "result": 1}': "ok",
        '{"result": 1, "success": "false"}': "ok",
        '{"result": 1, "success": false}': "refused",
        '{"result": 1},"end of body"] junk': "bad_json",
        '{"result": "1"}': "no_samples",
        '{"result": 1e999}': "no_samples",
        '{"result": NaN}': "bad_json",
        '{"result": 1,}': "bad_json",
        "{'result': 1}": "bad_json",
        '{"result": 1}]': "bad_json",
        '{"result": 1}, {}': "bad_json",
        "1": "bad_json",
    }
    payloads = table(
        spark,
        "rate_payloads",
        [{"kind": "convert", "symbol": "USD", "body": body} for body in outcomes],
    )
    assert [
        outcome
        for _, outcome in sorted_tuples(
            payload_outcomes(payloads), "payload_id", "outcome"
        )
    ] == [*outcomes.values()]
    assert sorted_tuples(fiat_quotes(payloads), "payload_id", "quote") == [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
    ]


def _json_with_duplicate_keys(
    rng: random.Random, keys_by_level: list[list[str]]
) -> str:
    """Generate a random JSON object from a small set of keys, so duplicates are likely."""
    keys, *nested_keys = keys_by_level
    leaves = [
        "1.5",
        "2",
        "3e2",
        "null",
        '"4"',
        r'"\":"',
        r'"\\"',
        '[{"a": 1, "a": 2}]',
        '{"b": {"b": 1, "b": 2}}',
    ]

    def generate_value() -> str:
        return (
            _json_with_duplicate_keys(rng, nested_keys)
            if nested_keys and rng.random() < 0.85
            else rng.choice(leaves)
        )

    return (
        "{"
        + ", ".join(
            f'"{rng.choice(keys)}"\n: {generate_value()}'
            for _ in range(rng.randrange(6))
        )
        + "}"
    )


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_json_keys_use_last_value_without_changing_session_config(
    spark, configure, allowed
):
    def get_items(value) -> list:
        return list(value.items()) if isinstance(value, dict) else []

    config_key = "spark.sql.variant.allowDuplicateKeys"
    rng = random.Random(3)
    configure({config_key: allowed})
    keys_by_level = [
        ["rates", r"r\u0061tes", "note"],
        ["2025-07-01", "2025-07-02"],
        ["USD", r"\u0055SD", "円", "", r"\":"],
    ]
    bodies = [_json_with_duplicate_keys(rng, keys_by_level) for _ in range(300)]
    expected = [
        (payload_id, date.fromisoformat(day), code, quote)
        for payload_id, body in enumerate(bodies, 1)
        for day, daily_quotes in get_items(json.loads(body).get("rates"))
        for code, quote in get_items(daily_quotes)
        if day in keys_by_level[1] and isinstance(quote, int | float)
    ]
    actual = fiat_quotes(
        table(
            spark,
            "rate_payloads",
            [{"kind": "timeseries", "body": body} for body in bodies],
        )
    )
    assert len(expected) > 100 and sorted_tuples(
        actual, "payload_id", "quote_date", "currency", "quote"
    ) == sorted(expected)
    assert spark.conf.get(config_key) == allowed


def test_payloads_with_duplicate_keys_are_still_validated(spark):
    outcomes = {
        '"success": false, "success": true}': "ok",
        '"success": true, "success": false}': "refused",
        '"result": null}': "no_samples",
        '"a": NaN}': "bad_json",
        '"a": 01}': "bad_json",
        "'a': 1}": "bad_json",
        '"a": "}': "bad_json",
        "}": "bad_json",
        '"a": 1}, {}': "bad_json",
        '"a": 1}] {}': "bad_json",
    }
    rows = [
        {
            "kind": "convert",
            "symbol": "USD",
            "body": '{"result": 0, "result": 1, ' + suffix,
        }
        for suffix in outcomes
    ]
    actual = sorted_tuples(
        payload_outcomes(table(spark, "rate_payloads", rows)), "payload_id", "outcome"
    )
    assert [outcome for _, outcome in actual] == [*outcomes.values()]


def test_extract_quotes_is_idempotent(spark, make_books):
    store = make_books()
    payloads = [
        _timeseries_payload("USD", 0.01, "n/a", 0),
        _timeseries_payload("EUR", 1, http_status=None),
        chart({"2025-07-01": 5}),
    ]
    for _ in range(2):
        stored = jobs.extract_quotes(store, table(spark, "rate_payloads", payloads))
        assert sorted_tuples(stored, "quote", "is_positive") == [
            (0, False),
            (0.01, True),
        ]
    assert sorted_tuples(
        store.read("rejected_payloads"), "payload_id", "reject_reason"
    ) == [(2, "http_error")]


@pytest.mark.parametrize(
    ("extract", "sound"),
    [
        (jobs.extract_quotes, _timeseries_payload("USD", 0.01)),
        (jobs.extract_ticks, chart({"2025-07-01": 5})),
    ],
)
def test_incremental_extract_parses_only_new_payloads(
    spark, make_books, extract, sound
):
    store = make_books()
    truncated = {**sound, "body": "{"}
    extract(store, table(spark, "rate_payloads", [sound, truncated]))
    # Swap the bodies of the first two payloads so that reparsing either would change the result.
    stored = extract(
        store, table(spark, "rate_payloads", [truncated, sound, sound, truncated])
    )
    assert sorted_tuples(stored, "payload_id") == [(1,), (3,)]
    assert sorted_tuples(store.read("rejected_payloads"), "payload_id") == [(2,), (4,)]


@pytest.mark.parametrize("is_huge", [False, True])
def test_extract_deduplicates_redelivered_payloads(spark, make_books, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    store = make_books()
    valid_payload = chart({"2025-07-01": 5, "2025-07-02": 6})
    rows = [{**valid_payload, "payload_id": 1}] * 90 + [
        {**valid_payload, "payload_id": 2, "body": "{"}
    ] * 3
    stored = jobs.extract_ticks(
        store,
        table(spark, "rate_payloads", [*rows, {**valid_payload, "payload_id": 3}]),
    )
    assert sorted_tuples(stored, "payload_id", "usd_price") == [
        (1, 5),
        (1, 6),
        (3, 5),
        (3, 6),
    ]
    assert sorted_tuples(
        store.read("rejected_payloads"), "payload_id", "body", "reject_reason"
    ) == [(2, "{", "bad_json")]


def test_oversized_body_is_rejected_only_if_parsing_fails(spark, monkeypatch):
    monkeypatch.setattr("yenbook.sources.payloads._SURELY_READABLE_BYTES", 10)
    bodies = ['{"result":', '{"result": 1', '{"result": 1}']
    payloads = table(
        spark,
        "rate_payloads",
        [{"kind": "convert", "symbol": "USD", "body": body} for body in bodies],
    )
    assert sorted_tuples(payload_outcomes(payloads), "payload_id", "outcome") == [
        (1, "bad_json"),
        (2, "too_large"),
        (3, "ok"),
    ]


def test_averaging_methods_produce_different_rates(spark):
    [actual] = quotes.compare_average_methods(
        table(spark, "rate_payloads", [_timeseries_payload("USD", 0.005, 0.01, 0, -1)])
    ).collect()
    assert actual[2:] == pytest.approx((2, 150, 400 / 3, 200))


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("mean_of_inverse", {"USD": 150}),
        ("inverse_of_mean", {"USD": Decimal("133.33333333")}),
        ("three_point", {"USD": 200}),
        ("tiered", {"USD": 150, "EUR": 160}),
    ],
)
def test_average_rates_supports_each_method(spark, method, expected):
    conversions = [
        {"kind": "convert", "symbol": code, "body": '{"result": 0.00625}'}
        for code in ("USD", "EUR")
    ]
    payloads = table(
        spark, "rate_payloads", [_timeseries_payload("USD", 0.005, 0.01), *conversions]
    )
    assert (
        dict(sorted_tuples(quotes.average_rates(payloads, method), "currency", "rate"))
        == expected
    )


def test_stablecoins_can_be_pegged_to_mid_rate(make_books):
    store = make_books(
        fx_monthly=[{"currency": "USD", "rate_month_avg": 150, "rate_ttm": 151}]
    )
    jobs.peg_stablecoins(store, mid_rate_only=True)
    stored = sorted_tuples(store.read("fx_monthly"), "currency", "rate_month_avg")
    assert stored == [("USD", 150), ("USDC", 151), ("USDT", 151)]


@pytest.mark.parametrize(("full_last_day", "mean"), [(False, 15), (True, 40)])
def test_full_last_day_controls_monthly_coin_price_cutoff(spark, full_last_day, mean):
    payloads = table(
        spark,
        "rate_payloads",
        [chart({"2025-07-01": 10, "2025-07-31": 20, "2025-07-31T12:00": 90})],
    )
    assert (
        quotes.monthly_coin_prices(
            quotes.get_ledger_coin_ticks(payloads), full_last_day
        )
        .first()
        .usd_month_avg
        == mean
    )


@pytest.mark.parametrize(
    ("as_of", "july_rate"), [(date(2025, 7, 30), 140), (date(2025, 7, 31), 150)]
)
def test_incomplete_month_uses_previous_month_end_rate(spark, as_of, july_rate):
    month_end_rates = {"2025-06-30": 140, "2025-07-31": 150}
    direct_quotes = [
        {**euro_snapshot(day, JPY=rate), "base": "USD", "symbol": "JPY"}
        for day, rate in month_end_rates.items()
    ]
    actual = quotes.direct_month_end_rates(
        table(spark, "rate_payloads", direct_quotes), as_of
    ).filter("currency = 'USD'")
    assert sorted_tuples(actual, "month_start", "jpy_rate") == [
        (JUNE, 140),
        (JULY, july_rate),
    ]


def test_cross_rates_resolve_multi_hop_chain_to_jpy(spark):
    codes = ["JPY", *(f"C{hop:02}" for hop in range(1, 13))]
    chain = [
        {**euro_snapshot("2025-07-31", **{quote_code: 2}), "base": base_code}
        for quote_code, base_code in zip(codes, codes[1:])
    ]
    actual = sorted_tuples(
        cross_rates(table(spark, "rate_payloads", chain)),
        "hops",
        "currency",
        "via",
        "jpy_rate",
    )
    assert actual == [
        (hops, codes[hops], codes[hops - 1], 2**hops) for hops in range(1, 13)
    ]


def test_filtered_backfill_reports_gap_reasons(spark, make_books):
    store = make_books(fx_monthly=[{"currency": "EUR", "rate_month_avg": 160}])
    payloads = [
        _timeseries_payload("USD", 0.003),
        _timeseries_payload("CHF", 1),
        _timeseries_payload("EUR", 1, http_status=500),
        _timeseries_payload("GBP", 0),
    ]
    jobs.backfill_fx(
        store,
        table(spark, "rate_payloads", payloads),
        [JULY],
        ["USD", "EUR", "GBP", "TWD"],
    )
    stored = sorted_tuples(store.read("fx_monthly"), "currency", "rate_month_avg")
    assert stored == [("EUR", 160), ("USD", Decimal("333.33333333"))]
    gaps = sorted_tuples(store.read("backfill_gaps"), "currency", "reason")
    assert gaps == [
        ("EUR", "fetch_failed"),
        ("GBP", "no_samples"),
        ("TWD", "not_fetched"),
    ]


@pytest.mark.parametrize(
    ("symbol", "months", "currencies", "gaps"),
    [
        ("USD", [JUNE, JULY], None, [("USD", JUNE, "not_fetched")]),
        ("USD", None, ["USD", "TWD"], [("TWD", JULY, "not_fetched")]),
        (
            "USD",
            [JUNE],
            ["TWD", "USD"],
            [("TWD", JUNE, "not_fetched"), ("USD", JUNE, "not_fetched")],
        ),
        (None, None, ["USD", "TWD"], [("TWD", JULY, "no_samples")]),
    ],
)
def test_backfill_reports_every_missing_currency_month(
    spark, make_books, symbol, months, currencies, gaps
):
    store = make_books()
    jobs.backfill_fx(
        store,
        table(
            spark, "rate_payloads", [_timeseries_payload("USD", 0.01, symbol=symbol)]
        ),
        months,
        currencies,
    )
    assert sorted_tuples(store.read("backfill_gaps")) == gaps


def test_backfill_reports_gaps_in_partial_all_currency_response(spark, make_books):
    june_fields = {
        "request_date": JUNE,
        "body": json.dumps({"rates": {"2025-06-02": {"USD": 0.01, "TWD": 0.2}}}),
    }
    store = make_books()
    payloads = [
        _timeseries_payload("USD", 0.01, symbol=None),
        _timeseries_payload("USD", symbol=None, **june_fields),
    ]
    jobs.backfill_fx(store, table(spark, "rate_payloads", payloads))
    assert sorted_tuples(store.read("backfill_gaps")) == [("TWD", JULY, "no_samples")]


def test_daily_sync_parses_each_chart_once_regardless_of_request_month(
    spark, make_books
):
    store = make_books(crypto_monthly=[{"symbol": "BTC", "usd_month_avg": 1}])
    first_chart = chart({"2025-07-01": 10}, request_date=MAY, fetched_at="2025-07-02")
    late_chart = chart({"2025-07-02": 30}, fetched_at="2025-07-01")
    jobs.sync_open_months(
        store, table(spark, "rate_payloads", [first_chart]), datetime(2025, 7, 3)
    )
    # Give the first chart a different price so that reparsing it would change the result.
    payloads = [{**first_chart, **chart({"2025-07-09": 999})}, late_chart]
    jobs.sync_open_months(
        store, table(spark, "rate_payloads", payloads), datetime(2025, 7, 4)
    )
    assert sorted_tuples(store.read("crypto_monthly")) == [("BTC", JULY, 20)]


def test_sync_jobs_report_missing_snapshots_and_skipped_coins(spark, make_books):
    store = make_books()
    snapshots = [
        euro_snapshot("2025-05-31", JPY=0, USD=1),
        euro_snapshot("2025-07-31", JPY=165, USD=1.1, GBP=0),
    ]
    payloads = table(
        spark, "rate_payloads", [*snapshots, chart({"2025-07-01": 1}, symbol="other")]
    )
    assert sorted_tuples(
        jobs.sync_month_end_rates(store, payloads), "currency", "rate_ttm"
    ) == [("USD", 150)]
    assert sorted_tuples(store.read("months_without_snapshot")) == [(MAY,), (JUNE,)]
    assert jobs.sync_coin_prices(store, payloads).isEmpty()
    assert sorted_tuples(store.read("skipped_coins")) == [("other", 1)]


def test_rate_only_revaluation_updates_selected_month(make_books):
    store = make_books(
        ledger=[
            USD_ENTRY,
            {**USD_ENTRY, "trade_date": "2025-06-01"},
            {**USD_ENTRY, "currency": "usd"},
        ],
        fx_monthly=[
            {"currency": "USD", "rate_month_avg": 150, "month_start": month}
            for month in (JUNE, JULY)
        ],
    )
    assert sorted_tuples(jobs.revalue_ledger(store, [JULY], rate_only=True)) == [
        (JULY, 2, 1)
    ]
    assert sorted_tuples(store.read("ledger"), "id", "rate", "jpy_amount") == [
        (1, 150, 200),
        (2, 100, 200),
        (3, 100, 200),
    ]


def test_daily_sync_skips_closed_months(spark, make_books, stopped_at_commit):
    store = make_books()
    entries = [
        USD_ENTRY,
        {**USD_ENTRY, "currency": "BTC"},
        {**USD_ENTRY, "trade_date": "2025-06-30"},
    ]
    publish_ledger(store, table(spark, "ledger", entries))
    june_files = store.read("ledger", [JUNE]).inputFiles()
    payloads = [
        euro_snapshot("2025-06-30", JPY=140, USD=1),
        euro_snapshot("2025-07-31", JPY=165, USD=1.1, CHF=1),
        {**euro_snapshot("2025-07-31", JPY=999, USD=1), "fetched_at": "2025-08-20"},
        chart({"2025-07-01": 10}),
    ]
    sync_args = (store, table(spark, "rate_payloads", payloads), datetime(2025, 8, 10))
    with stopped_at_commit():
        jobs.sync_open_months(*sync_args)
    assert store.read("fx_monthly").isEmpty()
    report = jobs.sync_open_months(*sync_args, month="not a month")
    assert sorted_tuples(store.read("ledger"), "id", "jpy_amount") == [
        (1, 300),
        (2, 3000),
        (3, 200),
    ]
    stored = sorted_tuples(store.read("fx_monthly"), "currency", "month_start")
    assert stored == [("USD", JULY), ("USDC", JULY), ("USDT", JULY)]
    assert store.read("ledger", [JUNE]).inputFiles() == june_files
    assert sorted_tuples(report) == [
        (JULY, ["BTC", "USD", "USDC", "USDT"], [], 2),
        (date(2025, 8, 1), [], ["BTC", "USD"], 0),
    ]

    jobs.sync_open_months(*sync_args, month="2025-06")
    assert sorted_tuples(store.read("ledger"), "id", "jpy_amount") == [
        (1, 300),
        (2, 3000),
        (3, 280),
    ]


def test_forward_fill_respects_max_age(spark):
    march_rate = {"currency": "USD", "month_start": "2025-03-01", "rate_month_avg": 150}
    fx = [march_rate, {"currency": "USD", "month_start": MAY}]
    statuses = sorted_tuples(
        forward_fill_rates(table(spark, "fx_monthly", fx), max_age=2),
        "month_start",
        "status",
    )
    assert [status for _, status in statuses] == [
        "own",
        "carried",
        "carried",
        "missing",
        "missing",
    ]


def test_rate_reports_for_selected_year(spark):
    rates = [
        {"currency": "USD", "rate_month_avg": 150, "rate_ttm": 151},
        {"currency": "chf", "rate_month_avg": 170},
    ]
    fx = table(spark, "fx_monthly", rates)
    crypto = table(spark, "crypto_monthly", [])
    assert sorted_tuples(rate_reports.rate_pivot(fx, 2025, " chf ,,usd"))[6] == (
        "2025-07",
        "7月",
        170,
        150,
    )
    assert sorted_tuples(rate_reports.wide_rate_sheet(fx, 2025))[5:7] == [
        ("2025-06", None, None),
        ("2025-07", 170, 150),
    ]
    assert (
        sorted_tuples(rate_reports.rate_sheet(fx, 2019), "currencies", "rates")
        == [(0, [])] * 12
    )
    assert sorted_tuples(rate_reports.rate_matrix(fx, crypto, 2025, "btc", "trade"))[
        6
    ] == ("2025-07", "avg", None, False)
    flagged = rate_reports.rate_matrix(fx, crypto, 2025, "btc", "ttm", {"BTC": 10})
    assert sorted_tuples(flagged)[6] == ("2025-07", "ttm", 1510, True)
