"""Small input tables with dense edge-case coverage.

All data is synthetic, including the users and the deliberately corrupted CSV and JSON payloads. Each column
is sampled from a small set of values with a fixed seed, so that nulls, ties and hot keys occur in many
combinations.
"""

import hashlib
import json
import random

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"

_RNG = random.Random(7)


def _random_rows(count: int, **choices: list) -> list[dict]:
    return [
        {name: _RNG.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _log(id_column: str, rows: list[dict]) -> list[dict]:
    """Assign sequential ids and repeat every seventh row to simulate duplicate delivery."""
    rows_with_ids = [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]
    return rows_with_ids + rows_with_ids[::7]


_DATES = [
    "2024-12-31",
    "2025-01-01",
    "2025-06-30",
    "2025-07-01",
    "2025-07-02",
    "2025-07-31",
    "2025-10-05",
    "2025-11-30",
]
_CLUSTERED_DATES = [
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
    "2025-07-03",
    "2025-07-04",
    "2025-07-09",
]
_INVALID_DATES = ["2025-2-30", "0000-1-1", "20250703", None]
_TIMESTAMPS = [
    "2025-07-01T00:00:00",
    "2025-07-31T23:59:59.999999",
    "2025-08-31T16:00:00",
    "2025-09-01T00:00:00",
]
_SEGMENTS = [None, "corporate", "personal", "corporate_invest", "personal_invest"]
_ACCOUNTS = ["A", "A", "A", "", "B", "ｂ", " b", "😀", "～"]
_MEMOS = [None, "", "", "ok", "ok", "x 削除済み"]
_MAX_DECIMAL = "999999999999.99999999"

_LEDGER = [
    *_random_rows(
        260,
        trade_date=_DATES,
        account_name=_ACCOUNTS,
        flow_type=["IN", "IN", "OUT", "OUT", "CF_IN", "CF_OUT", "CF", "in"],
        category_id=[None, None, 1, 2, 3, 4, 99],
        category_name=[None, "", "生活"],
        category2_name=[
            None,
            None,
            None,
            "",
            "食費",
            "月末残高",
            "資金移動",
            "前の資金移動",
        ],
        amount=[None, 0, -3, 2, 2, "0.00004999", _MAX_DECIMAL],
        currency=[
            "JPY",
            "JPY",
            "USD",
            "USDT",
            "EUR",
            "BTC",
            "ETH",
            "XBT",
            "usd",
            "ALL",
            "",
            " nt$",
            "TWD",
        ],
        rate=[None, 0, 1, 150, "157.5", "157.50000001", "1.00020004", _MAX_DECIMAL],
        jpy_amount=[
            None,
            0,
            -5,
            2,
            300,
            301,
            "301.0001",
            315,
            90_000,
            "123456789012345.6789",
        ],
        content=[None, "", "rent"],
        memo=_MEMOS,
        source=["csv", "manual"],
        segment=_SEGMENTS,
    ),
    *_random_rows(
        120,
        trade_date=_CLUSTERED_DATES,
        account_name=["A", "A", "A", "", *"BCDEFGHIJKLMNOPQRSTUVW"],
        flow_type=["CF_IN", "CF_OUT"],
        category2_name=["資金移動(送金)", "資金移動(受取)"],
        amount=[None, 5, 5, 5, 6],
        content=[None, "", "slip 1", "slip 1", "slip 2", "slip 3"],
        memo=_MEMOS,
    ),
    *_random_rows(
        120,
        trade_date=_DATES,
        account_name=["A", "A", "B"],
        flow_type=["IN", "OUT"],
        currency=["BTC", "BTC", "ETH"],
        amount=[0, "0.00000001", "0.3", 1, 1, 2, 7],
        jpy_amount=[None, -10, 0, 100, 700, 1000, 5_000_000],
        memo=_MEMOS,
    ),
    *_random_rows(
        30,
        trade_date=_DATES,
        flow_type=["CF_IN"],
        category2_name=["月末残高"],
        amount=[None, 1, 50],
        memo=_MEMOS,
    ),
]

_STAGED = _random_rows(
    150,
    source_file=["a.csv", "a.csv", "明細.csv", "a:1"],
    row_num=[1, 2, 3],
    trade_date=[
        "2025/7/3",
        "2025-07-03",
        "2025-6/30",
        "2025-1-1",
        "2030-1-1",
        *_INVALID_DATES,
    ],
    account_name=[None, "", "A"],
    flow_type=[None, "in", "OUT", "refund"],
    category_name=[None, "", "生活"],
    category2=[None, "", "食費"],
    amount=[None, 0, 100, "-12.25", "0.00000001", _MAX_DECIMAL],
    currency=[
        None,
        " ",
        "円",
        "yen",
        "u sd",
        f"USDT{WIDE_SPACE}",
        "nt$",
        "xbt",
        "BTC",
        "ETH",
        "EUR",
        "ZZZ",
    ],
    rate=[None, None, None, 0, 155],
    jpy_amount=[None, None, None, "0.00005", "9999999999999999.99999999"],
    content=[None, "", "a:b"],
    memo=[None, "", "ok"],
    segment=[None, "法人投資", "personal", "個人資産 "],
)
_STAGED += [{**row, "category2": "corrected"} for row in _STAGED[:20]]
_STAGED += [
    {
        "source_file": f"copy {file_index}",
        "row_num": line + 1,
        "content": f"line {line}" if line else None,
    }
    for file_index, lines in enumerate(
        [
            range(5),
            range(5),
            range(5),
            range(4),
            range(1, 5),
            range(6),
            range(1),
            range(1),
        ]
    )
    for line in lines
]


def _hash(staged_row: dict) -> str:
    fields = (value for name, value in staged_row.items() if name != "category2")
    return hashlib.md5(
        ":".join("" if value is None else str(value) for value in fields).encode()
    ).hexdigest()


# Simulate entries that were loaded from staged rows and later edited, so only the source hash still matches.
for _entry, _staged in zip(_LEDGER, _STAGED[:60]):
    _entry["source_hash"] = _hash(_staged)

_CSV_BODIES = [
    "",
    BOM,
    "\n\r\n",
    "date,amount\n",
    f'{BOM}日付,金額,通貨,内容\r\n2025/7/1,"¥1,200",usd,"a ""b"",\r\nc"\r\n\r\n2025/7/2,－１２．５円,,\\\r\n',
    f"\n date ,amount,amount,currency,Currency\n2025-07-01,1,,{WIDE_SPACE},eur\n   \n2025-13-01,1,▲500,btc,x\n,,,,",
    'memo\n""\n" "\n a \n',
    "date,amount,category2\n2025-07-01,5,first\n",
    "date,amount,category2\n2025-07-01,5,second\n",
    "date,amount\n2025-07-01,1e3\n2025-07-01,.5\n2025-07-01,1000000000000\n2025-07-01,0.000000005",
    "date,amount\n2025-07-01\n",
    "date,amount\n2025-07-01,1,2\n",
    'date,memo\n2025-07-01,"cut off',
    'date,memo\n2025-07-01,a"b"\n',
    'date,memo\n2025-07-01,"a"b\n',
]

_QUOTE_VALUES = [0.005, 0.008, 0.01, 1.25, 160, 0, -1, None, "1.5", True, [1]]
_CURRENCY_CODES = ["USD", "USD", "EUR", "JPY", "JPY", "TWD", "usd", "AAA", "BBB", "CCC"]
_JULY_1, _DAY = 1_751_328_000_000, 86_400_000
_TICK_TIMESTAMPS = [
    _JULY_1 - _DAY,
    _JULY_1 - 1,
    _JULY_1,
    _JULY_1 + 5,
    _JULY_1 + 30 * _DAY,
    _JULY_1 + 30 * _DAY + 1,
]


def _random_quotes() -> dict:
    return {_RNG.choice(_CURRENCY_CODES): _RNG.choice(_QUOTE_VALUES) for _ in range(6)}


def _random_tick() -> object:
    epoch_ms = _RNG.choice(
        [*_TICK_TIMESTAMPS, *_TICK_TIMESTAMPS, _JULY_1 + 100 * _DAY, -1, 0.5, "1", 1e30]
    )
    return _RNG.choice(
        [[epoch_ms, _RNG.choice(_QUOTE_VALUES)]] * 5
        + [[epoch_ms], [epoch_ms, 3, 4], None, {"0": 1}]
    )


def _random_payload(kind: str) -> dict:
    days = [
        "2025-07-01",
        "2025-07-15",
        "2025-07-31",
        "2025-06-24",
        "2025-02-30",
        "2025-7-2",
    ]
    bodies_by_kind = {
        "timeseries": {
            "rates": {
                day: _RNG.choice([_random_quotes(), _random_quotes(), None, [1]])
                for day in days
            }
        },
        "snapshot": {
            "rates": _random_quotes(),
            "success": _RNG.choice([True, True, None, 0, "false", False]),
        },
        "convert": {"result": _RNG.choice(_QUOTE_VALUES)},
        "chart": {"prices": [_random_tick() for _ in range(12)]},
    }
    body = json.dumps(bodies_by_kind.get(kind, {"rates": _random_quotes()}))
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        f"{body} x",
        body * 2,
        f"[{body}]",
        '{"rates":3,"prices":{}}',
    ]
    [request] = _random_rows(
        1,
        fetched_at=[*_TIMESTAMPS, "2025-11-10T19:10:00", "2025-11-10T19:10:01"],
        base=(
            ["EUR", "EUR", "EUR", "JPY", "USD", "AAA"]
            if kind == "snapshot"
            else ["JPY", "JPY", "JPY", "USD"]
        ),
        symbol=(
            ["bitcoin", "bitcoin", "ethereum", "other", None]
            if kind == "chart"
            else [None, "JPY", "USD", "GBP"]
        ),
        request_date=[
            "2025-06-30",
            "2025-07-01",
            "2025-07-31",
            "2025-07-31",
            "2025-10-31",
        ],
        http_status=[200] * 10 + [None, 500],
        body=[body] * 40 + [f" \n{body}\n"] + malformed_bodies,
    )
    return {"kind": kind, **request}


def _monthly_rate_rows(month: str, **rates_by_currency) -> list[dict]:
    return [
        {
            "currency": code,
            "month_start": month,
            "rate_month_avg": rate,
            "rate_ttm": rate and rate + 1,
        }
        for code, rate in rates_by_currency.items()
    ]


EDGE_CASE_TABLES = {
    "ledger": _LEDGER,
    "staged_rows": _STAGED,
    "statement_files": [
        {"body": body, "uploaded_at": _RNG.choice(_TIMESTAMPS)} for body in _CSV_BODIES
    ],
    "entry_requests": _log(
        "request_id",
        _random_rows(
            200,
            received_at=_TIMESTAMPS,
            trade_date=[
                *_DATES,
                f"2025-07-01{WIDE_SPACE}",
                "2025-7-1",
                "2025-02-30",
                "0000-01-01",
                "",
                None,
            ],
            account_name=["A", "A", " A\t", "B", "B", " ", None],
            flow_type=[
                "IN",
                " out ",
                "cf",
                "CashFlow",
                "キャッシュフロー",
                "CF_OUT",
                "refund",
                None,
            ],
            amount=[
                "2",
                "2.0",
                "+2",
                "2e0",
                ".5",
                "5.",
                _MAX_DECIMAL,
                "0",
                "-1",
                "1e-9",
                "1e12",
                "1,2",
                "１",
                "NaN",
                None,
            ],
            currency=[
                "JPY",
                "yen",
                "usd",
                "US$D",
                "xbt",
                "NT$",
                "NTD",
                "EUR",
                "円",
                None,
            ],
            rate=[None, None, None, None, "", "1.5", "-0.25", "0", "abc", _MAX_DECIMAL],
            memo=[None, " ", "ok"],
            segment=[None, "personal", " 法人投資", "Personal"],
        )
        + _random_rows(12, received_at=_TIMESTAMPS, amount=["7", "7.00", " 7"]),
    ),
    "entry_patches": _log(
        "patch_id",
        _random_rows(
            260,
            received_at=_TIMESTAMPS,
            entry_id=[None, 9999, *[1] * 12, *range(2, 30)],
            segment=[None] * 12 + ["", "personal", "個人資産"],
            category_name=[None] * 4 + ["", "new"],
            category2_name=[None] * 4 + ["", "資金移動"],
            amount=[None] * 8
            + [
                "",
                "",
                "3",
                "+0.000000005",
                "-4",
                _MAX_DECIMAL,
                "1e3",
                "999999999999.999999995",
            ],
            rate=[None] * 8 + ["", "", "0", "1.5", "1000000", " 2"],
            content=[None] * 6 + ["", "edited"],
            memo=[None] * 6 + ["", "削除済み"],
            flow_type=[None] * 4 + ["", "OUT", "out", "CF_OUT"],
            currency=[None] * 6 + ["", " xbt"],
            account=[None] * 6 + ["", " ", " B "],
            trade_date=[None] * 12 + ["", "2025-03-15", "2025-3-15"],
        )
        + [{}],
    ),
    "rate_payloads": _log(
        "payload_id",
        [
            _random_payload(kind)
            for kind in ["timeseries", "snapshot", "snapshot", "convert", "chart"] * 30
            + ["other"]
        ],
    ),
    "app_users": [
        {"name": "n", "email": "n@example.test", "role": role, "last_login": login}
        for role, login in [
            ("admin", _TIMESTAMPS[1]),
            (None, None),
            ("", _TIMESTAMPS[2]),
            ("viewer", "1969-12-31T23:59:59.5"),
        ]
    ],
    "user_changes": _log(
        "change_id",
        _random_rows(
            150,
            received_at=_TIMESTAMPS,
            op=["create", "create", "update", "update", "update", "delete", "merge"],
            user_id=[None, *[1] * 8, 2, *range(5, 20)],
            name=[None, "", "x", "y", "z"],
            email=[None, "", "x@example.test", "y@example.test", "Z@example.test"],
            role=[None, "", "admin"],
            mfa_enabled=[None, True, False],
            active=[None, True, False],
        ),
    ),
    "fx_monthly": [
        *_monthly_rate_rows("2024-12-01", USD=0, EUR=-1),
        *_monthly_rate_rows("2025-01-01", EUR=None, XBT=8_000_000, ETH=7),
        *_monthly_rate_rows(
            "2025-06-01", USD=140, EUR=150, eur=151, NTD=4, JPY=2, USDT=9
        ),
        *_monthly_rate_rows("2025-07-01", USD=150, EUR=0, GBP=190),
        *_monthly_rate_rows("2025-10-01", USD=None, TWD=5),
    ],
    "crypto_monthly": [
        {"symbol": "BTC", "usd_month_avg": "60000.00000001"},
        {"symbol": "ETH", "usd_month_avg": _MAX_DECIMAL},
        {"symbol": "ETH", "month_start": "2025-06-01", "usd_month_avg": 3000},
        {"symbol": "BTC", "month_start": "2025-06-01"},
        {"symbol": "BTC", "month_start": "2025-03-01", "usd_month_avg": 1},
        {"symbol": "doge", "usd_month_avg": 1},
    ],
    "currency_master": [
        {"code": None, "type": "crypto", "enabled": True},
        {"code": " ", "type": "fiat", "enabled": True},
        {"code": "yen", "type": "fiat", "enabled": True},
        {"code": f"usd{WIDE_SPACE}", "type": None, "enabled": None},
        {"code": "TWD", "type": "CRYPTO", "enabled": True},
        {"code": "AAA", "type": " crypto", "enabled": True},
        {"code": "AAA", "type": "Pegged_USD", "enabled": True},
        {"code": "EUR", "type": "crypto", "enabled": False},
        {"code": "BBB", "type": "fiat", "enabled": False},
    ],
    "entry_categories": [
        {"category_name": name} for name in ["食費", "資金移動", None, "食費"]
    ],
}
