"""Unit tests for the column functions."""

import random
import re
import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from yenbook.functions import codes, dates, numbers, text


def _apply(spark, column_fn, inputs, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"given {data_type}")
    return dict(df.select("given", column_fn("given")).collect())


def _decimals(cases: dict) -> dict:
    return {
        raw: None if expected is None else Decimal(expected)
        for raw, expected in cases.items()
    }


def test_lenient_number(spark):
    cases = {
        "¥1,234.50": "1234.5",
        "－１，２３４．５円": "-1234.5",
        "▲500": "500",
        "(500)": "500",
        "1e3": "13",
        "½": "12",
        "-0.000000005": "-0.00000001",
        ".5": None,
        "1.2.3": None,
        "5-": None,
        "abc": None,
        "1000000000000": None,
        None: None,
    }
    assert _apply(spark, numbers.lenient_number, cases) == _decimals(cases)


def test_lenient_number_matches_nfkc_normalization(spark):
    def parse_in_python(raw: str) -> Decimal | None:
        cleaned = re.sub(r"[^0-9.-]", "", unicodedata.normalize("NFKC", raw))
        return Decimal(cleaned) if re.fullmatch(r"-?\d+(\.\d+)?", cleaned) else None

    cases = [
        f"1{char}2"
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.decomposition(char)
    ]
    assert _apply(spark, numbers.lenient_number, cases) == {
        case: parse_in_python(case) for case in cases
    }


def test_strict_number(spark):
    valid = {
        "+5": "5",
        "1.5E2": "150",
        ".5": "0.5",
        "5.": "5",
        "5e-9": "1e-8",
        "1e-999999999": "0",
        "0e400": "0",
    }
    invalid = dict.fromkeys(
        [
            "1,200",
            "１２",
            "NaN",
            "Infinity",
            "0x10",
            "1d",
            "1e12",
            "1e2147483647",
            "5\n",
            "",
        ]
    )
    assert _apply(spark, numbers.strict_number, valid | invalid) == _decimals(
        valid | invalid
    )


def test_number_text(spark):
    cases = {
        Decimal(number): number
        for number in ["100", "0.5", "-12.25", "0", "0.00000001"]
    }
    assert _apply(spark, numbers.number_text, cases, "decimal(20,8)") == cases


def test_to_jpy_rounds_exact_product_once(spark):
    rng = random.Random(1)
    exact_context = Context(prec=60, rounding=ROUND_HALF_UP)

    def random_decimal() -> Decimal:
        return Decimal(
            rng.choice([1, -1]) * rng.randrange(10 ** rng.randint(1, 20))
        ).scaleb(-8)

    pairs = [
        (Decimal("0.00004999"), Decimal("1.00020004")),
        *((random_decimal(), random_decimal()) for _ in range(3000)),
    ]
    df = spark.createDataFrame(pairs, "amount decimal(20,8), rate decimal(20,8)")
    for amount, rate, value in df.withColumn(
        "value", numbers.to_jpy("amount", "rate")
    ).collect():
        product = exact_context.quantize(
            exact_context.multiply(amount, rate), Decimal("0.0001")
        )
        assert value == (product if abs(product) < 10**16 else None)


def test_to_whole_jpy_rounds_ties_toward_positive_infinity(spark):
    cases = {
        Decimal("2.5"): 3,
        Decimal("-2.5"): -2,
        Decimal("-2.50000001"): -3,
        Decimal("2.49999999"): 2,
    }
    assert (
        _apply(
            spark,
            lambda amount: numbers.to_whole_jpy(amount, F.lit(1)),
            cases,
            "decimal(20,8)",
        )
        == cases
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (codes.catalog_currency, ["TWD", "円", None, "BTC", "U SD"]),
        (codes.statement_currency, ["TWD", "JPY", "JPY", "BTC", "USD"]),
        (codes.typed_currency, ["NT", None, None, "BTC", "USD"]),
    ],
)
def test_currency_normalization(spark, rule, expected):
    inputs = ["NT$", "円", " ", "xbt", "u sd"]
    assert _apply(spark, rule, inputs) == dict(zip(inputs, expected))


def test_flow_and_segment_normalization(spark):
    flows = {"in": "IN", "CF": "CF_IN", "キャッシュフロー": "CF_IN", "refund": None}
    assert _apply(spark, codes.typed_flow, flows) == flows
    segments = {
        "法人投資": "corporate_invest",
        "personal": "personal",
        "Personal": None,
    }
    assert _apply(spark, codes.typed_segment, segments) == segments
    assert _apply(spark, codes.statement_segment, segments) == segments | {
        "personal": None
    }


def test_statement_date(spark):
    invalid = dict.fromkeys(
        [
            "20250703",
            "2025-07-03 10:00",
            "2025-2-30",
            "2025-07-03\n",
            "0000-1-1",
            "２０２５-1-1",
        ]
    )
    cases = {"2025/7/3": date(2025, 7, 3), "2024-02/29": date(2024, 2, 29), **invalid}
    assert _apply(spark, dates.statement_date, cases) == cases


def test_strip_matches_unicode_white_space_property(spark):
    chars_df = spark.createDataFrame(
        [(chr(code_point),) for code_point in range(0xD800)], "char string"
    )
    assert chars_df.filter(
        (text.strip("char") == "") != F.col("char").rlike(r"\p{IsWhite_Space}")
    ).isEmpty()


def test_utc_functions_ignore_session_time_zone_and_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = F.lit("2025-03-09T02:30:59Z").cast("timestamp")
    actual = (
        spark.range(1)
        .select(dates.format_utc_minute(timestamp), dates.utc_day(timestamp))
        .first()
    )
    assert actual == ("2025-03-09 02:30", date(2025, 3, 9))


def test_in_months_with_gaps(spark):
    months = [date(2025, 3, 1), date(2024, 12, 1), date(2025, 1, 1), date.min]
    days = [
        date.min,
        *(date(2024, 11, 25) + timedelta(offset) for offset in range(140)),
    ]
    actual = _apply(spark, lambda day: dates.in_months(day, months), days, "date")
    assert actual == {day: day.replace(day=1) in months for day in days}


@pytest.mark.parametrize(
    "month", ["", "2025", "2025-7", "2025-13", "2025-07-01", "２０２５-07", "0000-01"]
)
def test_parse_month_rejects_malformed_input(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dates.parse_month(month)


def test_open_months():
    around_new_year = [date(2024, 12, 1), date(2025, 1, 1)]
    tokyo_morning = datetime(2025, 2, 1, 4, 10, tzinfo=timezone(timedelta(hours=9)))
    assert dates.open_months(datetime(2025, 1, 15)) == around_new_year
    assert dates.open_months(tokyo_morning) == around_new_year
    assert dates.open_months(tokyo_morning, "last May") == around_new_year
    assert dates.open_months(tokyo_morning, "2024-05") == [date(2024, 5, 1)]
