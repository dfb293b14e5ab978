"""Account balances over time, derived from ledger movements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import trade_month
from yenbook.functions.entries import (
    is_deleted,
    is_movement,
    is_stated_balance,
    signed_value,
)
from yenbook.operators.months import month_window, fill_months, month_span
from yenbook.operators.running import running_sum, with_running_aggregates
from yenbook.operators.valuation import has_rate, with_month_rate
from yenbook.schemas import AMOUNT_TOTAL_TYPE, YEN_TOTAL_TYPE
from yenbook.vocabulary import YEN

HOLDING_KEY = ("account_name", "currency")
BOOKING_ORDER = ("trade_date", "id")


def running_balances(ledger: DataFrame) -> DataFrame:
    """Return each movement with the running ``balance`` of its account and currency, starting from 0."""
    movements = ledger.filter(is_movement()).select(
        "id", *HOLDING_KEY, "trade_date", signed_value("amount").alias("signed_amount")
    )
    return with_running_aggregates(
        movements, HOLDING_KEY, BOOKING_ORDER, {"balance": running_sum("signed_amount")}
    )


def reconcile_balances(ledger: DataFrame) -> DataFrame:
    """Compare each day's last stated balance (by id) with the previous one plus the movements in between."""
    is_stated = is_stated_balance() & F.isnotnull("amount") & ~is_deleted()
    daily = ledger.groupBy(*HOLDING_KEY, "trade_date").agg(
        F.sum(F.when(is_movement(), signed_value("amount")).otherwise(0)).alias(
            "moved"
        ),
        F.max_by("amount", F.when(is_stated, F.col("id"))).alias("stated"),
    )
    # One row per day keeps the window partition bounded, even for the most active account.
    window = Window.partitionBy(*HOLDING_KEY).orderBy("trade_date")
    expected = F.lag("stated").over(window) + (
        F.col("moved") - F.lag("moved").over(window)
    )
    return (
        daily.withColumn("moved", F.sum("moved").over(window).cast(AMOUNT_TOTAL_TYPE))
        .filter(F.isnotnull("stated"))
        .withColumns(
            {
                "prev_date": F.lag("trade_date").over(window),
                "expected": expected.cast(AMOUNT_TOTAL_TYPE),
            }
        )
        .withColumn("difference", F.expr("stated - expected").cast(AMOUNT_TOTAL_TYPE))
        .drop("moved")
    )


def currency_exposure(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Return month-end holdings per foreign currency: units, book value and market value at that month's rate."""
    monthly_movements = (
        ledger.filter(is_movement() & (F.col("currency") != YEN))
        .groupBy("currency", trade_month())
        .agg(
            F.sum(signed_value("amount")).alias("units"),
            F.sum(signed_value("jpy_amount")).alias("booked_jpy"),
        )
    )
    _, last_month = month_span(ledger, "trade_date")
    cumulative_window = month_window(["currency"])
    holdings = (
        fill_months(monthly_movements, ["currency"], last=last_month)
        .fillna(0)
        .select(
            "currency",
            F.col("month_start").alias("trade_date"),
            F.sum("units")
            .over(cumulative_window)
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("units"),
            F.sum("booked_jpy")
            .over(cumulative_window)
            .cast(YEN_TOTAL_TYPE)
            .alias("booked_jpy"),
        )
    )
    market_value = F.when(has_rate(), F.expr("double(units) * double(jpy_rate)")).alias(
        "market_jpy"
    )
    return with_month_rate(holdings, rates).select(
        "currency", "month_start", "units", "booked_jpy", market_value
    )
