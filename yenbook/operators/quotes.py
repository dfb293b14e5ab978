"""Compute monthly rates from landed quotes and ticks.

The same days are fetched repeatedly, so every calculation first deduplicates to the most recently fetched
sample. This leaves at most one row per code and day or timestamp, regardless of the number of payloads.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import date_literal, month_of, utc_day
from yenbook.functions.numbers import mean_rate
from yenbook.operators.joins import first_per_key, last_per_key
from yenbook.operators.months import month_range
from yenbook.schemas import RATE_TYPE
from yenbook.sources.payloads import (
    FETCH_ORDER,
    QUOTE_KINDS,
    coin_ticks,
    fiat_quotes,
    payload_outcomes,
    snapshot_quotes,
)
from yenbook.vocabulary import COIN_SYMBOLS, EURO, YEN

TICK_ORDER = (*FETCH_ORDER, "element_no")


def _is_month_end(date_col: str) -> Column:
    return F.col(date_col) == F.last_day(date_col)


def _yen_per_unit() -> Column:
    return 1 / F.col("quote")


def get_daily_yen_quotes(
    payloads: DataFrame, kinds: tuple[str, ...] = ("timeseries",)
) -> DataFrame:
    """Return the latest positive quote per kind, foreign currency and day, in units per yen."""
    quotes = fiat_quotes(
        payloads.filter(F.col("kind").isin(*kinds) & (F.col("base") == YEN))
    )
    valid_quotes = quotes.filter(
        (F.col("quote") > 0) & (F.col("currency") != YEN)
    ).drop("base")
    latest_quotes = last_per_key(
        valid_quotes, ["kind", "currency", "quote_date"], FETCH_ORDER
    )
    return latest_quotes.select(
        "kind",
        "currency",
        month_of("quote_date").alias("month_start"),
        "quote_date",
        "quote",
    )


def _is_fixed_day() -> Column:
    return F.dayofmonth("quote_date").isin(1, 15) | _is_month_end("quote_date")


def compare_average_methods(payloads: DataFrame) -> DataFrame:
    """Average each month's time series with all three methods to show how much the results differ."""
    return (
        get_daily_yen_quotes(payloads)
        .groupBy("currency", "month_start")
        .agg(
            F.count("*").alias("days"),
            F.avg(_yen_per_unit()).alias("mean_of_inverse"),
            F.try_divide(F.lit(1), F.avg("quote")).alias("inverse_of_mean"),
            F.avg(F.when(_is_fixed_day(), _yen_per_unit())).alias("three_point"),
        )
    )


def tiered_averages(payloads: DataFrame) -> DataFrame:
    """Return each currency's monthly mean from the highest-priority source that has data.

    Tier 1 is the time series, tier 2 single conversions and tier 3 snapshots. Sources are never mixed.
    """
    tier = (
        F.array_position(F.lit(list(QUOTE_KINDS)), F.col("kind"))
        .cast("int")
        .alias("tier")
    )
    rates_by_tier = (
        get_daily_yen_quotes(payloads, QUOTE_KINDS)
        .groupBy("currency", "month_start", tier)
        .agg(F.count("*").alias("days"), F.avg(_yen_per_unit()).alias("jpy_rate"))
    )
    return first_per_key(rates_by_tier, ["currency", "month_start"], ["tier"])


def filter_payloads_for_method(payloads: DataFrame, method: str) -> DataFrame:
    """Return the payloads that ``average_rates`` uses for the given method."""
    kinds = QUOTE_KINDS if method == "tiered" else ("timeseries",)
    return payloads.filter(F.col("kind").isin(*kinds) & (F.col("base") == YEN))


def average_rates(payloads: DataFrame, method: str = "mean_of_inverse") -> DataFrame:
    """Compute each currency's monthly ``rate`` for storage, using ``tiered`` or a ``compare_average_methods`` method."""
    agg_exprs = {
        "mean_of_inverse": mean_rate(_yen_per_unit()),
        "inverse_of_mean": F.try_divide(F.lit(1), F.avg("quote")).try_cast(RATE_TYPE),
        "three_point": mean_rate(F.when(_is_fixed_day(), _yen_per_unit())),
    }
    if method == "tiered":
        rates = tiered_averages(payloads).withColumn(
            "rate", F.col("jpy_rate").try_cast(RATE_TYPE)
        )
    elif method in agg_exprs:
        rates = (
            get_daily_yen_quotes(payloads)
            .groupBy("currency", "month_start")
            .agg(agg_exprs[method].alias("rate"))
        )
    else:
        raise ValueError(
            f"the method must be tiered or one of {', '.join(agg_exprs)}, not {method!r}"
        )
    return rates.select("currency", "month_start", "rate").dropna()


def is_euro_snapshot() -> Column:
    """Return a predicate matching daily snapshot payloads with the euro as the base currency."""
    return (F.col("kind") == "snapshot") & (F.col("base") == EURO)


def month_end_ratios(payloads: DataFrame) -> DataFrame:
    """Compute the yen cross rate for each month-end euro snapshot and currency.

    ``ratio`` is yen per euro divided by units per euro, and ``rate`` is that value cast to ``RATE_TYPE``.
    """
    snapshots = snapshot_quotes(
        payloads.filter(is_euro_snapshot() & _is_month_end("request_date"))
    )
    legs = snapshots.select(
        *FETCH_ORDER,
        month_of("request_date").alias("month_start"),
        F.try_element_at("quotes", F.lit(YEN)).alias("yen"),
        F.explode("quotes").alias("currency", "quote"),
    ).filter((F.col("yen") > 0) & (F.col("quote") > 0) & (F.col("currency") != YEN))
    ratios = legs.select(
        "currency",
        "month_start",
        F.try_divide("yen", "quote").alias("ratio"),
        *FETCH_ORDER,
    )
    return ratios.withColumn("rate", F.col("ratio").try_cast(RATE_TYPE)).dropna(
        subset=["rate"]
    )


def triangulated_rates(payloads: DataFrame) -> DataFrame:
    """Return each currency's month-end ``rate`` from the most recently fetched snapshot that provides one."""
    return get_latest_rates(
        month_end_ratios(payloads).select(
            "currency", "month_start", "rate", *FETCH_ORDER
        )
    )


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the most recently fetched rate per currency and month."""
    return last_per_key(rates, ["currency", "month_start"], FETCH_ORDER)


def direct_month_end_rates(payloads: DataFrame, as_of: date) -> DataFrame:
    """Return each currency's direct month-end yen quote for every month up to ``as_of``.

    An incomplete month uses the previous month end. There is no fallback to any other day, so
    ``jpy_rate`` is null if the effective date has no valid quote.
    """
    direct_snapshots = payloads.filter(
        (F.col("kind") == "snapshot") & (F.col("symbol") == YEN)
    )
    as_of_date = date_literal(as_of)
    month = F.col("month_start")
    first_month = direct_snapshots.agg(month_of(F.min("request_date"))).scalar()
    effective_date = F.when(
        as_of_date < F.last_day(month), F.date_sub(month, 1)
    ).otherwise(F.last_day(month))
    month_spine = (
        direct_snapshots.select(
            F.explode(F.array("base", F.lit(YEN))).alias("currency")
        )
        .distinct()
        .withColumn("first_month", first_month)
        .select(
            "currency",
            F.explode(month_range("first_month", month_of(as_of_date))).alias(
                "month_start"
            ),
        )
        .withColumn("effective_date", effective_date)
    )
    quotes = fiat_quotes(direct_snapshots.filter(_is_month_end("request_date")))
    latest_quotes = (
        quotes.filter((F.col("currency") == YEN) & (F.col("quote") > 0))
        .groupBy(
            F.col("base").alias("currency"), F.col("quote_date").alias("effective_date")
        )
        .agg(F.max_by("quote", F.struct(*FETCH_ORDER)).alias("quote"))
    )
    jpy_rate = (
        F.when(F.col("currency") == YEN, 1.0)
        .otherwise(F.col("quote"))
        .alias("jpy_rate")
    )
    return month_spine.join(
        latest_quotes, ["currency", "effective_date"], "left"
    ).select(*month_spine.columns, jpy_rate)


def with_tick_day(ticks: DataFrame) -> DataFrame:
    """Add ``tick_day``, the UTC date that determines which month a tick is stored under."""
    return ticks.withColumn("tick_day", utc_day("ts"))


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by coin and timestamp, keeping the last one in the most recently fetched payload."""
    return last_per_key(ticks, ["coin_id", "ts"], TICK_ORDER)


def get_ledger_coin_ticks(payloads: DataFrame) -> DataFrame:
    """Return deduplicated ticks for the coins that have a ledger symbol."""
    return get_latest_ticks(
        coin_ticks(payloads.filter(F.col("symbol").isin(*COIN_SYMBOLS)))
    )


def ticks_by_month(ticks: DataFrame, full_last_day: bool = False) -> DataFrame:
    """Add ``month_start`` and drop ticks after the month's cutoff.

    The cutoff is 00:00 UTC on the last day, matching the provider request. ``full_last_day`` disables it.
    """
    ticks = ticks.withColumn("month_start", month_of(utc_day("ts")))
    cutoff = F.timestamp_seconds(
        F.unix_date(F.last_day("month_start")).cast("bigint") * 86400
    )
    return ticks if full_last_day else ticks.filter(F.col("ts") <= cutoff)


def monthly_coin_prices(ticks: DataFrame, full_last_day: bool = False) -> DataFrame:
    """Compute each coin's unweighted monthly mean USD price and tick count from ``ticks_by_month``.

    The price is null if the mean is 0 or too large to store.
    """
    monthly_means = (
        ticks_by_month(ticks, full_last_day)
        .groupBy("symbol", "month_start")
        .agg(mean_rate("usd_price").alias("usd_month_avg"), F.count("*").alias("ticks"))
    )
    return monthly_means.withColumn("usd_month_avg", F.nullifzero("usd_month_avg"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Compute OHLC and mean USD prices per coin and UTC day. Expects one tick per coin and timestamp."""
    return ticks.groupBy("coin_id", utc_day("ts").alias("tick_day")).agg(
        F.count("*").alias("ticks"),
        F.min_by("usd_price", "ts").alias("open_usd"),
        F.max("usd_price").alias("high_usd"),
        F.min("usd_price").alias("low_usd"),
        F.max_by("usd_price", "ts").alias("close_usd"),
        F.avg("usd_price").alias("mean_usd"),
    )


def count_fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Count fetches by kind, requested month and outcome."""
    month = month_of("request_date").alias("month_start")
    # Classify before deduplicating so that only these columns are shuffled, not the payload bodies.
    outcomes = (
        payload_outcomes(payloads)
        .select("payload_id", "kind", month, "outcome", "fetched_at")
        .distinct()
    )
    return outcomes.groupBy("kind", "month_start", "outcome").agg(
        F.count("*").alias("payloads"), F.max("fetched_at").alias("last_fetched_at")
    )
