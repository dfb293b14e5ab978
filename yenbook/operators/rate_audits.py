"""Audit stored monthly rates against all market observations for the same month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import month_of, utc_day
from yenbook.operators.running import group_total, running_sum, with_running_aggregates
from yenbook.sources.payloads import coin_ticks, fiat_quotes
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import COIN_SYMBOLS, DOLLAR, STABLECOINS, YEN

_MARKET_KEY = ("kind", "market", "month_start")


def audit_stored_rates(
    fx: DataFrame, crypto: DataFrame, payloads: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each stored rate with the count, range and exact median of its month's observations.

    ``status`` is the first match among ``no_rate``, ``unchecked`` (no observations), ``too_low`` or ``too_high``
    (outside the range by more than the tolerance) and ``ok``. Stablecoins are compared with USD observations.
    """
    stored = fx.selectExpr(
        "'fiat' AS kind",
        "currency AS code",
        "month_start",
        "rate_month_avg AS stored_rate",
    )
    stored = stored.union(
        crypto.selectExpr("'crypto'", "symbol", "month_start", "usd_month_avg")
    )
    market = F.when(F.col("code").isin(*STABLECOINS), DOLLAR).otherwise(F.col("code"))
    rate = F.col("stored_rate")
    status = (
        F.when(F.isnull(rate) | (rate <= 0), "no_rate")
        .when(F.col("observations") == 0, "unchecked")
        .when(rate < F.col("low_rate") * (1 - tolerance), "too_low")
        .when(rate > F.col("high_rate") * (1 + tolerance), "too_high")
        .otherwise("ok")
    )
    stats = _summarize_observations(
        _fiat_observations(payloads).union(_coin_observations(payloads))
    )
    joined = (
        stored.withColumn("market", market)
        .join(stats, list(_MARKET_KEY), "left")
        .fillna({"observations": 0})
    )
    return joined.select(
        *stored.columns, *stats.drop(*_MARKET_KEY).columns, status.alias("status")
    )


def _fiat_observations(payloads: DataFrame) -> DataFrame:
    """Derive yen-per-unit rates per payload and day, ignoring duplicates. The base currency's quote is 1."""
    base, quotes = F.col("base"), F.col("quotes")
    non_base_quotes = F.collect_set(
        F.when(F.col("currency") != base, F.struct("currency", "quote"))
    )
    all_quotes = F.array_append(
        non_base_quotes, F.struct(base.alias("currency"), F.lit(1.0).alias("quote"))
    )
    valid_quotes = fiat_quotes(payloads).filter("quote > 0")
    daily_quotes = valid_quotes.groupBy("payload_id", "base", "quote_date").agg(
        all_quotes.alias("quotes")
    )
    yen_quote = F.get(F.filter(quotes, lambda x: x["currency"] == YEN), 0)["quote"]
    legs = (
        daily_quotes.withColumn("yen", yen_quote)
        .filter("yen IS NOT NULL")
        .select("quote_date", "yen", F.inline(quotes))
    )
    return legs.select(
        F.lit("fiat"), "currency", month_of("quote_date"), F.expr("yen / quote")
    ).toDF(*_MARKET_KEY, "value")


def _coin_observations(payloads: DataFrame) -> DataFrame:
    """Return the USD price of each tick, ignoring duplicate payloads."""
    ticks = coin_ticks(payloads.filter(F.col("symbol").isin(*COIN_SYMBOLS))).filter(
        "usd_price > 0"
    )
    observations = ticks.select(
        "payload_id",
        "element_no",
        F.lit("crypto"),
        "symbol",
        month_of(utc_day("ts")),
        "usd_price",
    )
    return (
        observations.distinct()
        .drop("payload_id", "element_no")
        .toDF(*_MARKET_KEY, "value")
    )


def _summarize_observations(observations: DataFrame) -> DataFrame:
    """Compute the observation count, range and exact median per market and month.

    Fetches mostly overlap, so equal values are pre-aggregated. Ranking a large month is split across tasks.
    """
    counts = materialize(
        observations.groupBy(*_MARKET_KEY, "value").agg(F.count("*").alias("times"))
    )
    ranked = with_running_aggregates(
        counts,
        _MARKET_KEY,
        ["value"],
        {"so_far": running_sum("times"), "total": group_total("times")},
    )
    middle_value = F.when(
        F.expr("total BETWEEN 2 * (so_far - times) AND 2 * so_far"), F.col("value")
    )
    return ranked.groupBy(*_MARKET_KEY).agg(
        F.sum("times").alias("observations"),
        F.min("value").alias("low_rate"),
        F.avg(middle_value).alias("median_rate"),
        F.max("value").alias("high_rate"),
    )
