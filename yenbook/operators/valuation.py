"""Value ledger entries in yen. ``rates`` is always the output of ``rate_tables.get_valuation_rates``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import in_months, month_of
from yenbook.functions.entries import has_flow, net_flow_value, on_dashboard
from yenbook.functions.numbers import to_jpy, yen_sum
from yenbook.operators.joins import first_per_key, last_per_key, lookup_join
from yenbook.operators.rate_tables import RATE_KEY
from yenbook.schemas import YEN_TOTAL_TYPE
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import DOLLAR, STABLECOINS, YEN


def with_month_rate(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each entry's ``month_start`` and its currency's ``jpy_rate`` in that month, or null.

    The yen rate is always 1, even for months missing from the rate tables.
    """
    with_month = entries.withColumn("month_start", month_of("trade_date"))
    with_rates = lookup_join(with_month, rates.drop("origin"), RATE_KEY)
    return with_rates.withColumn(
        "jpy_rate", F.when(F.col("currency") == YEN, 1).otherwise(F.col("jpy_rate"))
    )


def has_rate() -> Column:
    """Return whether ``jpy_rate`` is present and positive. Never null."""
    return F.coalesce(F.col("jpy_rate") > 0, F.lit(False))


def _apply_jpy_rate(
    entries: DataFrame, condition: Column, rate_only: bool = False
) -> DataFrame:
    values = {"rate": F.when(condition, F.col("jpy_rate")).otherwise(F.col("rate"))}
    if not rate_only:
        values["jpy_amount"] = F.when(
            condition, to_jpy("amount", "jpy_rate")
        ).otherwise(F.col("jpy_amount"))
    return entries.withColumns(values)


def revalue(
    ledger: DataFrame,
    rates: DataFrame,
    months: Collection[date] | None = None,
    rate_only: bool = False,
) -> DataFrame:
    """Revalue entries at their monthly rate and flag them ``revalued``. User-supplied rates are overwritten too.

    Entries outside ``months`` or without a positive rate are unchanged. ``rate_only`` preserves the yen
    values.
    """
    with_rates = with_month_rate(ledger, rates).withColumn(
        "revalued", has_rate() & in_months("trade_date", months)
    )
    return _apply_jpy_rate(with_rates, F.col("revalued"), rate_only).select(
        *ledger.columns, "revalued"
    )


def revaluation_summary(
    ledger: DataFrame, rates: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Return, per month and currency, the rate, entry count, count to revalue in ``months`` and total yen value."""
    totals = ledger.groupBy(month_of("trade_date").alias("trade_date"), "currency").agg(
        F.count("*").alias("entries"), yen_sum("jpy_amount").alias("total_jpy")
    )
    should_revalue = has_rate() & in_months("month_start", months)
    return with_month_rate(totals, rates).select(
        "month_start",
        "currency",
        F.col("jpy_rate").cast("double"),
        "entries",
        F.when(should_revalue, F.col("entries")).otherwise(0).alias("revalued"),
        F.col("total_jpy").cast("double"),
    )


def revaluation_impact(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute how a revaluation would change the dashboard's net flow, per month, segment and currency."""
    dashboard_entries = ledger.filter(
        has_flow("IN", "OUT") & on_dashboard()
    ).withColumn("stored", F.col("jpy_amount"))
    return (
        revalue(dashboard_entries, rates)
        .groupBy(month_of("trade_date").alias("month_start"), "segment", "currency")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~F.col("revalued")).alias("unrated"),
            F.count_if(~F.equal_null("jpy_amount", "stored")).alias("changed"),
            yen_sum(net_flow_value("stored")).alias("before_jpy"),
            yen_sum(net_flow_value("jpy_amount")).alias("after_jpy"),
        )
        .withColumn(
            "impact_jpy",
            (F.col("after_jpy") - F.col("before_jpy")).cast(YEN_TOTAL_TYPE),
        )
    )


def value_with_carried_rates(
    ledger: DataFrame, rates: DataFrame, max_age_months: int = 1
) -> DataFrame:
    """Value entries at their monthly rate, forward-filling missing rates for up to ``max_age_months``.

    ``rate_status`` is ``own``, ``carried`` or ``missing``; an entry without a rate keeps its stored values.
    """
    # Explode each rate over the months it can apply to, turning the as-of lookup into an equi-join.
    candidate_rates = (
        rates.filter(has_rate() & (F.col("currency") != YEN))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_age_months))))
        .select(
            "currency",
            F.add_months("month_start", "age").alias("month_start"),
            "age",
            "jpy_rate",
        )
    )
    with_rates = with_month_rate(
        ledger, first_per_key(candidate_rates, RATE_KEY, ["age"])
    )
    status = (
        F.when(~has_rate(), "missing")
        .when(F.col("age") > 0, "carried")
        .otherwise("own")
    )
    return _apply_jpy_rate(with_rates, has_rate()).select(
        *ledger.columns, status.alias("rate_status")
    )


def value_at_trade_day(
    ledger: DataFrame, daily_quotes: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Return the foreign-currency entries valued at the latest quote on or before the trade date.

    Adds ``quote_date``, ``day_rate`` and ``day_jpy``, which are null if there is no quote within ``max_age_days``.
    Stablecoins use the dollar's quotes.
    """
    effective_dates = F.sequence("quote_date", F.date_add("quote_date", max_age_days))
    candidate_quotes = daily_quotes.select(
        F.col("currency").alias("quoted_as"),
        F.explode(effective_dates).alias("trade_date"),
        "quote_date",
        (1 / F.col("quote")).alias("day_rate"),
    )
    join_keys = ["quoted_as", "trade_date"]
    currency = F.col("currency")
    foreign_entries = ledger.filter(currency != YEN).withColumn(
        "quoted_as", F.when(currency.isin(*STABLECOINS), DOLLAR).otherwise(currency)
    )
    return lookup_join(
        foreign_entries,
        materialize(last_per_key(candidate_quotes, join_keys, ["quote_date"])),
        join_keys,
    ).select(
        *ledger.columns,
        "quote_date",
        "day_rate",
        (F.col("amount") * F.col("day_rate")).alias("day_jpy")
    )
