"""Reports on the monthly rate tables and their coverage gaps."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.codes import parse_symbols
from yenbook.functions.dates import (
    in_months,
    month_of,
    format_month,
    parse_year,
    trade_month,
)
from yenbook.operators.months import (
    month_window,
    fill_months,
    fill_years,
    month_span,
    filter_and_pad_months,
)
from yenbook.operators.rate_tables import RATE_KEY
from yenbook.operators.valuation import has_rate, with_month_rate
from yenbook.sources.payloads import payload_outcomes
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import (
    COINS,
    DEFAULT_MATRIX_SYMBOLS,
    DEFAULT_PIVOT_SYMBOLS,
    DOLLAR,
    YEN,
)


def _filter_to_year(fx: DataFrame, year: int | str | None) -> DataFrame:
    return filter_and_pad_months(
        fx, "month_start", None if year is None else parse_year(year)
    )


def _year_month() -> Column:
    return format_month("month_start").alias("year_month")


def rate_pivot(
    fx: DataFrame, year: int | str | None = None, symbols: str = DEFAULT_PIVOT_SYMBOLS
) -> DataFrame:
    """Pivot average rates into twelve rows per year and one column per code in the comma-separated ``symbols``.

    Matching is case-insensitive. If several case variants match, the highest rate is used.
    """
    codes = parse_symbols(symbols) or parse_symbols(DEFAULT_PIVOT_SYMBOLS)
    rate_array = F.array(
        *(
            F.max(F.when(F.upper("currency") == code, F.col("rate_month_avg")))
            for code in codes
        )
    )
    monthly_rates = fill_years(
        _filter_to_year(fx, year).groupBy("month_start").agg(rate_array.alias("cells")),
        [],
    )
    return monthly_rates.select(
        _year_month(),
        F.date_format("month_start", "M月").alias("month_label"),
        *(
            F.get("cells", index).alias(code.lower())
            for index, code in enumerate(codes)
        ),
    )


def rate_sheet(fx: DataFrame, year: int | str | None = None) -> DataFrame:
    """Return twelve rows per year, each listing the average rates of the currencies available that month."""
    rates = (
        _filter_to_year(fx, year)
        .groupBy("month_start", F.upper("currency").alias("currency"))
        .agg(F.max("rate_month_avg").alias("rate"))
        .groupBy("month_start")
        .agg(
            F.collect_list(
                F.when(F.isnotnull("currency"), F.struct("currency", "rate"))
            ).alias("rates")
        )
    )
    rate_array = F.coalesce(F.sort_array("rates"), F.array())
    return fill_years(rates, []).select(
        _year_month(), F.size(rate_array).alias("currencies"), rate_array.alias("rates")
    )


def wide_rate_sheet(fx: DataFrame, year: int | str | None = None) -> DataFrame:
    """Pivot the rate sheet to one column per currency."""
    exploded_rates = rate_sheet(fx, year).select("year_month", F.inline_outer("rates"))
    return (
        exploded_rates.groupBy("year_month").pivot("currency").max("rate").drop("null")
    )


def rate_matrix(
    fx: DataFrame,
    crypto: DataFrame,
    year: int | str | None = None,
    symbols: str = DEFAULT_MATRIX_SYMBOLS,
    mode: str | None = None,
    placeholder_usd: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return a wide table of fiat and coin rates in yen, with twelve rows per year and ``rate_mode``.

    Mode ``ttm`` uses the bank mid rate, any other string uses the average, and ``None`` returns both. A missing
    coin price stays null unless ``placeholder_usd`` provides a fallback, which is flagged in ``<coin>_placeholder``.
    """
    codes = parse_symbols(symbols) or parse_symbols(DEFAULT_MATRIX_SYMBOLS)
    modes = ["avg", "ttm"] if mode is None else ["ttm" if mode == "ttm" else "avg"]
    rate = F.when(F.col("rate_mode") == "ttm", F.col("rate_ttm")).otherwise(
        F.col("rate_month_avg")
    )
    rate_entry = F.when(
        F.col("currency").isin(DOLLAR, *codes), F.struct("currency", rate)
    )
    fiat = (
        _filter_to_year(fx, year)
        .withColumn("rate_mode", F.explode(F.lit(modes)))
        .groupBy("month_start", "rate_mode")
        .agg(F.map_from_entries(F.collect_list(rate_entry)).alias("fiat"))
    )
    prices = (
        crypto.filter(F.col("symbol").isin(*COINS))
        .groupBy("month_start")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("symbol", "usd_month_avg"))
            ).alias("prices")
        )
    )
    usd_rate = F.nullifzero(F.try_element_at("fiat", F.lit(DOLLAR))).cast("double")
    rate_cols, flag_cols = [], []
    for code in codes:
        if code not in COINS:
            rate_cols.append(F.try_element_at("fiat", F.lit(code)).alias(code.lower()))
            continue
        usd_price = F.try_element_at("prices", F.lit(code)).cast("double")
        jpy_price = usd_rate * F.coalesce(
            usd_price, F.lit((placeholder_usd or {}).get(code))
        )
        rate_cols.append(jpy_price.alias(code.lower()))
        flag_cols.append(
            (F.isnull(usd_price) & F.isnotnull(jpy_price)).alias(
                f"{code.lower()}_placeholder"
            )
        )
    monthly_rates = fill_years(fiat, ["rate_mode"]).join(prices, "month_start", "left")
    return monthly_rates.select(_year_month(), "rate_mode", *rate_cols, *flag_cols)


def rate_coverage(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Report rate availability and the entry count for each foreign currency and month in the ledger.

    ``gap_months`` is the number of consecutive months without a rate in the gap containing that month.
    """
    usage = (
        ledger.filter(F.col("currency") != YEN)
        .groupBy("currency", trade_month())
        .agg(F.count("*").alias("entries"))
    )
    month_spine = fill_months(
        usage, ["currency"], *month_span(ledger, "trade_date")
    ).fillna(0)
    gap_length = F.count_if(~F.col("has_rate")).over(
        Window.partitionBy("currency", "rated_so_far")
    )
    return (
        with_month_rate(
            month_spine.withColumnRenamed("month_start", "trade_date"), rates
        )
        .withColumn("has_rate", has_rate())
        .withColumn(
            "rated_so_far", F.count_if("has_rate").over(month_window(["currency"]))
        )
        .withColumn(
            "gap_months", F.when(F.col("has_rate"), 0).otherwise(gap_length).cast("int")
        )
        .select(*RATE_KEY, "has_rate", "entries", "gap_months")
    )


def backfill_gaps(
    requests: DataFrame,
    rates: DataFrame,
    months: Collection[date] | None = None,
    currencies: Collection[str] | None = None,
) -> DataFrame:
    """Return each requested currency-month pair that has no rate, with a ``reason``.

    Months and currencies are inferred from the payloads if omitted. The reason is ``no_samples`` if any response was
    usable, ``fetch_failed`` if none was, and ``not_fetched`` if no payload requested the pair. A payload without a
    symbol applies to all currencies. If no currencies are known, months are reported with a null currency.
    """
    outcomes = payload_outcomes(requests.filter(in_months("request_date", months)))
    fetches = outcomes.groupBy(
        F.col("symbol").alias("currency"), month_of("request_date").alias("month_start")
    )
    fetches = materialize(
        fetches.agg(
            F.bool_or(F.col("outcome").isin("ok", "no_samples")).alias("answered")
        )
    )
    known_codes = requests.selectExpr("symbol AS currency").union(
        rates.select("currency")
    )
    expected_codes = (
        F.lit(sorted(set(currencies)))
        if currencies
        else known_codes.agg(F.collect_set("currency")).scalar()
    )
    reason = "decode(greatest(answered, answered_for_all), true, 'no_samples', false, 'fetch_failed', 'not_fetched')"
    return (
        filter_and_pad_months(fetches, "month_start", months)
        .groupBy("month_start")
        .agg(
            F.bool_or(F.when(F.isnull("currency"), F.col("answered"))).alias(
                "answered_for_all"
            )
        )
        .withColumn("wanted", expected_codes)
        .withColumn("currency", F.explode_outer("wanted"))
        .join(rates, list(RATE_KEY), "left_anti")
        .join(fetches, list(RATE_KEY), "left")
        .selectExpr(*RATE_KEY, f"{reason} AS reason")
    )
