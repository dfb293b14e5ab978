"""Queries on quotes, rate tables and revaluation."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.functions.dates import in_months, open_months
from yenbook.jobs import rates as jobs
from yenbook.operators import quotes, rate_reports, valuation
from yenbook.operators.cross_rates import cross_rates
from yenbook.operators.rate_tables import forward_fill_rates, get_valuation_rates
from yenbook.schemas import RATE_TYPE
from yenbook.operators.rate_audits import audit_stored_rates
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table, read_tables
from yenbook.vocabulary import DEFAULT_PIVOT_SYMBOLS, PLACEHOLDER_USD_PRICES


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_payloads")


def _rates_as_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype == RATE_TYPE
        }
    )


def fx_quote_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily fiat quotes from the raw payloads to a long-format table and return it."""
    return jobs.extract_quotes(
        create_temp_store(spark, folder), _read_payloads(spark, folder)
    )


def coin_tick_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the USD price ticks from the raw chart payloads to a long-format table and return it."""
    return jobs.extract_ticks(
        create_temp_store(spark, folder), _read_payloads(spark, folder)
    )


def payload_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetch outcomes per payload kind and month. Failed fetches explain gaps in the rate tables."""
    return quotes.count_fetch_outcomes(_read_payloads(spark, folder))


def fx_average_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three monthly averaging methods for fiat rates."""
    return quotes.compare_average_methods(_read_payloads(spark, folder))


def fx_tiered_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency's monthly average rate from the highest-priority source that has data."""
    return quotes.tiered_averages(_read_payloads(spark, folder))


def fx_month_end_direct(
    spark: SparkSession, folder: str, as_of: date = date(2025, 11, 20)
) -> DataFrame:
    """Return each currency's direct yen quote at month end, as known on ``as_of``."""
    return quotes.direct_month_end_rates(_read_payloads(spark, folder), as_of)


def cross_rate_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Derive yen cross rates per month and currency from the shortest path through the snapshot quotes."""
    return cross_rates(_read_payloads(spark, folder))


def fx_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill monthly averages from daily time series and return the fiat table with each row's merge action."""
    return _rates_as_doubles(
        jobs.backfill_fx(
            create_temp_store(spark, folder, "fx_monthly"),
            _read_payloads(spark, folder),
        )
    )


def fx_backfill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested currency-months a backfill cannot fill, distinguishing failed fetches from empty ones."""
    store = create_temp_store(spark, folder, "fx_monthly")
    jobs.backfill_fx(store, _read_payloads(spark, folder))
    return store.read("backfill_gaps")


def fiat_month_end_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Derive month-end rates from euro snapshots and return the fiat table with each row's merge action."""
    store = create_temp_store(spark, folder, "fx_monthly")
    return _rates_as_doubles(
        jobs.sync_month_end_rates(store, _read_payloads(spark, folder))
    )


def crypto_average_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Average price ticks per month and return the crypto table with each row's tick count and merge action."""
    store = create_temp_store(spark, folder, "crypto_monthly")
    return _rates_as_doubles(
        jobs.sync_coin_prices(store, _read_payloads(spark, folder))
    )


def stablecoin_peg(spark: SparkSession, folder: str) -> DataFrame:
    """Peg the stablecoins to USD and return the fiat table with each row's merge action."""
    return jobs.peg_stablecoins(create_temp_store(spark, folder, "fx_monthly"))


def ledger_revalue(spark: SparkSession, folder: str) -> DataFrame:
    """Revalue all entries at the monthly rates and return the resulting stored values."""
    store = create_temp_store(spark, folder, "ledger", "fx_monthly", "crypto_monthly")
    jobs.revalue_ledger(store)
    return valuation.with_month_rate(
        store.read("ledger"), jobs.stored_rates(store)
    ).select(
        "id",
        "trade_date",
        "currency",
        "amount",
        "rate",
        "jpy_amount",
        valuation.has_rate().alias("revalued"),
    )


def rate_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full rate sync for all months and return the rate and value per month and currency."""
    store = create_temp_store(spark, folder, *jobs.SYNCED_TABLES)
    jobs.sync_rates(store, _read_payloads(spark, folder))
    return jobs.synced_totals(store)


def rate_sync_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full rate sync and report refreshed and unrefreshed currencies and revalued entries per month."""
    return jobs.sync_rates(
        create_temp_store(spark, folder, *jobs.SYNCED_TABLES),
        _read_payloads(spark, folder),
    )


def rate_sync_daily(
    spark: SparkSession,
    folder: str,
    run_time: datetime = datetime(2025, 11, 10, 19, 10, tzinfo=timezone.utc),
    month: str | None = None,
) -> DataFrame:
    """Run the scheduled sync of the open months and return the rate and value per month and currency."""
    store = create_temp_store(spark, folder, *jobs.SYNCED_TABLES)
    months = open_months(run_time, month)
    jobs.sync_open_months(store, _read_payloads(spark, folder), run_time, month)
    return jobs.synced_totals(store, months).withColumn(
        "is_open", in_months("month_start", months)
    )


def rate_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the nightly sync over all payloads and return every revision of each monthly rate."""
    return jobs.record_rate_revisions(
        create_temp_store(spark, folder), _read_payloads(spark, folder)
    )


def monthly_jpy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yen rate used for valuation, one row per currency and month."""
    return get_valuation_rates(
        *read_tables(spark, folder, "fx_monthly", "crypto_monthly")
    )


def rate_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fiat rates with one-month gaps forward-filled from the previous month."""
    return forward_fill_rates(read_table(spark, folder, "fx_monthly"))


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which currency-months have a usable rate and how many entries each gap affects."""
    return rate_reports.rate_coverage(
        read_table(spark, folder, "ledger"), monthly_jpy_rates(spark, folder)
    )


def stored_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stored monthly rate with all quotes ingested for its month to detect incorrect rates."""
    return audit_stored_rates(
        *read_tables(spark, folder, "fx_monthly", "crypto_monthly", "rate_payloads")
    )


def rate_pivot(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    symbols: str = DEFAULT_PIVOT_SYMBOLS,
) -> DataFrame:
    """Pivot monthly average rates into one column per selected currency."""
    return rate_reports.rate_pivot(
        read_table(spark, folder, "fx_monthly"), year, symbols
    )


def rate_sheet(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Return each month with the average rates of all currencies available for it."""
    return rate_reports.rate_sheet(read_table(spark, folder, "fx_monthly"), year)


def rate_matrix(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Return average and mid yen rates for the main fiat and crypto currencies, flagging placeholder prices."""
    fx, crypto = read_tables(spark, folder, "fx_monthly", "crypto_monthly")
    return rate_reports.rate_matrix(
        fx, crypto, year, placeholder_usd=PLACEHOLDER_USD_PRICES
    )


def revaluation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much revaluation would change the dashboard totals per month, segment and currency."""
    return valuation.revaluation_impact(
        read_table(spark, folder, "ledger"), monthly_jpy_rates(spark, folder)
    )


def carried_rate_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value each entry, falling back to the previous month's rate when its own month has none."""
    valued = valuation.value_with_carried_rates(
        read_table(spark, folder, "ledger"), monthly_jpy_rates(spark, folder)
    )
    return valued.select("id", "rate_status", "rate", "jpy_amount")


def trade_day_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value each foreign-currency entry at the latest daily quote as of its trade date, alongside its book value."""
    ledger, payloads = read_tables(spark, folder, "ledger", "rate_payloads")
    valued = valuation.value_at_trade_day(ledger, quotes.get_daily_yen_quotes(payloads))
    return valued.select(
        "id",
        "trade_date",
        "currency",
        "jpy_amount",
        "quote_date",
        "day_rate",
        "day_jpy",
    )
