"""Jobs that refresh the rate tables from provider responses and revalue the ledger."""

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import (
    as_utc,
    in_months,
    month_of,
    open_months,
    trade_month,
)
from yenbook.jobs.history import (
    filter_since_batch_start,
    filter_unseen,
    union_with_stored,
)
from yenbook.jobs.ledger_keys import keys_unchanged
from yenbook.operators import quotes, rate_tables
from yenbook.operators.currencies import currency_universe
from yenbook.operators.joins import lookup_join, materialize_deduplicated
from yenbook.operators.months import fill_months, filter_and_pad_months
from yenbook.operators.rate_reports import backfill_gaps
from yenbook.operators.rate_revisions import rate_revisions
from yenbook.operators.valuation import (
    has_rate,
    revaluation_summary,
    revalue,
    with_month_rate,
)
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.payloads import (
    QUOTE_KINDS,
    TICK_KIND,
    coin_ticks,
    parse_payloads,
    parsed_quotes,
    parsed_ticks,
)
from yenbook.sources.scratch import materialize, materialize_all
from yenbook.vocabulary import COIN_SYMBOLS, SOURCE_DAILY_AVERAGE, SOURCE_MONTH_END

Months = Collection[date] | None

# Tables used by a rate sync.
SYNCED_TABLES = ("ledger", "fx_monthly", "crypto_monthly", "currency_master")


def stored_rates(books: Books) -> DataFrame:
    """Return the yen rate per currency and month, derived from the stored rate tables."""
    return rate_tables.get_valuation_rates(
        books.read("fx_monthly"), books.read("crypto_monthly")
    )


def extract_quotes(books: Books, payloads: DataFrame) -> DataFrame:
    """Append daily fiat quotes to ``fx_quotes`` and return that table. Each payload is ingested only once."""
    columns = (
        "payload_id",
        "quote_date",
        "currency",
        "kind",
        "base",
        "quote",
        "quote > 0 AS is_positive",
    )
    fiat_payloads = payloads.filter(F.col("kind").isin(*QUOTE_KINDS))
    return _extract_payloads(
        books,
        fiat_payloads,
        "fx_quotes",
        lambda parsed: parsed_quotes(parsed).selectExpr(*columns),
    )


def extract_ticks(books: Books, payloads: DataFrame) -> DataFrame:
    """Append price ticks to ``coin_ticks`` and return that table. Each payload is ingested only once."""
    chart_payloads = payloads.filter(F.col("kind") == TICK_KIND)
    return _extract_payloads(
        books,
        chart_payloads,
        "coin_ticks",
        lambda parsed: parsed_ticks(parsed).drop("fetched_at"),
    )


def _extract_payloads(
    books: Books,
    payloads: DataFrame,
    table_name: str,
    flatten: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse new payloads without shuffling their bodies. One pass feeds both the target and quarantine tables."""
    parsed = materialize_deduplicated(
        parse_payloads(
            _filter_new_payloads(books, payloads, table_name, "rejected_payloads")
        ),
        "payload_id",
    )
    rejected = parsed.filter(F.isnotnull("reject_reason")).select(
        *payloads.columns, "reject_reason"
    )
    books.commit(
        **{table_name: Append(flatten(parsed))}, rejected_payloads=Append(rejected)
    )
    return books.read(table_name)


def backfill_fx(
    books: Books,
    payloads: DataFrame,
    months: Months = None,
    currencies: Collection[str] | None = None,
    method: str = "mean_of_inverse",
) -> DataFrame:
    """Upsert monthly averages of daily quotes. Returns the fiat table with each row's ``action``.

    ``backfill_gaps`` lists the requested rates that could not be computed, with the reason.
    """
    source_payloads = quotes.filter_payloads_for_method(payloads, method)
    rates = quotes.average_rates(source_payloads, method).filter(
        in_months("month_start", months)
    )
    rates = materialize(
        rates.filter(F.col("currency").isin(*currencies)) if currencies else rates
    )
    merged = rate_tables.merge_fx_rates(
        books.read("fx_monthly"), rates, SOURCE_DAILY_AVERAGE
    )
    gaps = backfill_gaps(source_payloads, rates, months, currencies)
    books.commit(fx_monthly=Replace(merged), backfill_gaps=Replace(gaps))
    return merged


def sync_month_end_rates(books: Books, payloads: DataFrame) -> DataFrame:
    """Upsert rates triangulated from month-end euro snapshots. Returns the fiat table with each row's ``action``.

    ``months_without_snapshot`` lists the months with no rates, from the first euro snapshot to the last.
    """
    rates = materialize(quotes.triangulated_rates(payloads))
    merged = rate_tables.merge_fx_rates(
        books.read("fx_monthly"), rates, SOURCE_MONTH_END
    )
    requested_months = payloads.filter(quotes.is_euro_snapshot()).select(
        "base", month_of("request_date").alias("month_start")
    )
    missing_months = (
        fill_months(requested_months.distinct(), ["base"])
        .join(rates, "month_start", "left_anti")
        .drop("base")
    )
    books.commit(
        fx_monthly=Replace(merged), months_without_snapshot=Replace(missing_months)
    )
    return merged


def sync_coin_prices(
    books: Books, payloads: DataFrame, full_last_day: bool = False
) -> DataFrame:
    """Upsert monthly mean coin prices. Returns the coin table with each row's ``ticks`` and ``action``.

    ``skipped_coins`` lists the coins that were fetched but have no ledger symbol.
    """
    prices = materialize(
        quotes.monthly_coin_prices(
            quotes.get_ledger_coin_ticks(payloads), full_last_day
        )
    )
    merged = rate_tables.merge_coin_prices(books.read("crypto_monthly"), prices)
    unmapped = payloads.filter(
        (F.col("kind") == TICK_KIND)
        & ~F.col("symbol").isin(*COIN_SYMBOLS).eqNullSafe(True)
    )
    skipped = unmapped.groupBy(F.col("symbol").alias("coin_id")).agg(
        F.count_distinct("payload_id").alias("payloads")
    )
    books.commit(crypto_monthly=Replace(merged), skipped_coins=Replace(skipped))
    return merged


def peg_stablecoins(
    books: Books, months: Months = None, mid_rate_only: bool = False
) -> DataFrame:
    """Copy USD rates to the stablecoins. Returns the fiat table with each row's ``action``."""
    pegged = rate_tables.peg_stablecoins(
        books.read("fx_monthly"), months, mid_rate_only
    )
    books.commit(fx_monthly=Replace(pegged))
    return pegged


def revalue_ledger(
    books: Books, months: Months = None, rate_only: bool = False
) -> DataFrame:
    """Revalue ledger entries in ``months`` (all by default). Returns ``revaluation_report`` with counts per month."""
    revalued = revalue(
        books.read("ledger", months), stored_rates(books), rate_only=rate_only
    )
    report = revalued.groupBy(trade_month()).agg(
        F.count("*").alias("entries"), F.count_if("revalued").alias("revalued")
    )
    with keys_unchanged(books):
        books.commit(
            ledger=Replace(revalued, months, regroup=False),
            revaluation_report=Replace(report),
        )
    return books.read("revaluation_report")


def sync_rates(
    books: Books,
    payloads: DataFrame,
    months: Months = None,
    step: CommitStep | None = None,
) -> DataFrame:
    """Refresh fiat rates and coin prices, peg stablecoins and revalue the ledger for ``months`` (all by default).

    A currency without usable data keeps its existing rate. Returns ``sync_report``, which lists per month the
    ``refreshed`` and ``not_refreshed`` currency codes and the number of entries ``revalued``.
    """
    with keys_unchanged(books):
        books.commit(
            step,
            **_build_changes_from_payloads(
                books, payloads, quotes.get_ledger_coin_ticks(payloads), months
            )
        )
    return books.read("sync_report")


def sync_open_months(
    books: Books, payloads: DataFrame, run_time: datetime, month: str | None = None
) -> DataFrame:
    """Run the scheduled sync for the previous and current month, using payloads fetched up to ``run_time``.

    A valid ``YYYY-MM`` month overrides those two months; a malformed one is ignored. A chart payload may contain
    ticks for any month, so each new one is parsed once into ``landed_ticks``, and only the target months are read.
    """
    is_fetched = F.col("fetched_at") <= F.lit(as_utc(run_time).isoformat()).cast(
        "timestamp"
    )
    months = open_months(run_time, month)
    fetched = payloads.filter(is_fetched)
    is_ledger_chart = (F.col("kind") == TICK_KIND) & F.col("symbol").isin(*COIN_SYMBOLS)
    new_charts = _filter_new_payloads(
        books, fetched.filter(is_ledger_chart), "parsed_charts"
    )
    new_ticks = materialize(quotes.with_tick_day(coin_ticks(new_charts)))
    ticks = union_with_stored(books, "landed_ticks", new_ticks, months).filter(
        is_fetched & in_months("tick_day", months)
    )
    changes = _build_changes_from_payloads(
        books, fetched, quotes.get_latest_ticks(ticks), months
    )
    with keys_unchanged(books):
        books.commit(
            landed_ticks=Append(new_ticks),
            parsed_charts=Append(new_charts.select("payload_id")),
            **changes
        )
    return books.read("sync_report")


def _filter_new_payloads(
    books: Books, payloads: DataFrame, *table_names: str
) -> DataFrame:
    """Return payloads not in any of the tables. Their earliest fetch time is pushed down to skip older bodies."""
    if not any(map(books.has, table_names)):
        return payloads
    new_payloads = materialize(
        filter_unseen(
            books,
            table_names,
            payloads.select("payload_id", "fetched_at"),
            "payload_id",
        )
    )
    return lookup_join(
        filter_since_batch_start(payloads, new_payloads, "fetched_at"),
        new_payloads.select("payload_id"),
        ["payload_id"],
        "left_semi",
    )


def _build_changes_from_payloads(
    books: Books, payloads: DataFrame, ticks: DataFrame, months: Months
) -> dict[str, Replace]:
    fiat_rates = quotes.triangulated_rates(
        payloads.filter(in_months("request_date", months))
    )
    return build_sync_changes(
        books, fiat_rates, quotes.monthly_coin_prices(ticks), months
    )


def record_rate_revisions(books: Books, payloads: DataFrame) -> DataFrame:
    """Write each rate's history of scheduled sync values to ``rate_revisions`` and return that table."""
    books.commit(rate_revisions=Replace(rate_revisions(payloads)))
    return books.read("rate_revisions")


def synced_totals(books: Books, months: Months = None) -> DataFrame:
    """Return the rate and value per month and currency. Assumes ``months`` have just been synced."""
    return revaluation_summary(books.read("ledger"), stored_rates(books), months)


def build_sync_changes(
    books: Books,
    fiat_rates: DataFrame,
    coin_prices: DataFrame,
    months: Months,
    crypto: DataFrame | None = None,
    ledger_currencies: DataFrame | None = None,
) -> dict[str, Replace]:
    """Build the table changes that apply new rates and prices for the currencies in use.

    ``crypto`` overrides the stored coin table as the merge target. If ``ledger_currencies`` (the distinct
    ``currency`` values of all entries) is provided, only the ledger partitions for ``months`` are read.
    """
    ledger = books.read("ledger", None if ledger_currencies is None else months)
    fx = books.read("fx_monthly")
    crypto = books.read("crypto_monthly") if crypto is None else crypto
    entry_counts, fiat_rates, coin_prices = materialize_all(
        ledger.groupBy(month_of("trade_date").alias("trade_date"), "currency").count(),
        fiat_rates.filter(in_months("month_start", months)),
        coin_prices.filter(
            in_months("month_start", months) & F.isnotnull("usd_month_avg")
        ),
    )
    used_currencies = entry_counts if ledger_currencies is None else ledger_currencies
    universe = materialize(
        currency_universe(used_currencies, fx, crypto, books.read("currency_master"))
    )
    fiat_rates = fiat_rates.join(
        universe, F.expr("currency = code AND kind = 'fiat'"), "left_semi"
    )
    coin_prices = coin_prices.join(
        universe, F.expr("symbol = code AND kind = 'crypto'"), "left_semi"
    )
    merged_fx = rate_tables.merge_fx_rates(fx, fiat_rates, SOURCE_MONTH_END).drop(
        "action"
    )
    fx, crypto = materialize_all(
        rate_tables.peg_stablecoins(merged_fx, months),
        rate_tables.merge_coin_prices(crypto, coin_prices),
    )
    rates = rate_tables.get_valuation_rates(fx, crypto)
    refreshed_keys = (
        fiat_rates.select(*rate_tables.RATE_KEY)
        .union(coin_prices.select(*rate_tables.PRICE_KEY))
        .union(fx.filter("action != 'kept'").select(*rate_tables.RATE_KEY))
    )
    return {
        "fx_monthly": Replace(fx),
        "crypto_monthly": Replace(crypto),
        "ledger": Replace(
            revalue(books.read("ledger", months), rates), months, regroup=False
        ),
        "sync_report": Replace(
            _build_sync_report(
                filter_and_pad_months(entry_counts, "trade_date", months),
                rates,
                refreshed_keys,
                universe,
            )
        ),
    }


def _build_sync_report(
    entry_counts: DataFrame,
    rates: DataFrame,
    refreshed_keys: DataFrame,
    universe: DataFrame,
) -> DataFrame:
    revalued = with_month_rate(entry_counts, rates).select(
        "month_start", F.when(has_rate(), F.col("count")).alias("entries")
    )
    return (
        revalued.unionByName(refreshed_keys, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            F.sort_array(F.collect_set("currency")).alias("refreshed"),
            F.zeroifnull(F.sum("entries")).alias("revalued"),
        )
        .withColumn(
            "needed", universe.agg(F.sort_array(F.collect_set("code"))).scalar()
        )
        .select(
            "month_start",
            "refreshed",
            F.array_except("needed", "refreshed").alias("not_refreshed"),
            "revalued",
        )
    )
