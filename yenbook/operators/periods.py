"""Listings and monthly totals for the entry screen.

Unlike the dashboard, these reports include deleted entries and null memos, and their segment filter is an
exact match. A filter set to ``None`` produces one row for each of its possible values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import in_months, month_before, parse_year, trade_month
from yenbook.functions.entries import (
    has_flow,
    is_deleted,
    is_stated_balance,
    is_transfer,
    net_flow_value,
    matches_currency,
    matches_segment,
)
from yenbook.functions.numbers import yen_sum
from yenbook.operators.months import (
    MonthFilter,
    fill_months,
    fill_years,
    filter_and_pad_months,
    previous_month,
)
from yenbook.operators.running import position, with_running_aggregates
from yenbook.schemas import YEN_TOTAL_TYPE
from yenbook.session import get_shuffle_partitions
from yenbook.vocabulary import ANY_CURRENCY, ANY_SEGMENT, MONTH_END_BALANCE, SEGMENTS

_LISTING_ALIASES = {
    "trade_date": "date",
    "account_name": "account",
    "flow_type": "type",
}


def _is_income() -> Column:
    return has_flow("IN") | is_stated_balance()


def _expand_segment_filters(totals: DataFrame, segment: str | None) -> DataFrame:
    """Replicate aggregated rows for every segment filter, matching or not, so that each filter covers every month."""
    filters = [ANY_SEGMENT, *SEGMENTS] if segment is None else [segment]
    return totals.withColumn("segment_filter", F.explode(F.lit(filters)))


def list_entries(
    ledger: DataFrame,
    month: str | None = None,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """Return entries matching the filters, numbered within each month (``list_position``) by date, then id."""
    entries = MonthFilter(month).entries(ledger).drop("source", "source_hash")
    entries = entries.filter(matches_segment(segment) & matches_currency(currency))
    if exclude_transfer:
        entries = entries.filter(~is_transfer())
    return as_listing(entries)


def as_listing(entries: DataFrame) -> DataFrame:
    """Add ``month_start`` and ``list_position``, and rename columns for the entry screen."""
    numbered = with_running_aggregates(
        entries.select("*", trade_month()),
        ["month_start"],
        ["trade_date", "id"],
        {"list_position": position()},
    )
    return numbered.select(
        "month_start", "list_position", *entries.columns
    ).withColumnsRenamed(_LISTING_ALIASES)


def period_summary(
    ledger: DataFrame,
    month: str | None = None,
    segment: str | None = None,
    currency: str | None = None,
    exclude_transfer: bool = True,
) -> DataFrame:
    """Compute income, spending, net total and month-over-month change per segment and currency filter.

    Stated month-end balances count as income in their own month, but not in ``prev_total_jpy``.
    """
    month_filter = MonthFilter(month)
    filter_cols = ["segment_filter", "currency_filter"]
    amount = (
        F.when(~is_transfer(), F.col("jpy_amount"))
        if exclude_transfer
        else F.col("jpy_amount")
    )
    totals = (
        month_filter.with_month_before(ledger)
        .groupBy(trade_month(), "segment", "currency")
        .agg(
            yen_sum(amount, _is_income()).alias("in_jpy"),
            yen_sum(amount, has_flow("OUT")).alias("out_jpy"),
            yen_sum(net_flow_value(amount)).alias("net_jpy"),
        )
    )
    currency_filters = F.array_compact(
        F.array_distinct(F.array(F.lit(ANY_CURRENCY), "currency"))
    )
    matches_filters = matches_segment(F.col("segment_filter")) & matches_currency(
        F.col("currency_filter")
    )
    filtered = (
        _expand_segment_filters(totals, segment)
        .withColumn(
            "currency_filter",
            F.explode(currency_filters) if currency is None else F.lit(currency),
        )
        .groupBy("month_start", *filter_cols)
        .agg(
            *(
                yen_sum(name, matches_filters).alias(name)
                for name in ("in_jpy", "out_jpy", "net_jpy")
            )
        )
    )
    series = fill_months(
        _with_month_span(filtered), filter_cols, F.col("first"), F.col("last")
    ).fillna(0)
    report = series.select(
        "month_start",
        *filter_cols,
        "in_jpy",
        "out_jpy",
        F.expr("in_jpy - out_jpy").cast(YEN_TOTAL_TYPE).alias("total_jpy"),
        previous_month("net_jpy", filter_cols).alias("prev_total_jpy"),
    )
    return month_filter.keep(
        report.withColumn(
            "mom_diff_jpy", F.expr("total_jpy - prev_total_jpy").cast(YEN_TOTAL_TYPE)
        )
    )


def _with_month_span(totals: DataFrame) -> DataFrame:
    """Add the report's ``first`` and ``last`` month, without a second scan of the ledger.

    Currencies are free text with unbounded cardinality, so they are hashed into buckets. The all-currency totals,
    which cover every month, are replicated to each bucket.
    """
    num_buckets = get_shuffle_partitions(totals.sparkSession)
    hash_bucket = F.pmod(F.hash("currency_filter"), num_buckets)
    all_buckets = F.sequence(F.lit(0), F.lit(num_buckets - 1))
    target_buckets = F.when(
        F.col("currency_filter") == ANY_CURRENCY, all_buckets
    ).otherwise(F.array(hash_bucket))
    window = Window.partitionBy("segment_filter", "bucket")
    bounds = {
        "first": F.min("month_start").over(window),
        "last": F.max("month_start").over(window),
    }
    with_bounds = totals.withColumn("bucket", F.explode(target_buckets)).withColumns(
        bounds
    )
    return with_bounds.filter(F.col("bucket") == hash_bucket).drop("bucket")


def flow_breakdown(
    ledger: DataFrame,
    month: str | None = None,
    segment: str | None = None,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool | None = None,
) -> DataFrame:
    """Compute monthly unsigned yen totals for income, spending, cash-flow movements and all entries combined."""
    month_filter = MonthFilter(month)
    filter_cols = ["segment_filter", "exclude_transfer"]
    amount = F.when(matches_currency(currency), F.col("jpy_amount"))
    is_cash_flow = has_flow("CF_IN", "CF_OUT") & ~F.col("category2_name").eqNullSafe(
        MONTH_END_BALANCE
    )
    measures = {
        "in_jpy": _is_income(),
        "out_jpy": has_flow("OUT"),
        "cf_jpy": is_cash_flow,
        "total_jpy": None,
    }
    totals = (
        month_filter.with_month_before(ledger)
        .groupBy(trade_month(), "segment", is_transfer().alias("is_transfer"))
        .agg(
            *(
                yen_sum(amount, condition).alias(name)
                for name, condition in measures.items()
            )
        )
    )
    transfer_filters = [True, False] if exclude_transfer is None else [exclude_transfer]
    matches_filters = matches_segment(F.col("segment_filter")) & ~(
        F.col("exclude_transfer") & F.col("is_transfer")
    )
    filtered = (
        _expand_segment_filters(totals, segment)
        .withColumn("exclude_transfer", F.explode(F.lit(transfer_filters)))
        .groupBy("month_start", *filter_cols)
        .agg(*(yen_sum(name, matches_filters).alias(name) for name in measures))
    )
    return month_filter.keep(
        fill_months(filtered, filter_cols).fillna(0).select(*filtered.columns)
    )


def gross_totals(
    ledger: DataFrame, year: int | str | None = None, segment: str | None = None
) -> DataFrame:
    """Compute the unsigned sum of all entries and the previous month's sum, for all twelve months of each year."""
    months = None if year is None else parse_year(year)
    entries = filter_and_pad_months(
        ledger, "trade_date", months and [month_before(months[0]), *months]
    )
    totals = entries.groupBy(trade_month(), "segment").agg(
        yen_sum("jpy_amount").alias("gross_jpy")
    )
    filtered = (
        _expand_segment_filters(totals, segment)
        .groupBy("month_start", "segment_filter")
        .agg(
            yen_sum("gross_jpy", matches_segment(F.col("segment_filter"))).alias(
                "gross_jpy"
            )
        )
    )
    previous_gross = previous_month("gross_jpy", ["segment_filter"]).alias(
        "prev_gross_jpy"
    )
    series = (
        fill_years(filtered, ["segment_filter"])
        .fillna(0)
        .select(*filtered.columns, previous_gross)
    )
    return series.filter(in_months("month_start", months))


def reconcile_reports(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Reconcile the monthly dashboard and entry screen totals, breaking down the difference by cause."""
    cause = (
        F.when(F.isnull("segment"), "unassigned_jpy")
        .when(F.isnull("memo"), "null_memo_jpy")
        .when(is_deleted(), "deleted_jpy")
        .otherwise("dashboard_jpy")
    )
    causes = ("dashboard_jpy", "unassigned_jpy", "null_memo_jpy", "deleted_jpy")
    return (
        MonthFilter(month)
        .entries(ledger)
        .withColumns({"cause": cause, "flow": F.when(~is_transfer(), net_flow_value())})
        .groupBy(trade_month())
        .agg(
            *(yen_sum("flow", F.col("cause") == name).alias(name) for name in causes),
            yen_sum("jpy_amount", is_stated_balance()).alias("balances_jpy"),
        )
        .withColumn(
            "period_jpy",
            F.expr(" + ".join([*causes, "balances_jpy"])).cast(YEN_TOTAL_TYPE),
        )
    )


def control_totals(ledger: DataFrame) -> DataFrame:
    """Compute monthly control totals that must match between two copies of a ledger."""
    return ledger.groupBy(trade_month()).agg(
        F.count("*").alias("entries"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        yen_sum("jpy_amount").alias("total_jpy"),
        F.count_if(F.isnull("memo")).alias("null_memos"),
        F.count_if(F.col("memo") == "").alias("empty_memos"),
    )
