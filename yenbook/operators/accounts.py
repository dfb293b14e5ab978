"""Reports per account. Accounts are identified by the exact ``account_name`` on their entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import trade_month
from yenbook.functions.entries import (
    has_flow,
    in_view,
    is_transfer,
    resolve_view,
    net_flow_value,
)
from yenbook.functions.numbers import yen_sum
from yenbook.functions.text import folded_name
from yenbook.operators.joins import lookup_join
from yenbook.operators.months import MonthFilter, fill_months, previous_month
from yenbook.operators.running import position, with_running_aggregates
from yenbook.schemas import YEN_TOTAL_TYPE
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import DOLLAR, VIEW_SEGMENTS, YEN


def _filter_reportable_entries(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.isnotnull("segment") & ~is_transfer())


def _view_metrics(view: str) -> Column:
    """Aggregate an account's metrics for one view. Spark computes aggregates shared between views only once."""
    segments = VIEW_SEGMENTS[view]
    conditions = [
        in_view(name) for name in ("corporate", "personal") if view in (name, "total")
    ]
    outflows = [F.sum(F.when(cond, F.col("outflow"))) for cond in conditions]
    counts = [F.count_if(F.col("segment") == segment) for segment in segments]
    most_frequent_index = F.array_position(F.array(*counts), F.greatest(*counts)).cast(
        "int"
    )
    return F.struct(
        F.lit(view).alias("view_name"),
        F.element_at(F.lit(list(segments)), most_frequent_index).alias("segment"),
        F.coalesce(sum(outflows), *outflows).cast(YEN_TOTAL_TYPE).alias("net_outflow"),
        sum(counts).alias("cnt"),
        F.array_max(
            F.array(*(F.max(F.when(cond, F.col("trade_date"))) for cond in conditions))
        ).alias("last_date"),
    )


def rank_accounts(
    ledger: DataFrame, month: str | None = None, view: str | None = None
) -> DataFrame:
    """Return each account's net flow per month and view, with its most frequent segment, entry count and last date.

    ``list_position`` ranks by net flow, descending. Accounts with no valued entries yet
    sort first so that they get noticed.
    """
    views = list(VIEW_SEGMENTS) if view is None else [resolve_view(view)]
    accounts = (
        _filter_reportable_entries(MonthFilter(month).entries(ledger))
        .withColumn(
            "outflow", F.when(has_flow("IN", "OUT"), -net_flow_value()).otherwise(0)
        )
        .groupBy(trade_month(), "account_name")
        .agg(F.array(*map(_view_metrics, views)).alias("views"))
        .select("month_start", "account_name", F.inline("views"))
        .filter(F.col("cnt") > 0)
    )
    ranked = with_running_aggregates(
        materialize(accounts),
        ["month_start", "view_name"],
        ["net_outflow", "account_name"],
        {"list_position": position()},
    )
    return ranked.select(
        "month_start",
        "view_name",
        "account_name",
        "segment",
        F.coalesce(F.negative("net_outflow"), F.lit(0))
        .cast(YEN_TOTAL_TYPE)
        .alias("total_jpy"),
        "cnt",
        "last_date",
        "list_position",
    )


def with_display_currency(
    report: DataFrame, fx_rates: DataFrame, currency: str = YEN
) -> DataFrame:
    """Add ``total_display``: ``total_jpy`` in dollars if requested and the month has a rate, otherwise in yen."""
    total_jpy = F.col("total_jpy").cast("double")
    if currency.strip() != DOLLAR:
        return report.withColumn("total_display", total_jpy)
    usd_rates = fx_rates.filter(F.col("currency") == DOLLAR).select(
        "month_start", "rate_month_avg"
    )
    total_display = F.coalesce(
        F.try_divide(total_jpy, "rate_month_avg"), total_jpy
    ).alias("total_display")
    return lookup_join(report, usd_rates, ["month_start"]).select(
        *report.columns, total_display
    )


def month_over_month(ledger: DataFrame) -> DataFrame:
    """Return each account's net flow and month-over-month change, for every month from its first entry to its last."""
    monthly = (
        _filter_reportable_entries(ledger)
        .groupBy("account_name", trade_month())
        .agg(yen_sum(net_flow_value()).alias("net_jpy"))
    )
    return (
        fill_months(monthly, ["account_name"])
        .fillna(0)
        .withColumn("prev_net_jpy", previous_month("net_jpy", ["account_name"]))
        .withColumn("diff_jpy", F.expr("net_jpy - prev_net_jpy").cast(YEN_TOTAL_TYPE))
    )


def name_variants(ledger: DataFrame) -> DataFrame:
    """Find account names that differ only in character width, case or spacing, each with the most frequent spelling."""
    name_counts = ledger.groupBy("account_name").agg(F.count("*").alias("entries"))
    names = materialize(
        name_counts.withColumn("folded_name", folded_name("account_name"))
    ).filter("folded_name != ''")
    most_frequent = F.min_by(
        "account_name", F.struct(F.negative("entries"), "account_name")
    )
    groups = names.groupBy("folded_name").agg(
        most_frequent.alias("preferred_name"), F.count("*").alias("variants")
    )
    variants = lookup_join(
        names, groups.filter(F.col("variants") > 1), ["folded_name"], "inner"
    )
    return variants.select("account_name", "folded_name", "preferred_name", "entries")
