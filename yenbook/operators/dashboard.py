"""Dashboard reports: net yen flow per month and view. These are flows, not running balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import format_month, parse_year, trade_month
from yenbook.functions.entries import (
    in_view,
    resolve_view,
    net_flow_value,
    on_dashboard,
)
from yenbook.functions.numbers import yen_sum
from yenbook.operators.months import (
    MonthFilter,
    fill_months,
    fill_years,
    filter_and_pad_months,
    previous_month,
)
from yenbook.schemas import YEN_TOTAL_TYPE
from yenbook.vocabulary import VIEW_SEGMENTS

SUMMARY_VIEWS = (*VIEW_SEGMENTS, "unassigned")

_TOTALS_TYPE = f"struct<now: {YEN_TOTAL_TYPE}, prev: {YEN_TOTAL_TYPE}>"
DOCUMENT_SCHEMA = {
    "month": "string",
    "rate_mode": "string",
    "by_view": f"struct<{', '.join(f'{view}: {_TOTALS_TYPE}' for view in SUMMARY_VIEWS)}>",
}


def _aggregate_net_flows(
    ledger: DataFrame, keep_null_memo: bool, include_unassigned: bool
) -> DataFrame:
    """Aggregate ``now_jpy`` per view and month in one pass, keeping months that have only excluded entries."""
    flows = ledger.withColumn(
        "flow",
        F.when(on_dashboard(keep_null_memo, include_unassigned), net_flow_value()),
    )
    monthly = flows.groupBy(trade_month()).agg(
        yen_sum("flow").alias("total"),
        yen_sum("flow", in_view("corporate")).alias("corporate"),
        yen_sum("flow", in_view("personal")).alias("personal"),
        yen_sum("flow", F.isnull("segment")).alias("unassigned"),
    )
    return monthly.unpivot("month_start", list(SUMMARY_VIEWS), "view_name", "now_jpy")


def summary(
    ledger: DataFrame,
    month: str | None = None,
    keep_null_memo: bool = False,
    include_unassigned: bool = False,
) -> DataFrame:
    """Return each view's current and previous-month net flow, for one ``YYYY-MM`` month or the ledger's date range.

    The ``unassigned`` view is 0 unless ``include_unassigned`` is set, which includes entries without a segment.
    """
    month_filter = MonthFilter(month)
    flows = _aggregate_net_flows(
        month_filter.with_month_before(ledger), keep_null_memo, include_unassigned
    )
    series = fill_months(flows, ["view_name"]).fillna(0)
    previous = previous_month("now_jpy", ["view_name"]).alias("prev_jpy")
    return month_filter.keep(
        series.select("month_start", "view_name", "now_jpy", previous)
    )


def yearly_series(
    ledger: DataFrame,
    year: int | str | None = None,
    view: str | None = None,
    keep_null_memo: bool = False,
    include_unassigned: bool = False,
) -> DataFrame:
    """Return twelve months of net flow per year and view, ordered by month. An unknown view falls back to ``total``."""
    entries = filter_and_pad_months(
        ledger, "trade_date", None if year is None else parse_year(year)
    )
    views = list(VIEW_SEGMENTS) if view is None else [resolve_view(view)]
    flows = _aggregate_net_flows(entries, keep_null_memo, include_unassigned).filter(
        F.col("view_name").isin(views)
    )
    return (
        fill_years(flows, ["view_name"])
        .fillna(0)
        .select(
            format_month("month_start").alias("year_month"),
            "view_name",
            F.col("now_jpy").alias("total_jpy"),
        )
        .orderBy("year_month", "view_name")
    )


def to_documents(monthly_summary: DataFrame) -> DataFrame:
    """Nest a ``summary`` into one document per month, following ``DOCUMENT_SCHEMA``."""
    totals = F.struct(F.col("now_jpy").alias("now"), F.col("prev_jpy").alias("prev"))
    view_cols = (
        F.max(F.when(F.col("view_name") == view, totals)).alias(view)
        for view in SUMMARY_VIEWS
    )
    by_month = monthly_summary.groupBy(format_month("month_start").alias("month"))
    return by_month.agg(
        F.lit("avg").alias("rate_mode"), F.struct(*view_cols).alias("by_view")
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Flatten dashboard documents into rows with columns such as ``corporate_prev``."""
    total_exprs = (
        f"by_view.{view}.{period} AS {view}_{period}"
        for view in SUMMARY_VIEWS
        for period in ("now", "prev")
    )
    return documents.selectExpr("month AS year_month", "rate_mode", *total_exprs)


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the net flow for each month and view in a later ``summary`` with its value in an earlier one."""
    baseline = before.selectExpr("month_start", "view_name", "now_jpy AS before_jpy")
    return after.join(baseline, ["month_start", "view_name"], "left").selectExpr(
        "month_start",
        "view_name",
        "double(coalesce(before_jpy, 0)) AS before_jpy",
        "double(now_jpy) AS after_jpy",
        "double(prev_jpy) AS prev_jpy",
    )
