"""The dashboard and the other monthly reports. A filter argument of ``None`` selects all values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.jobs.exports import export_dashboard, export_entry_screen
from yenbook.operators import accounts, categories, dashboard, periods
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table, read_tables
from yenbook.vocabulary import ANY_CURRENCY, ANY_SEGMENT, DOLLAR


def dashboard_summary(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return net yen flow per month and view, alongside the previous month's value."""
    return dashboard.summary(read_table(spark, folder, "ledger"), month)


def dashboard_with_hidden_entries(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return the dashboard summary, including entries with a null memo or no segment."""
    return dashboard.summary(
        read_table(spark, folder, "ledger"),
        month,
        keep_null_memo=True,
        include_unassigned=True,
    )


def dashboard_monthly(
    spark: SparkSession, folder: str, year: int | None = None, view: str | None = None
) -> DataFrame:
    """Return twelve months of net yen flow per year and view, zero-filling empty months."""
    return dashboard.yearly_series(read_table(spark, folder, "ledger"), year, view)


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard as JSON documents, then read them back flattened to one row per month."""
    return dashboard.from_documents(
        export_dashboard(create_temp_store(spark, folder, "ledger"))
    )


def account_assets(
    spark: SparkSession, folder: str, month: str | None = None, view: str | None = None
) -> DataFrame:
    """Rank accounts by net flow per month and view, with totals in yen and dollars."""
    ledger, fx = read_tables(spark, folder, "ledger", "fx_monthly")
    ranked = accounts.rank_accounts(ledger, month, view)
    return accounts.with_display_currency(ranked, fx, DOLLAR).selectExpr(
        *ranked.drop("list_position").columns,
        "total_display AS total_usd",
        "list_position"
    )


def account_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's monthly net flow and month-over-month change, including inactive months."""
    return accounts.month_over_month(read_table(spark, folder, "ledger"))


def entry_listing(
    spark: SparkSession,
    folder: str,
    month: str | None = None,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """List each month's entries, numbered in date order."""
    return periods.list_entries(
        read_table(spark, folder, "ledger"), month, segment, currency, exclude_transfer
    )


def period_summary(
    spark: SparkSession,
    folder: str,
    month: str | None = None,
    segment: str | None = None,
    currency: str | None = None,
    exclude_transfer: bool = True,
) -> DataFrame:
    """Return monthly income, spending, net flow and change per segment and currency filter."""
    return periods.period_summary(
        read_table(spark, folder, "ledger"), month, segment, currency, exclude_transfer
    )


def entry_screen_export(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Export the entry screen as JSON, then read back each month's summary with its count of listed entries."""
    summaries, entries = export_entry_screen(
        create_temp_store(spark, folder, "ledger"), month
    )
    counts = entries.groupBy("month").agg(F.count("*").alias("listed_entries"))
    return (
        summaries.select("month", "summary.*")
        .join(counts, "month", "left")
        .fillna({"listed_entries": 0})
    )


def flow_breakdown(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return monthly yen volume per flow type and segment filter, with and without transfers."""
    return periods.flow_breakdown(read_table(spark, folder, "ledger"), month)


def gross_totals(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return gross yen volume per month and segment filter, with no entries excluded."""
    return periods.gross_totals(read_table(spark, folder, "ledger"), year)


def legacy_entry_listing(
    spark: SparkSession,
    folder: str,
    month: str | None = None,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """List each month's entries, numbered in date order, with category names looked up by ``category_id``."""
    ledger, category_lookup = read_tables(spark, folder, "ledger", "entry_categories")
    return categories.build_legacy_entry_screen(
        ledger, category_lookup, month, segment, currency, exclude_transfer
    )[0]


def legacy_category_report(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return monthly totals per category, with category names looked up by ``category_id``."""
    return categories.totals_by_category_id(
        *read_tables(spark, folder, "ledger", "entry_categories"), month
    )


def category_report_with_text_fallback(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return monthly totals per category, falling back to the entry's category text if its id has no match."""
    ledger, category_lookup = read_tables(spark, folder, "ledger", "entry_categories")
    return categories.totals_by_category_id(
        ledger, category_lookup, month, fall_back_to_text=True
    )


def category_path_totals(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return monthly income and spending per two-level category path."""
    return categories.totals_by_path(read_table(spark, folder, "ledger"), month)


def report_reconciliation(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Break down the monthly difference between the dashboard total and the entry screen total."""
    return periods.reconcile_reports(read_table(spark, folder, "ledger"), month)
