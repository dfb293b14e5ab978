"""Command-line interface: ``yenbook <command> <books> [arguments]``.

Each command is a function that takes the table store first. Its other parameters become CLI arguments:
positional if they have no default, options otherwise.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from yenbook.functions.codes import parse_symbols
from yenbook.functions.dates import month_before, parse_month, parse_year
from yenbook.jobs import closing, entries, exports, models, rates, statements, users
from yenbook.jobs.ledger_keys import LedgerKeys, audit_keys, keys_unchanged
from yenbook.operators import (
    accounts,
    audits,
    balances,
    categories,
    coin_costs,
    dashboard,
    periods,
    rate_reports,
    transfers,
    upload_checks,
    valuation,
)
from yenbook.operators import users as user_table
from yenbook.operators.rate_audits import audit_stored_rates
from yenbook.operators.statements import import_audit_totals, preview_staging
from yenbook.session import build_session
from yenbook.sources.books import Books
from yenbook.sources.inbox import read_statement_folder, stream_statement_folder
from yenbook.sources.tables import declared, read_table, read_tables
from yenbook.streaming import bookings, feeds
from yenbook.streaming import rates as rate_streams
from yenbook.vocabulary import (
    ANY_CURRENCY,
    ANY_SEGMENT,
    DEFAULT_MATRIX_SYMBOLS,
    DEFAULT_PIVOT_SYMBOLS,
    PLACEHOLDER_USD_PRICES,
    YEN,
)

Command = Callable[..., DataFrame | None]

_COMMANDS: dict[str, Command] = {}

_STREAMS = {
    "statement_files": bookings.book_uploads,
    "entry_requests": bookings.book_requests,
    "entry_patches": bookings.book_patches,
    "rate_payloads": rate_streams.sync_rates,
}

_UPLOAD_CHECKS = {
    "rejections": upload_checks.upload_rejections,
    "headers": upload_checks.header_usage,
    "numbers": upload_checks.misread_numbers,
    "review": upload_checks.review_uploads,
}

_LEDGER_REPORTS = {
    "account-changes": accounts.month_over_month,
    "account-groups": transfers.account_groups,
    "balance-checks": balances.reconcile_balances,
    "category-totals": categories.totals_by_path,
    "double-bookings": audits.double_bookings,
    "fifo-costs": coin_costs.fifo_costs,
    "flows": periods.flow_breakdown,
    "gross-totals": periods.gross_totals,
    "moving-average-costs": coin_costs.moving_average_costs,
    "name-variants": accounts.name_variants,
    "outliers": audits.amount_outliers,
    "reconciliation": periods.reconcile_reports,
    "running-balances": balances.running_balances,
    "transfers": transfers.match_transfers,
}

_VALUATION_REPORTS = {
    "audit": audits.audit_valuations,
    "coverage": rate_reports.rate_coverage,
    "exposure": balances.currency_exposure,
    "impact": valuation.revaluation_impact,
}


def _command(function: Command) -> Command:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _get_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


def _read_input(books: Books, path: str, name: str) -> DataFrame:
    return declared(books.spark.read.parquet(path), name)


def _read_uploads(books: Books, path: str, parquet: bool) -> DataFrame:
    return (
        _read_input(books, path, "statement_files")
        if parquet
        else read_statement_folder(books.spark, path)
    )


def _inbox_stream(
    books: Books, inbox: str, files_per_batch: int, quiet_seconds: int, stage_only: bool
) -> DataStreamWriter:
    options = {"files_per_batch": files_per_batch, "quiet_seconds": quiet_seconds}
    uploads_df = stream_statement_folder(
        books.spark, inbox, f"{books.root}/streams/inbox_log", **options
    )
    return (bookings.stage_arrivals if stage_only else bookings.book_uploads)(
        books, uploads_df, name="inbox"
    )


def _months(months_csv: str) -> list[date] | None:
    return (
        [parse_month(month) for month in months_csv.split(",")] if months_csv else None
    )


def _read_month_and_previous(books: Books, month: str) -> DataFrame:
    return books.read("ledger", [month_before(parse_month(month)), parse_month(month)])


@_command
def init(
    books: Books,
    tables: str,
    adopt: str = "fx_monthly,crypto_monthly,currency_master,app_users",
) -> DataFrame:
    """Initialize the store from an input directory: partition its ledger by month and register the listed tables."""
    books.adopt(tables, *filter(None, adopt.split(",")))
    return entries.publish_ledger(
        books, read_table(books.spark, tables, "ledger")
    ).orderBy("month_start")


@_command
def check_uploads(
    books: Books, uploads: str, check: str = "rejections", parquet: bool = False
) -> DataFrame:
    """Validate uploads before staging: report rejections, headers, misparsed numbers or a per-upload summary."""
    return _get_choice(_UPLOAD_CHECKS, check)(_read_uploads(books, uploads, parquet))


@_command
def stage(books: Books, uploads: str, parquet: bool = False) -> DataFrame:
    """Stage a directory of CSV statements or a Parquet table of uploads."""
    statements.stage_uploads(books, _read_uploads(books, uploads, parquet))
    return books.read("staged_uploads")


@_command
def audit(books: Books, per_file: bool = True) -> DataFrame:
    """Report row counts for a dry run of committing the staged rows."""
    counts_df = statements.audit_staging(books)
    return counts_df if per_file else import_audit_totals(counts_df)


@_command
def already_loaded(books: Books) -> DataFrame:
    """List staged rows that already exist in the ledger, with their matching entries."""
    return statements.already_loaded(books)


@_command
def overwrites(books: Books) -> DataFrame:
    """List the stored values that committing the staged rows would change, and the edits that would be lost."""
    return statements.preview_overwrites(books)


@_command
def preview(books: Books, rows_per_file: int = 3) -> DataFrame:
    """Show the first staged rows of each file, with their hashes."""
    return preview_staging(books.read("staged_rows"), rows_per_file).orderBy(
        "source_file", "list_position"
    )


@_command
def commit(books: Books) -> DataFrame:
    """Commit the staged rows into the ledger."""
    statements.commit_staging(books)
    return books.read("commit_report")


@_command
def load_uploads(books: Books, uploads: str, parquet: bool = False) -> DataFrame:
    """Load a directory of CSV statements or a Parquet table of uploads directly into the ledger."""
    return statements.load_uploads(books, _read_uploads(books, uploads, parquet))


@_command
def migrate_staging(books: Books, generations: str) -> DataFrame:
    """Migrate a comma-separated list of Parquet tables with legacy schemas into staging."""
    return statements.migrate_staging(books, generations.split(","))


@_command
def load_requests(books: Books, requests: str) -> DataFrame:
    """Load a Parquet table of manual entry requests into the ledger."""
    return entries.load_requests(books, _read_input(books, requests, "entry_requests"))


@_command
def patch(books: Books, patches: str, clearing: bool = False) -> DataFrame:
    """Apply a Parquet table of entry patches to the ledger."""
    return entries.apply_patches(
        books, _read_input(books, patches, "entry_patches"), clearing
    )


@_command
def backfill_category(
    books: Books, month: str, flow: str, category_id: int
) -> DataFrame:
    """Backfill the category of uncategorized entries for the given month and flow type."""
    return entries.backfill_category(books, month, flow, category_id)


@_command
def change_users(books: Books, changes: str) -> DataFrame:
    """Apply a Parquet table of user changes."""
    return users.apply_user_changes(
        books, _read_input(books, changes, "user_changes")
    ).orderBy("id")


@_command
def sync(
    books: Books,
    payloads: str,
    run_time: str = "",
    month: str = "",
    all_months: bool = False,
) -> DataFrame:
    """Refresh rates and revalue one month, all months, or the months open at an ISO run time (default: now)."""
    payloads_df = _read_input(books, payloads, "rate_payloads")
    if all_months:
        return rates.sync_rates(books, payloads_df)
    run_at = (
        datetime.fromisoformat(run_time) if run_time else datetime.now(timezone.utc)
    )
    return rates.sync_open_months(books, payloads_df, run_at, month)


@_command
def backfill_fx(
    books: Books,
    payloads: str,
    months: str = "",
    currencies: str = "",
    method: str = "mean_of_inverse",
) -> DataFrame:
    """Backfill monthly average rates and report gaps. Optionally filter by comma-separated months and currencies."""
    payloads_df = _read_input(books, payloads, "rate_payloads")
    rates.backfill_fx(
        books, payloads_df, _months(months), parse_symbols(currencies), method
    )
    return books.read("backfill_gaps")


@_command
def rate_revisions(books: Books, payloads: str) -> DataFrame:
    """Store the revision history of each monthly rate across nightly syncs."""
    return rates.record_rate_revisions(
        books, _read_input(books, payloads, "rate_payloads")
    )


@_command
def audit_rates(books: Books, payloads: str) -> DataFrame:
    """Validate each stored monthly rate against all ingested quotes for its month."""
    payloads_df = _read_input(books, payloads, "rate_payloads")
    return audit_stored_rates(
        books.read("fx_monthly"), books.read("crypto_monthly"), payloads_df
    )


@_command
def revalue(books: Books, months: str = "", rate_only: bool = False) -> DataFrame:
    """Revalue a comma-separated list of months (default: all) using the stored rates."""
    return rates.revalue_ledger(books, _months(months), rate_only).orderBy(
        "month_start"
    )


@_command
def close(books: Books, name: str, tables: str) -> DataFrame:
    """Run or resume the named accounting close from a directory of patches, manual entries and rate payloads."""
    input_dfs = read_tables(
        books.spark, tables, "entry_patches", "entry_requests", "rate_payloads"
    )
    return closing.close_books(books, name, *input_dfs).orderBy(
        "month_start", "view_name"
    )


@_command
def catch_up(
    books: Books, table: str, folder: str, files_per_batch: int = 1000
) -> None:
    """Process new Parquet files for statement_files, entry_requests, entry_patches or rate_payloads."""
    build_writer = _get_choice(_STREAMS, table)
    feeds.catch_up(
        build_writer(
            books, feeds.read_feed(books.spark, folder, table, files_per_batch)
        )
    )


@_command
def catch_up_statements(
    books: Books,
    inbox: str,
    files_per_batch: int = 1000,
    stage_only: bool = False,
    quiet_seconds: int = 0,
) -> None:
    """Load, or only stage, the CSV statements added to a directory since the last run."""
    feeds.catch_up(
        _inbox_stream(books, inbox, files_per_batch, quiet_seconds, stage_only)
    )


@_command
def watch_statements(
    books: Books,
    inbox: str,
    seconds: int = 60,
    files_per_batch: int = 1000,
    stage_only: bool = False,
    quiet_seconds: int = 0,
) -> None:
    """Like catch-up-statements, but look for new files every so many seconds, until stopped."""
    writer = _inbox_stream(books, inbox, files_per_batch, quiet_seconds, stage_only)
    writer.trigger(processingTime=f"{seconds} seconds").start().awaitTermination()


@_command
def compact(books: Books, table: str, months: str = "") -> DataFrame:
    """Compact a table, or a comma-separated list of monthly ledger partitions, into fewer files."""
    with keys_unchanged(books):
        books.compact(table, _months(months))
    return books.read(table, _months(months)).selectExpr("count(*) AS rows")


@_command
def check_keys(books: Books) -> DataFrame:
    """Count each month's entries and how many of them are covered by the ledger key index."""
    return audit_keys(books).orderBy("month_start")


@_command
def folders(books: Books, table: str) -> None:
    """Print the current data directories of a table, such as an export, one per line."""
    for folder in books.folders(table):
        print(folder)


@_command
def retired(books: Books) -> None:
    """Print the directories that the store no longer references, one per line. Nothing is deleted."""
    for folder in books.retired_folders() + LedgerKeys(books).retired_folders():
        print(folder)


@_command
def export(books: Books, folder: str = "") -> DataFrame:
    """Export the dashboard as JSON documents to dashboard.json in a directory (default: the store's exports)."""
    return exports.export_dashboard(books, folder).orderBy("month")


@_command
def export_screen(
    books: Books,
    month: str,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """Export a month's entries and their summary as JSON Lines, and show the summary."""
    summary_df, _ = exports.export_entry_screen(
        books, month, segment, currency, exclude_transfer
    )
    return summary_df


@_command
def summary(books: Books, month: str) -> DataFrame:
    """Report a month's net flow per view, compared with the previous month."""
    return dashboard.summary(_read_month_and_previous(books, month), month)


@_command
def series(books: Books, year: str, view: str = "total") -> DataFrame:
    """Report monthly net flow for a year."""
    return dashboard.yearly_series(books.read("ledger", parse_year(year)), year, view)


@_command
def assets(
    books: Books, month: str, view: str = "total", currency: str = YEN
) -> DataFrame:
    """Report a month's accounts, ranked by net flow."""
    ranked_df = accounts.rank_accounts(
        books.read("ledger", _months(month)), month, view
    )
    return accounts.with_display_currency(
        ranked_df, books.read("fx_monthly"), currency
    ).orderBy("list_position")


@_command
def listing(
    books: Books,
    month: str,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """List a month's entries in date order."""
    ledger_df = books.read("ledger", _months(month))
    return periods.list_entries(
        ledger_df, month, segment, currency, exclude_transfer
    ).orderBy("list_position")


@_command
def older_listing(
    books: Books,
    month: str,
    names: str,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
    fall_back_to_text: bool = False,
    sums: bool = False,
) -> DataFrame:
    """Report a month's entries or their totals, resolving category names from a Parquet lookup table."""
    input_dfs = books.read("ledger", _months(month)), _read_input(
        books, names, "entry_categories"
    )
    entries_df, totals_df = categories.build_legacy_entry_screen(
        *input_dfs, month, segment, currency, exclude_transfer, fall_back_to_text
    )
    return totals_df if sums else entries_df.orderBy("list_position")


@_command
def period(
    books: Books,
    month: str,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> DataFrame:
    """Report a month's income, spending and change from the previous month."""
    return periods.period_summary(
        _read_month_and_previous(books, month),
        month,
        segment,
        currency,
        exclude_transfer,
    )


@_command
def rate_pivot(
    books: Books, year: str, symbols: str = DEFAULT_PIVOT_SYMBOLS
) -> DataFrame:
    """Report a year's monthly average rates for a comma-separated list of currencies."""
    return rate_reports.rate_pivot(books.read("fx_monthly"), year, symbols).orderBy(
        "year_month"
    )


@_command
def rate_sheet(books: Books, year: str) -> DataFrame:
    """Report a year's monthly average rates with one column per available currency."""
    return rate_reports.wide_rate_sheet(books.read("fx_monthly"), year).orderBy(
        "year_month"
    )


@_command
def rate_matrix(
    books: Books,
    year: str,
    symbols: str = DEFAULT_MATRIX_SYMBOLS,
    mode: str = "avg",
    placeholders: bool = False,
) -> DataFrame:
    """Report a year's fiat and crypto rates in yen, using the average (avg) or bank mid rate (ttm)."""
    fx_df = books.read("fx_monthly")
    crypto_df = books.read("crypto_monthly")
    placeholder_prices = PLACEHOLDER_USD_PRICES if placeholders else None
    return rate_reports.rate_matrix(
        fx_df, crypto_df, year, symbols, mode, placeholder_prices
    ).orderBy("year_month")


@_command
def ledger_report(books: Books, name: str) -> DataFrame:
    """Report on the whole ledger, such as its double-bookings or transfers. An unknown name lists the choices."""
    return _get_choice(_LEDGER_REPORTS, name)(books.read("ledger"))


@_command
def valuation_report(books: Books, name: str) -> DataFrame:
    """Compare the ledger with the stored rates. Reports: audit, coverage, exposure or impact (of revaluation)."""
    return _get_choice(_VALUATION_REPORTS, name)(
        books.read("ledger"), rates.stored_rates(books)
    )


@_command
def propose_categories(books: Books, test_from: str) -> DataFrame:
    """Train on entries before a cutoff month, store category_proposals and report accuracy from that month on."""
    models.propose_categories(books, parse_month(test_from))
    return books.read("category_accuracy")


@_command
def propose_segments(books: Books, test_from: str) -> DataFrame:
    """Train on entries before a cutoff month, store segment_proposals and report accuracy from that month on."""
    models.propose_segments(books, parse_month(test_from))
    return books.read("segment_accuracy")


@_command
def forecast(books: Books, first_month: str, months: int = 3) -> DataFrame:
    """Forecast each account's spending, starting from the given month."""
    return models.forecast_spending(books, parse_month(first_month), months)


@_command
def list_users(books: Books) -> DataFrame:
    """List all users ordered by ID."""
    return user_table.list_users(books.read("app_users")).orderBy("list_position")


@_command
def show(books: Books, table: str) -> DataFrame:
    """Show any stored table, such as a quarantine table or a job report."""
    return books.read(table)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yenbook", description="Multi-currency bookkeeping in yen, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_type = int if parameter.annotation is int else str
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif parameter.annotation is bool:
                subparser.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            else:
                subparser.add_argument(flag, type=arg_type, default=parameter.default)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it as Parquet."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("yenbook").setLevel(logging.INFO)
    parser = _parser()
    args = vars(parser.parse_args(argv))
    command, root, output_path, num_rows = (
        args.pop(name) for name in ("command", "books", "output", "rows")
    )
    try:
        result = _COMMANDS[command](Books(build_session(), root), **args)
    except ValueError as error:
        parser.error(str(error))
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
