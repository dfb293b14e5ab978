"""Queries on CSV statements and staging."""

from pyspark.sql import DataFrame, SparkSession

from yenbook.frames import spread
from yenbook.jobs.ledger_keys import LedgerKeyScanner
from yenbook.jobs.statements import (
    already_loaded,
    commit_staging,
    preview_overwrites,
    load_uploads,
    stage_uploads,
)
from yenbook.operators import statements, upload_checks
from yenbook.operators.rate_tables import get_valuation_rates
from yenbook.sources.books import create_temp_store
from yenbook.sources.statements import RECORD_COLUMNS
from yenbook.sources.tables import read_table, read_tables


def statement_import(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the uploaded statements and return the cleaned records from valid uploads."""
    records = stage_uploads(
        create_temp_store(spark, folder), read_table(spark, folder, "statement_files")
    )
    return records.select("upload_id", "source_file", *RECORD_COLUMNS)


def statement_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged rows and return the ledger with each entry marked as kept, updated or inserted."""
    store = create_temp_store(
        spark, folder, "ledger", "staged_rows", "fx_monthly", "crypto_monthly"
    )
    return commit_staging(store, keys=LedgerKeyScanner(store))


def statement_files_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads directly into the ledger and return the record outcomes for each upload."""
    store = create_temp_store(spark, folder, "ledger", "fx_monthly", "crypto_monthly")
    return load_uploads(
        store,
        read_table(spark, folder, "statement_files"),
        keys=LedgerKeyScanner(store),
    )


def upload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploads that would be rejected entirely, with the reason and the first invalid record."""
    return upload_checks.upload_rejections(read_table(spark, folder, "statement_files"))


def statement_header_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the column headers used in uploads, when each was first seen, and which map to no staging field."""
    return upload_checks.header_usage(read_table(spark, folder, "statement_files"))


def misread_statement_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded numbers that fail to parse during staging, or lose their sign or multiplier."""
    return upload_checks.misread_numbers(read_table(spark, folder, "statement_files"))


def edited_statement_review(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each manually edited upload for staging and report its first invalid record, if any."""
    return upload_checks.review_uploads(
        read_table(spark, folder, "edited_statement_files")
    )


def statement_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row's normalized ledger fields, or the rejection reason if its date is invalid."""
    return statements.normalize_statements(
        read_table(spark, folder, "staged_rows")
    ).select(
        "id",
        "reject_reason",
        "trade_date",
        "account_name",
        "flow_type",
        "category_name",
        "category2_name",
        "amount",
        "currency",
        "content",
        "memo",
        "segment",
    )


def statement_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged rows by content hash, adding each hash's row count and existing ledger id, if any."""
    staged, ledger = read_tables(spark, folder, "staged_rows", "ledger")
    hashed = statements.with_source_hash(spread(staged)).select(
        "source_hash", "id", "trade_date", "category2"
    )
    latest = statements.filter_valid_rows(
        statements.deduplicate_by_hash(hashed, ["id"])
    )
    joined = latest.join(
        statements.get_ledger_ids_by_hash(ledger, hashed), "source_hash", "left"
    )
    return joined.selectExpr(
        "source_hash", "id AS staged_id", "category2", "copies", "ledger_id"
    )


def statement_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate, rate source and yen value of each staged row with a valid date."""
    staged, fx, crypto = read_tables(
        spark, folder, "staged_rows", "fx_monthly", "crypto_monthly"
    )
    valued = statements.value_statements(
        staged.filter(statements.has_valid_date()), get_valuation_rates(fx, crypto), fx
    )
    return valued.select(
        "id", "trade_date", "currency", "amount", "rate", "rate_origin", "jpy_amount"
    )


def import_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows a commit would reject, drop, update and insert per staged file."""
    return statements.import_audit(*read_tables(spark, folder, "staged_rows", "ledger"))


def import_audit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows a commit would reject, drop, update and insert across all staged files."""
    return statements.import_audit_totals(import_audit(spark, folder))


def already_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows already in the ledger, each with its matching entry and that entry's current month."""
    return already_loaded(create_temp_store(spark, folder, "ledger", "staged_rows"))


def commit_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the values a commit would overwrite in the patched ledger, with lost edits and restored entries."""
    store = create_temp_store(
        spark, folder, "ledger", "staged_rows", "fx_monthly", "crypto_monthly"
    )
    return preview_overwrites(
        store, read_table(spark, folder, "entry_patches"), LedgerKeyScanner(store)
    )


def staging_preview(
    spark: SparkSession, folder: str, rows_per_file: int = 3
) -> DataFrame:
    """Return the first staged rows of each file with their hashes, for review before committing."""
    return statements.preview_staging(
        read_table(spark, folder, "staged_rows"), rows_per_file
    ).select(
        "source_file",
        "list_position",
        "id",
        "trade_date",
        "account_name",
        "category_name",
        "category2",
        "amount",
        "currency",
        "segment",
        "source_hash",
    )
