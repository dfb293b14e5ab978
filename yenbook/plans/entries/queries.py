"""Queries on manual entries, patches and the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.jobs import entries as jobs
from yenbook.jobs.closing import close_books
from yenbook.jobs.ledger_keys import LedgerKeyScanner, audit_keys
from yenbook.jobs.statements import commit_staging
from yenbook.operators import patches, typed_entries
from yenbook.operators.rate_tables import get_valuation_rates
from yenbook.operators.restatements import find_restatements
from yenbook.schemas import LEDGER_SCHEMA
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table, read_tables


def entry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each normalized manual entry with the first validation rule it fails, if any."""
    return typed_entries.validate_requests(
        read_table(spark, folder, "entry_requests")
    ).select(
        "request_id",
        "reject_reason",
        "trade_date",
        "account_name",
        "flow_type",
        "category_name",
        "category2_name",
        "amount",
        "currency",
        "supplied_rate",
        "content",
        "memo",
        "segment",
    )


def entry_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate, yen value and content hash of each valid manual entry, or why it cannot be valued."""
    requests, fx, crypto = read_tables(
        spark, folder, "entry_requests", "fx_monthly", "crypto_monthly"
    )
    valid = typed_entries.validate_requests(requests).filter(F.isnull("reject_reason"))
    valued = typed_entries.value_requests(valid, get_valuation_rates(fx, crypto))
    return valued.select(
        "request_id",
        "reject_reason",
        "rate",
        "rate_origin",
        "jpy_amount",
        "source_hash",
    )


def entry_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List all required fields missing from each manual entry, using the legacy validation rules."""
    return typed_entries.check_missing_fields(
        read_table(spark, folder, "entry_requests")
    )


def manual_entry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load manual entries into the ledger and return one result row per request."""
    store = create_temp_store(spark, folder, "ledger", "fx_monthly", "crypto_monthly")
    return jobs.load_requests(
        store, read_table(spark, folder, "entry_requests"), keys=LedgerKeyScanner(store)
    )


def entry_patch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each patch: whether it applies, or why it is rejected."""
    validated = patches.validate_patches(
        *read_tables(spark, folder, "entry_patches", "ledger")
    )
    return validated.select("patch_id", "entry_id", "status", "fields_set")


def entry_patch_apply(
    spark: SparkSession, folder: str, clearing: bool = False
) -> DataFrame:
    """Apply the patches and return the ledger with the number of patches applied to each entry."""
    store = create_temp_store(spark, folder, "ledger")
    jobs.apply_patches(
        store,
        read_table(spark, folder, "entry_patches"),
        clearing,
        keys=LedgerKeyScanner(store),
    )
    return store.read_with_note("ledger", "patches", "bigint").fillna({"patches": 0})


def entry_patch_clearing(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the patches under the legacy rules, where an empty string clears a category or numeric field."""
    return entry_patch_apply(spark, folder, clearing=True)


def entry_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit trail: every version of each patched entry with its validity interval."""
    requests, ledger = read_tables(spark, folder, "entry_patches", "ledger")
    versions = patches.build_version_history(
        ledger, patches.applied(patches.validate_patches(requests, ledger))
    )
    fields = [name for name in LEDGER_SCHEMA if name in set(versions.columns) - {"id"}]
    return versions.select(
        "id", "version_no", "patch_id", "valid_from", "valid_to", *fields
    )


def closed_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patch that changed a closed month's dashboard total, with the total before and after."""
    requests, ledger = read_tables(spark, folder, "entry_patches", "ledger")
    return find_restatements(
        ledger, patches.applied(patches.validate_patches(requests, ledger))
    )


def category_backfill(
    spark: SparkSession,
    folder: str,
    month: str = "2025-07",
    flow: str = "IN",
    category_id: int = 2,
) -> DataFrame:
    """Backfill missing categories for one month and flow type, and return every entry's resulting category."""
    store = create_temp_store(spark, folder, "ledger")
    jobs.backfill_category(store, month, flow, category_id)
    ledger = store.read_with_note("ledger", "filled", "boolean")
    return ledger.select(
        "id", "trade_date", "flow_type", "category_id", "filled"
    ).fillna(False)


def ledger_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by month and return control totals computed from the written data."""
    return jobs.publish_ledger(
        create_temp_store(spark, folder), read_table(spark, folder, "ledger")
    )


def ledger_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load patches, statements and manual entries, then count the correctly indexed entries per month."""
    store = create_temp_store(
        spark, folder, "ledger", "staged_rows", "fx_monthly", "crypto_monthly"
    )
    jobs.apply_patches(store, read_table(spark, folder, "entry_patches"))
    commit_staging(store)
    jobs.load_requests(store, read_table(spark, folder, "entry_requests"))
    return audit_keys(store)


def month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run the close (patches, statements, manual entries, then rates) and return the dashboard before and after."""
    store = create_temp_store(
        spark,
        folder,
        "ledger",
        "staged_rows",
        "fx_monthly",
        "crypto_monthly",
        "currency_master",
    )
    logs = read_tables(
        spark, folder, "entry_patches", "entry_requests", "rate_payloads"
    )
    return close_books(store, "trial", *logs, LedgerKeyScanner(store))
