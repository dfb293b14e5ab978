"""Audit queries that detect bookkeeping errors."""

from pyspark.sql import DataFrame, SparkSession

from yenbook.operators import accounts, audits
from yenbook.operators.rate_tables import get_valuation_rates
from yenbook.operators.similar_files import find_similar_files
from yenbook.sources.tables import read_table, read_tables


def valuation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries whose rate or yen value is missing, defaulted, inconsistent or far from the monthly rate."""
    ledger, fx, crypto = read_tables(
        spark, folder, "ledger", "fx_monthly", "crypto_monthly"
    )
    return audits.audit_valuations(ledger, get_valuation_rates(fx, crypto))


def double_booked_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions, such as those created by re-uploading a statement under a new name."""
    return audits.double_bookings(read_table(spark, folder, "ledger"))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries far outside their account's usual range, for example due to typos or incorrect rates."""
    return audits.amount_outliers(read_table(spark, folder, "ledger"))


def account_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that make one account appear as several in reports."""
    return accounts.name_variants(read_table(spark, folder, "ledger"))


def similar_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate staged files with different names, which a commit would load twice."""
    return find_similar_files(read_table(spark, folder, "staged_rows"))
