"""Queries on balances, transfers and crypto cost basis."""

from pyspark.sql import DataFrame, SparkSession

from yenbook.operators import balances, coin_costs, transfers
from yenbook.operators.rate_tables import get_valuation_rates
from yenbook.sources.tables import read_table, read_tables


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with its account's running balance in the transaction currency."""
    return balances.running_balances(read_table(spark, folder, "ledger"))


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each reported month-end balance against the previous one plus the transactions in between."""
    return balances.reconcile_balances(read_table(spark, folder, "ledger"))


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end holdings per foreign currency and crypto asset, at book value and at that month's rate."""
    ledger, fx, crypto = read_tables(
        spark, folder, "ledger", "fx_monthly", "crypto_monthly"
    )
    return balances.currency_exposure(ledger, get_valuation_rates(fx, crypto))


def transfer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match the legs of internal transfers to identify those without a counterpart."""
    return transfers.match_transfers(read_table(spark, folder, "ledger"))


def transfer_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph."""
    return transfers.account_groups(read_table(spark, folder, "ledger"))


def crypto_fifo_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the FIFO cost basis of each crypto disposal, in yen."""
    return coin_costs.fifo_costs(read_table(spark, folder, "ledger"))


def crypto_moving_average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's crypto holdings and their moving-average cost basis in yen after every trade."""
    return coin_costs.moving_average_costs(read_table(spark, folder, "ledger"))
