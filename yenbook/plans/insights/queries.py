"""Approximate aggregations and ML models built on the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yenbook.jobs import models
from yenbook.operators import account_models, estimates
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of active accounts per month, per year and overall, for each view."""
    return estimates.estimate_active_accounts(read_table(spark, folder, "ledger"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of entry amounts per month and flow type."""
    return estimates.estimate_amount_quantiles(read_table(spark, folder, "ledger"))


def approx_frequent_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent descriptions among spending entries, with estimated counts."""
    return estimates.estimate_frequent_payees(read_table(spark, folder, "ledger"))


def category_prediction(
    spark: SparkSession, folder: str, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict missing categories, using entries dated on or after ``train_before`` as the test set."""
    return models.propose_categories(
        create_temp_store(spark, folder, "ledger"), train_before
    )


def segment_prediction(
    spark: SparkSession, folder: str, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict missing segments, using entries dated on or after ``train_before`` as the test set."""
    return models.propose_segments(
        create_temp_store(spark, folder, "ledger"), train_before
    )


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into six clusters by behaviour."""
    return account_models.cluster_accounts(read_table(spark, folder, "ledger"))


def outflow_forecast(
    spark: SparkSession, folder: str, first_month: date = date(2025, 8, 1)
) -> DataFrame:
    """Return each account's three-month spending forecast alongside its actual spending."""
    return models.forecast_spending(
        create_temp_store(spark, folder, "ledger"), first_month
    )
