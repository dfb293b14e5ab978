"""Queries on the user table."""

from pyspark.sql import DataFrame, SparkSession

from yenbook.jobs.users import apply_user_changes
from yenbook.operators.users import list_users, build_user_events
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table, read_tables


def user_changes_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log of create, update and delete requests and return the resulting user table."""
    return apply_user_changes(
        create_temp_store(spark, folder, "app_users"),
        read_table(spark, folder, "user_changes"),
    )


def user_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user change request with its rejection reason, if any."""
    events = build_user_events(*read_tables(spark, folder, "app_users", "user_changes"))
    return events.dropna(subset=["change_id"]).select(
        "change_id", "user_id", "op", "reject_reason"
    )


def user_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List all users, numbered in id order, with their last login at minute precision."""
    return list_users(read_table(spark, folder, "app_users"))
