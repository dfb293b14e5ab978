"""Queries that replay a stored input through a streaming job in micro-batches until it is fully processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.jobs.rates import SYNCED_TABLES, synced_totals
from yenbook.operators.months import distinct_months
from yenbook.operators.patches import with_patch_counts
from yenbook.sources.books import create_temp_store
from yenbook.streaming import bookings, totals
from yenbook.streaming.feeds import catch_up, replay_table


def stream_statement_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the uploads as a stream and return the final ledger."""
    store = create_temp_store(spark, folder, "ledger", "fx_monthly", "crypto_monthly")
    catch_up(
        bookings.book_uploads(store, replay_table(spark, folder, "statement_files"))
    )
    return store.read("ledger")


def stream_manual_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load manual entries as a stream and return the inserted ledger entries."""
    store = create_temp_store(spark, folder, "ledger", "fx_monthly", "crypto_monthly")
    max_existing_id = store.read("ledger").agg(F.zeroifnull(F.max("id"))).scalar()
    catch_up(
        bookings.book_requests(store, replay_table(spark, folder, "entry_requests"))
    )
    inserted = store.read("ledger").filter(F.col("id") > max_existing_id)
    return inserted.select(
        "id",
        "source_hash",
        *inserted.drop("id", "source_hash", "category_id", "source").columns
    )


def stream_entry_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the patches as a stream and return the patched entries in their final state."""
    store = create_temp_store(spark, folder, "ledger")
    catch_up(bookings.book_patches(store, replay_table(spark, folder, "entry_patches")))
    return with_patch_counts(
        store.read("ledger"), store.read("applied_patches")
    ).filter("patches > 0")


def stream_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate the entry stream into monthly income, spending and net flow per segment."""
    store = create_temp_store(spark, folder)
    catch_up(totals.keep_dashboard_totals(store, replay_table(spark, folder, "ledger")))
    return store.read("dashboard_totals")


def stream_late_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of late-arriving manual entries for months that the daily sync no longer revalues."""
    store = create_temp_store(spark, folder)
    catch_up(
        totals.watch_late_entries(store, replay_table(spark, folder, "entry_requests"))
    )
    return store.read("late_entries")
