"""Helpers for reading tables written by previous runs. These tables do not exist before the first run."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.operators.joins import prefilter_by_batch_keys
from yenbook.operators.months import is_clustered_by_month
from yenbook.sources.books import Books

# Patches recorded in these tables are skipped on redelivery.
PROCESSED_PATCH_TABLES = ("applied_patches", "rejected_patches")


def filter_unseen(
    books: Books, table_names: str | Collection[str], df: DataFrame, key: str
) -> DataFrame:
    """Return rows whose id in column ``key`` is not yet in any of the given tables. Duplicate rows may be dropped."""
    table_names = [table_names] if isinstance(table_names, str) else table_names
    stored_keys = [
        books.read(name).select(key) for name in table_names if books.has(name)
    ]
    if not stored_keys:
        return df
    # Deduplicate first so that a row delivered many times cannot skew the join.
    return df.distinct().join(
        prefilter_by_batch_keys(reduce(DataFrame.union, stored_keys), df, key),
        key,
        "left_anti",
    )


def filter_since_batch_start(
    df: DataFrame, batch: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return rows at or after the batch's earliest timestamp. The filter is pushed down so the scan can skip older data."""
    [(min_micros,)] = batch.agg(F.unix_micros(F.min(timestamp_col))).collect()
    return df.filter(
        F.col(timestamp_col) >= F.timestamp_micros(F.lit(min_micros).cast("bigint"))
    )


def read_ledger_months(
    books: Books, months: Collection[date]
) -> tuple[DataFrame, bool]:
    """Return the given months' entries and whether they are clustered by month, which an adopted ledger may not be."""
    stored = books.read("ledger", months)
    return stored, not books.placement("ledger").has_adopted(
        months
    ) or is_clustered_by_month(stored)


def union_with_stored(
    books: Books, table_name: str, df: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Union ``df`` with the stored table if it exists, optionally reading only the given months."""
    return (
        df.unionByName(books.read(table_name, months)) if books.has(table_name) else df
    )
