"""Reports per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import trade_month
from yenbook.functions.entries import (
    category_path,
    has_flow,
    is_transfer,
    matches_currency,
    matches_segment,
)
from yenbook.functions.numbers import yen_sum
from yenbook.operators.joins import lookup_join
from yenbook.operators.months import MonthFilter
from yenbook.operators.periods import as_listing
from yenbook.session import get_shuffle_partitions
from yenbook.vocabulary import ANY_CURRENCY, ANY_SEGMENT, TRANSFER_CATEGORY

_EXCLUDED_LISTING_COLUMNS = ("category2_name", "content", "source", "source_hash")


def with_category(
    entries: DataFrame, categories: DataFrame, fall_back_to_text: bool = False
) -> DataFrame:
    """Add ``category`` by looking up ``category_id``, falling back to ``category2_name`` if enabled, then to ``''``."""
    lookup = categories.selectExpr("id AS category_id", "category_name AS category")
    name_cols = ["category", "category2_name"] if fall_back_to_text else ["category"]
    return lookup_join(entries, lookup, ["category_id"]).withColumn(
        "category", F.coalesce(*name_cols, F.lit(""))
    )


def _legacy_flow_sums() -> dict[str, Column]:
    flow_filters = {
        "in_jpy": has_flow("IN"),
        "out_jpy": has_flow("OUT"),
        "cf_jpy": has_flow("CF"),
        "total_jpy": None,
    }
    return {
        name: yen_sum("jpy_amount", condition).alias(name)
        for name, condition in flow_filters.items()
    }


def build_legacy_entry_screen(
    ledger: DataFrame,
    categories: DataFrame,
    month: str | None = None,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
    fall_back_to_text: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the legacy entry listing, with ``category_name`` looked up by id, and its monthly totals.

    An entry is a transfer if its looked-up name equals ``TRANSFER_CATEGORY``. With ``fall_back_to_text`` (the later
    version), ``category2_name`` is the fallback for a missing name and the only column used to identify transfers.
    """
    entries = (
        MonthFilter(month)
        .entries(ledger)
        .filter(matches_segment(segment) & matches_currency(currency))
    )
    df = with_category(entries, categories, fall_back_to_text).withColumn(
        "category_name", F.col("category")
    )
    if exclude_transfer:
        df = df.filter(
            ~F.col("category2_name" if fall_back_to_text else "category").eqNullSafe(
                TRANSFER_CATEGORY
            )
        )
    listing = as_listing(df.select(*ledger.drop(*_EXCLUDED_LISTING_COLUMNS).columns))
    return listing, df.groupBy(trade_month()).agg(*_legacy_flow_sums().values())


def totals_by_category_id(
    ledger: DataFrame,
    categories: DataFrame,
    month: str | None = None,
    fall_back_to_text: bool = False,
) -> DataFrame:
    """Build the legacy monthly report, which looks up categories by id and has a single ``CF`` flow.

    Transfers are identified only by a category name equal to ``TRANSFER_CATEGORY``.
    """
    measures = _legacy_flow_sums()
    keys = ["category_id", "category2_name"] if fall_back_to_text else ["category_id"]
    totals_by_id = (
        MonthFilter(month)
        .entries(ledger)
        .groupBy(trade_month(), *keys)
        .agg(F.count("*").alias("entries"), *measures.values())
    )
    return (
        with_category(totals_by_id, categories, fall_back_to_text)
        .filter(F.col("category") != TRANSFER_CATEGORY)
        .groupBy("month_start", "category")
        .agg(
            F.sum("entries").alias("entries"),
            *(yen_sum(name).alias(name) for name in measures)
        )
    )


def totals_by_path(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Return monthly income and spending per two-level category path, with its share of the month's spending."""
    path_totals = (
        MonthFilter(month)
        .entries(ledger.filter(~is_transfer()))
        .groupBy(trade_month(), category_path().alias("category_path"))
        .agg(
            F.count("*").alias("entries"),
            yen_sum("jpy_amount", has_flow("IN")).alias("in_jpy"),
            yen_sum("jpy_amount", has_flow("OUT")).alias("out_jpy"),
        )
    )
    share = F.try_divide(
        F.col("out_jpy").cast("double"), F.col("month_out_jpy").cast("double")
    )
    return _with_month_spending(path_totals).select(
        *path_totals.columns, share.alias("out_share")
    )


def _with_month_spending(path_totals: DataFrame) -> DataFrame:
    """Add ``month_out_jpy``, the total spending across all paths in the row's month.

    Paths are free text, so a month may have too many for one task. They are salted, and a row with the
    month's total is replicated to every salt bucket.
    """
    num_salts = get_shuffle_partitions(path_totals.sparkSession)
    is_total = F.isnull("category_path")
    path_salt = F.array(F.pmod(F.hash("category_path"), F.lit(num_salts)))
    salt = F.explode(
        F.when(is_total, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
            path_salt
        )
    )
    month_total = F.max(F.when(is_total, F.col("spent"))).over(
        Window.partitionBy("month_start", "salt")
    )
    return (
        path_totals.groupingSets(
            [path_totals.columns, ["month_start"]], *path_totals.columns
        )
        .agg(F.sum("out_jpy").alias("spent"))
        .withColumn("salt", salt)
        .withColumn("month_out_jpy", month_total)
        .filter(~is_total)
    )
