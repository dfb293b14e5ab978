"""Match the legs of internal transfers and group the accounts they connect.

A send and a receipt match if they share content, currency and amount, belong to different accounts, and the
receipt follows within a few days. Thousands of legs can share those values, so the full set of matching
pairs is never enumerated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.entries import is_deleted
from yenbook.operators.components import find_component_roots
from yenbook.operators.joins import lookup_join
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import TRANSFER_RECEIVED_CATEGORY, TRANSFER_SENT_CATEGORY

MAX_LAG_DAYS = 3

_POSTING = ("slip", "is_send", "trade_date")


def _get_transfer_legs(ledger: DataFrame) -> DataFrame:
    """Return the send and receipt legs. ``slip`` is the match key, which is null if content or amount is missing."""
    category = F.col("category2_name")
    match_key = F.when(
        (F.col("content") != "") & F.isnotnull("amount"),
        F.struct("content", "currency", "amount"),
    )
    legs = ledger.filter(
        category.isin(TRANSFER_SENT_CATEGORY, TRANSFER_RECEIVED_CATEGORY)
        & ~is_deleted()
    )
    is_send = (category == TRANSFER_SENT_CATEGORY).alias("is_send")
    return materialize(
        legs.select(
            "id", "account_name", match_key.alias("slip"), is_send, "trade_date"
        )
    )


def _with_match_candidates(legs: DataFrame, max_lag_days: int) -> DataFrame:
    """Add ``offers``, the top candidates among opposite legs in other accounts, sorted by date lag and then id.

    Candidates are limited per day to the first legs of the two accounts with the lowest leg ids. At least one
    is in a different account from the leg being matched, so its best match is always included.
    """
    first_legs = (
        legs.filter(F.isnotnull("slip"))
        .groupBy(*_POSTING, "account_name")
        .agg(F.min("id").alias("id"))
    )
    rank = F.row_number().over(Window.partitionBy(*_POSTING).orderBy("id"))
    lag, is_send = F.col("lag"), F.col("is_send")
    counterpart_date = F.date_add("trade_date", F.when(is_send, lag).otherwise(-lag))
    candidates = (
        first_legs.withColumn("place", rank)
        .filter("place <= 2")
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .groupBy(
            "slip", (~is_send).alias("is_send"), counterpart_date.alias("trade_date")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("lag", "id", "account_name"))).alias(
                "offers"
            )
        )
    )
    cross_account_candidates = F.filter(
        "offers", lambda candidate: candidate["account_name"] != F.col("account_name")
    )
    return lookup_join(legs, materialize(candidates), _POSTING).withColumn(
        "offers", cross_account_candidates
    )


def match_transfers(ledger: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Return every transfer leg with its ``status``, which is ``paired`` for mutual best matches.

    A leg is ``contested`` if its best match ranks another leg higher, and ``unmatched`` if it has no candidates.
    """
    best_matches = _with_match_candidates(
        _get_transfer_legs(ledger), max_lag_days
    ).select("id", "is_send", F.get("offers", 0).alias("choice"))
    pair_window = Window.partitionBy(
        F.least("id", "choice.id"), F.greatest("id", "choice.id")
    )
    status = F.when(F.isnull("choice"), "unmatched").when(
        F.count("*").over(pair_window) == 2, "paired"
    )
    partner = F.when(F.col("status") == "paired", F.col("choice"))
    return best_matches.withColumn("status", status.otherwise("contested")).select(
        "id",
        F.when(F.col("is_send"), "send").otherwise("receipt").alias("leg"),
        "status",
        partner["id"].alias("partner_id"),
        partner["lag"].alias("lag_days"),
    )


def account_groups(ledger: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Group all named accounts into connected components, using matching transfer legs as edges.

    A group is named after its first account. Linking each leg to a day's top candidates yields the
    same components as linking it to all of that day's matches.
    """
    named_entries = ledger.filter(F.col("account_name") != "")
    edges = _with_match_candidates(
        _get_transfer_legs(named_entries), max_lag_days
    ).select("account_name", F.explode("offers.account_name").alias("partner"))
    roots = find_component_roots(edges, "account_name", "partner").toDF(
        "account_name", "group_name"
    )
    sizes = roots.groupBy("group_name").agg((F.count("*") + 1).alias("group_size"))
    accounts = (
        named_entries.select("account_name")
        .distinct()
        .join(roots, "account_name", "left")
    )
    grouped = accounts.withColumn(
        "group_name", F.coalesce("group_name", "account_name")
    )
    return (
        lookup_join(grouped, sizes, ["group_name"])
        .select(*grouped.columns, "group_size")
        .fillna({"group_size": 1})
    )
