"""Data quality checks that flag ledger entries for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.entries import has_flow, is_deleted
from yenbook.functions.numbers import exact_product
from yenbook.functions.text import null_to_empty
from yenbook.operators.joins import lookup_join
from yenbook.operators.running import group_total, position, with_running_aggregates
from yenbook.operators.valuation import with_month_rate
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import YEN

_PEER_GROUP = ("account_name", "flow_type", "category2_name")


def audit_valuations(
    ledger: DataFrame, rates: DataFrame, tolerance_percent: int = 5
) -> DataFrame:
    """Return entries with suspect stored valuations, each with the first matching ``finding``.

    In order: ``incomplete``, ``bad_rate``, ``default_rate`` (1 for a foreign currency),
    ``product_mismatch`` (off by more than a yen) and ``off_table`` (outside the tolerance of the month's rate).
    """
    rate = F.col("rate")
    value = F.col("jpy_amount")
    month_rate = F.col("jpy_rate")
    product_matches = F.coalesce(
        exact_product("amount", rate).between(value - 1, value + 1), F.lit(False)
    )
    finding = (
        F.when(F.isnull("amount") | F.isnull(rate) | F.isnull(value), "incomplete")
        .when(rate <= 0, "bad_rate")
        .when((rate == 1) & (F.col("currency") != YEN), "default_rate")
        .when(~product_matches, "product_mismatch")
        .when(
            (month_rate > 0)
            & (F.abs(rate - month_rate) * 100 > month_rate * tolerance_percent),
            "off_table",
        )
    )
    flagged = (
        with_month_rate(ledger, rates)
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )
    return flagged.selectExpr(
        "id",
        "finding",
        "trade_date",
        "currency",
        "amount",
        "rate",
        "jpy_amount",
        "jpy_rate AS month_rate",
    )


def double_bookings(ledger: DataFrame) -> DataFrame:
    """Find entries that duplicate an earlier entry's date, account, flow, currency, amount and content."""
    dedup_key = F.struct(
        "trade_date",
        "account_name",
        "flow_type",
        "currency",
        "amount",
        null_to_empty("content").alias("content"),
    )
    entries = ledger.filter(~is_deleted()).select(
        dedup_key.alias("transaction"), "id", "source", "jpy_amount"
    )
    groups = entries.groupBy("transaction").agg(
        F.min("id").alias("original_id"),
        F.min_by("source", "id").alias("original_source"),
        F.count("*").alias("group_size"),
    )
    duplicates = lookup_join(
        entries, materialize(groups.filter("group_size > 1")), ["transaction"], "inner"
    )
    return duplicates.filter("id != original_id").selectExpr(
        "id",
        "original_id",
        "group_size",
        "source = original_source AS same_source",
        "jpy_amount",
    )


def _with_median(
    df: DataFrame, column: str, output_col: str, min_peers: int
) -> DataFrame:
    """Add the exact median of a decimal column per ``peer_group``, dropping groups smaller than ``min_peers``.

    Large groups are ranked across multiple tasks, and only the one or two middle values are aggregated.
    """
    aggs = {"place": position(), "peers": group_total(F.lit(1))}
    ranked = with_running_aggregates(
        df.select("peer_group", column, "id"), ["peer_group"], [column, "id"], aggs
    )
    middle_rows = ranked.filter(
        f"peers >= {min_peers} AND place * 2 BETWEEN peers AND peers + 2"
    )
    medians = middle_rows.groupBy("peer_group").agg(
        F.avg(column).cast("decimal(24,6)").alias(output_col)
    )
    return lookup_join(df, materialize(medians), ["peer_group"], "inner")


def amount_outliers(
    ledger: DataFrame, min_peers: int = 10, threshold: int = 10
) -> DataFrame:
    """Find entries more than ``threshold`` median absolute deviations (MAD) from their peer group's median.

    Peers share an account, flow and second-level category. Groups with a MAD of zero produce no outliers.
    """
    entries = ledger.filter(
        has_flow("IN", "OUT") & F.isnotnull("jpy_amount") & ~is_deleted()
    )
    grouped = materialize(
        entries.select(F.struct(*_PEER_GROUP).alias("peer_group"), "id", "jpy_amount")
    )
    with_medians = _with_median(grouped, "jpy_amount", "median", min_peers)
    deviations = materialize(
        with_medians.withColumn("deviation", F.expr("abs(jpy_amount - median)"))
    )
    return (
        _with_median(deviations, "deviation", "mad", min_peers)
        .filter((F.col("mad") > 0) & (F.col("deviation") > F.col("mad") * threshold))
        .selectExpr(
            "id",
            "jpy_amount",
            "double(median) AS median_jpy",
            "double(mad) AS mad_jpy",
            "double(jpy_amount - median) / double(mad) AS score",
        )
    )
