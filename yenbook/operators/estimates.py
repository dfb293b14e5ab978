"""Approximate ledger statistics from mergeable sketches, built in one pass and shuffling only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import format_month, trade_month
from yenbook.functions.entries import covering_views, has_flow, is_deleted, is_transfer
from yenbook.schemas import YEN_VALUE_TYPE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

_QUANTILES = {"p50_jpy": 0.5, "p90_jpy": 0.9, "p99_jpy": 0.99}
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Below this, a double preserves all four decimal places of a yen value.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11

# Tracking this many descriptions bounds the error of a count by about 0.02% of all entries.
_MAX_TRACKED_PAYEES = 10_000
# Sketches are first merged in this many groups, so that no task receives one from every input split.
_MERGE_GROUPS = 512


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate the distinct accounts with entries per month, per year and overall, for each dashboard view."""
    monthly = (
        ledger.filter(F.isnotnull("segment") & (F.col("account_name") != ""))
        .groupBy(trade_month(), "segment")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("account_name", _DISTINCT_PRECISION).alias("sketch"),
        )
    )
    periods = F.array(
        format_month("month_start"), F.date_format("month_start", "yyyy"), F.lit("all")
    )
    return (
        monthly.withColumn("period_name", F.explode(periods))
        .withColumn("view_name", F.explode(covering_views()))
        .groupBy("period_name", "view_name")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of entry amounts per month and flow type.

    Each quantile is the amount of an actual entry, with no interpolation.
    """
    group_keys = ["month_start", "flow_type"]
    entries = ledger.filter(
        has_flow("IN", "OUT")
        & F.isnotnull("jpy_amount")
        & ~is_transfer()
        & ~is_deleted()
    )
    entries = entries.select(
        trade_month(), "flow_type", "jpy_amount", F.expr("double(jpy_amount) AS size")
    )
    quantiles = entries.groupBy(*group_keys).agg(
        F.count("*").alias("entries"),
        F.percentile_approx(
            "size", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("sizes"),
    )
    # The sketch uses doubles, so recover the exact decimals for the rare amounts large enough to lose precision.
    # This is cheap because Parquet statistics prune nearly every row group.
    large_entries = entries.filter(
        ~F.col("jpy_amount").between(
            -_MAX_EXACT_DOUBLE_AMOUNT, _MAX_EXACT_DOUBLE_AMOUNT
        )
    )
    exact_amounts = large_entries.groupBy(*group_keys, "size").agg(
        F.min("jpy_amount").alias("jpy_amount")
    )
    value = F.coalesce("jpy_amount", F.col("size").try_cast(YEN_VALUE_TYPE))
    return (
        quantiles.select(
            *group_keys, "entries", F.posexplode("sizes").alias("index", "size")
        )
        .join(exact_amounts, [*group_keys, "size"], "left")
        .groupBy(*group_keys, "entries")
        .agg(
            *(
                F.max(F.when(F.col("index") == index, value)).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def estimate_frequent_payees(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the descriptions found on at least ``min_share`` of the spending entries, with estimated counts.

    The sketch never underestimates, so there are no false negatives, but values just below the threshold may appear.
    """
    partial_sketches = (
        ledger.filter(has_flow("OUT") & (F.col("content") != ""))
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(
                f"approx_top_k_accumulate(content, {_MAX_TRACKED_PAYEES}) AS sketch"
            ),
            F.expr("count(*) AS seen"),
        )
    )
    # Combining zero sketches raises an error. Group by a constant so that empty input returns no rows instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PAYEES}) AS sketch"),
        F.sum("seen").alias("total_entries"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_PAYEES})")
    payees = merged.select(F.inline(top_k).alias("content", "entries"), "total_entries")
    return payees.filter(F.col("entries") / F.col("total_entries") >= min_share)
