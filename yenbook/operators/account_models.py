"""Account behaviour models: clustering and spending forecasts."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import date_literal, month_of
from yenbook.functions.entries import has_flow, is_deleted, is_transfer
from yenbook.functions.numbers import yen_sum
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import YEN

# Exponential decay factor: a month's forecast weight relative to the following month.
_MONTHLY_DECAY = 0.9


def build_account_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each named account's activity, typical entry size, and spending, foreign-currency and transfer shares."""
    return (
        ledger.filter(F.col("account_name") != "")
        .groupBy("account_name")
        .agg(
            F.log(F.count("*")).alias("log_entries"),
            F.avg(F.log1p(F.abs(F.zeroifnull("jpy_amount")))).alias("mean_log_jpy"),
            F.avg(has_flow("OUT").cast("int")).alias("out_share"),
            F.avg((F.col("currency") != YEN).cast("int")).alias("foreign_share"),
            F.avg(is_transfer().cast("int")).alias("transfer_share"),
        )
    )


def cluster_accounts(ledger: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return the account profiles with a ``cluster_no`` from k-means on standardized features."""
    profiles = materialize(build_account_profiles(ledger))
    feature_cols = profiles.columns[1:]
    [stats] = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in feature_cols)
    ).collect()
    if stats[0][0] is None:
        return profiles.withColumn("cluster_no", F.lit(0))
    # A standard deviation this small is floating-point noise in a constant feature.
    scaled = (
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in stats.asDict().items()
    )
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    # Unlike the default solver, the row solver handles fewer distinct accounts than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=0.01, solver="row", predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def forecast_spending(
    ledger: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast each account's monthly spending from ``first_month`` onward, using only earlier entries.

    The forecast is an exponentially weighted geometric mean over the months since the account's first spending,
    including inactive months. The output also has ``naive_jpy``, a baseline that repeats the last month, and
    ``actual_jpy``, the spending already recorded in the ledger.
    """
    start = date_literal(first_month)
    spending = ledger.filter(
        has_flow("OUT") & (F.col("jpy_amount") > 0) & ~is_transfer() & ~is_deleted()
    )
    monthly = (
        spending.filter(F.col("trade_date") < F.add_months(start, horizon_months))
        .groupBy("account_name", month_of("trade_date").alias("month"))
        .agg(F.sum("jpy_amount").alias("spent"))
        .withColumn("age", F.months_between(start, "month").cast("int"))
    )
    age, decay = F.col("age"), F.lit(_MONTHLY_DECAY)
    weighted_sum = F.sum(F.when(age > 0, F.log1p("spent") * F.pow(decay, age - 1)))
    total_weight = (1 - F.pow(decay, F.max(age))) / (1 - decay)
    accounts = monthly.groupBy("account_name").agg(
        F.array(
            *(yen_sum("spent", age == -offset) for offset in range(horizon_months))
        ).alias("actuals"),
        yen_sum("spent", age == 1).alias("naive_jpy"),
        F.expm1(F.try_divide(weighted_sum, total_weight)).alias("forecast_jpy"),
    )
    return (
        accounts.filter(F.isnotnull("forecast_jpy"))
        .select("*", F.posexplode("actuals").alias("ahead", "actual_jpy"))
        .withColumn("month_start", F.add_months(start, "ahead"))
        .select(
            "account_name", "month_start", "actual_jpy", "naive_jpy", "forecast_jpy"
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared logarithmic error (RMSLE) of the forecast and the naive baseline."""
    error_exprs = (
        f"sqrt(avg(pow(log1p({method}_jpy) - log1p(actual_jpy), 2))) AS {method}_error"
        for method in ("forecast", "naive")
    )
    return forecast.selectExpr("count(*) AS account_months", *error_exprs)
