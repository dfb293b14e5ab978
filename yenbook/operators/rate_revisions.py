"""Reconstruct every version of each monthly rate written by the nightly sync. The rate tables keep only the latest.

Runs are not replayed. Each sample is assigned to the first run that can read it and covers its month, and a rate has
one version per run with new samples. At most 62 runs cover a month, which bounds the size of every window here.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import utc_day
from yenbook.operators.joins import last_per_key
from yenbook.operators.quotes import TICK_ORDER, month_end_ratios, ticks_by_month
from yenbook.schemas import RATE_TYPE
from yenbook.sources.payloads import FETCH_ORDER, coin_ticks
from yenbook.vocabulary import COIN_SYMBOLS

_RATE_KEY = ("kind", "code", "month_start")
_MICROSECOND = timedelta(microseconds=1)
_DAY_MICROS = timedelta(days=1) // _MICROSECOND


def rate_revisions(
    payloads: DataFrame, run_time: timedelta = timedelta(hours=19, minutes=10)
) -> DataFrame:
    """Return the unrounded ``rate``, ``version_no`` and ``replaced_at`` per rate and daily run that recomputed it.

    Runs occur daily at ``run_time`` after midnight UTC, through the day after the latest fetch.
    """
    run_micros = run_time // _MICROSECOND
    last_run_day = payloads.agg(F.date_add(utc_day(F.max("fetched_at")), 1)).scalar()

    def assign_run_day(samples: DataFrame) -> DataFrame:
        available_on = F.date_add(
            utc_day(F.timestamp_micros(F.unix_micros("fetched_at") - run_micros - 1)), 1
        )
        open_until = F.least(F.last_day(F.add_months("month_start", 1)), last_run_day)
        assigned = samples.withColumns(
            {
                "run_day": F.greatest(available_on, "month_start"),
                "open_until": open_until,
            }
        )
        return assigned.filter("run_day <= open_until")

    fiat = last_per_key(
        assign_run_day(month_end_ratios(payloads)),
        ["currency", "month_start", "run_day"],
        FETCH_ORDER,
    )
    ticks = ticks_by_month(
        coin_ticks(payloads.filter(F.col("symbol").isin(*COIN_SYMBOLS)))
    )
    versions = fiat.selectExpr(
        "'fiat' AS kind", "currency AS code", "month_start", "run_day", "ratio AS rate"
    )
    versions = versions.unionByName(_coin_versions(assign_run_day(ticks))).withColumn(
        "run_at", _run_timestamp(run_micros)
    )
    window = Window.partitionBy(*_RATE_KEY).orderBy("run_at")
    version_no = F.row_number().over(window)
    replaced_at = F.lead("run_at").over(window)
    return versions.select(
        *_RATE_KEY,
        version_no.alias("version_no"),
        "run_at",
        replaced_at.alias("replaced_at"),
        "rate"
    )


def _run_timestamp(run_micros: int) -> Column:
    return F.timestamp_micros(
        F.unix_date("run_day").cast("bigint") * _DAY_MICROS + run_micros
    )


def _coin_versions(ticks: DataFrame) -> DataFrame:
    """Compute monthly coin price versions, including each tick from its assigned run until it is superseded."""
    latest_ticks = last_per_key(ticks, ["symbol", "ts", "run_day"], TICK_ORDER)
    revised_on = F.lead("run_day").over(
        Window.partitionBy("symbol", "ts").orderBy("run_day")
    )
    return (
        latest_ticks.withColumn(
            "runs",
            F.sequence("run_day", F.coalesce(F.date_sub(revised_on, 1), "open_until")),
        )
        .select(
            "symbol",
            "month_start",
            "usd_price",
            F.posexplode("runs").alias("age", "day"),
        )
        .groupBy("symbol", "month_start", "day")
        .agg(F.avg("usd_price").alias("rate"), F.min("age").alias("least_age"))
        .filter((F.col("least_age") == 0) & (F.col("rate").try_cast(RATE_TYPE) != 0))
        .selectExpr(
            "'crypto' AS kind",
            "symbol AS code",
            "month_start",
            "day AS run_day",
            "rate",
        )
    )
