"""Update the monthly rate tables and derive a single yen rate per currency and month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import in_months
from yenbook.functions.numbers import exact_product
from yenbook.operators.joins import upsert
from yenbook.operators.months import month_window, fill_months, month_span
from yenbook.schemas import RATE_TYPE
from yenbook.vocabulary import COINS, DOLLAR, SOURCE_PEG, STABLECOINS, YEN

RATE_KEY = ("currency", "month_start")
PRICE_KEY = ("symbol", "month_start")


def merge_fx_rates(fx: DataFrame, rates: DataFrame, source: str) -> DataFrame:
    """Upsert each new ``rate`` into both rate columns of the fiat table, adding an ``action`` per row."""
    rate = F.col("rate")
    updates = rates.select(
        *RATE_KEY,
        rate.alias("rate_month_avg"),
        rate.alias("rate_ttm"),
        F.lit(source).alias("source"),
    )
    return upsert(fx, updates, RATE_KEY)


def merge_coin_prices(crypto: DataFrame, prices: DataFrame) -> DataFrame:
    """Upsert non-null prices into the coin table, adding ``ticks`` and an ``action`` per row."""
    return upsert(crypto, prices.dropna(subset=["usd_month_avg"]), PRICE_KEY).fillna(
        {"ticks": 0}
    )


def peg_stablecoins(
    fx: DataFrame, months: Collection[date] | None = None, mid_rate_only: bool = False
) -> DataFrame:
    """Upsert a copy of the USD rates for each stablecoin into the fiat table, adding an ``action`` per row.

    ``mid_rate_only`` fills both rate columns from the USD bank mid rate.
    """
    usd_rates = fx.filter(
        (F.col("currency") == DOLLAR) & in_months("month_start", months)
    )
    if mid_rate_only:
        usd_rates = usd_rates.withColumn("rate_month_avg", F.col("rate_ttm"))
    pegged_rates = usd_rates.withColumn("currency", F.explode(F.lit(list(STABLECOINS))))
    return upsert(fx, pegged_rates.withColumn("source", F.lit(SOURCE_PEG)), RATE_KEY)


def get_valuation_rates(fx: DataFrame, crypto: DataFrame) -> DataFrame:
    """Return the ``jpy_rate`` used for valuation and its ``origin``, per currency and month.

    JPY is 1, stablecoins use the USD rate, coins use their USD price times the USD rate,
    and other currencies use their monthly average. Codes must match exactly.
    """
    currency, rate = F.col("currency"), F.col("rate")
    coins = crypto.filter(F.col("symbol").isin(*COINS))
    stored_rates = fx.selectExpr(
        *RATE_KEY, "rate_month_avg AS rate", "false AS is_coin"
    ).unionByName(
        coins.selectExpr(
            "symbol AS currency",
            "month_start",
            "usd_month_avg AS rate",
            "true AS is_coin",
        )
    )
    window = Window.partitionBy("month_start")
    enriched_rates = stored_rates.withColumns(
        {
            "dollar": F.max(F.when(currency == DOLLAR, rate)).over(window),
            "first_fiat": F.min(F.when(~F.col("is_coin"), currency)).over(window),
        }
    )

    def build_rate_struct(
        condition: Column, code: Column, jpy_rate: Column, origin: str
    ) -> Column:
        rate_or_null = F.when(condition, jpy_rate).try_cast(RATE_TYPE)
        return F.struct(
            code.alias("currency"),
            rate_or_null.alias("jpy_rate"),
            F.lit(origin).alias("origin"),
        )

    is_fiat = ~F.col("is_coin")
    candidate_rates = F.array(
        build_rate_struct(
            is_fiat & (currency == F.col("first_fiat")), F.lit(YEN), F.lit(1), "yen"
        ),
        *(
            build_rate_struct(currency == DOLLAR, F.lit(code), rate, "peg")
            for code in STABLECOINS
        ),
        build_rate_struct(~is_fiat, currency, exact_product(rate, "dollar"), "crypto"),
        build_rate_struct(
            ~currency.isin(YEN, *STABLECOINS, *COINS), currency, rate, "fiat"
        ),
    )
    rates = enriched_rates.select("month_start", F.inline(candidate_rates)).dropna(
        subset=["jpy_rate"]
    )
    return rates.select(*RATE_KEY, "jpy_rate", "origin")


def forward_fill_rates(fx: DataFrame, max_age: int = 1) -> DataFrame:
    """Forward-fill each currency's monthly rate for up to ``max_age`` months.

    Every currency has rows from the table's first month to ``max_age`` months after its last.
    ``status`` is ``own``, ``carried`` or ``missing``. Non-positive rates are ignored.
    """
    first_month, last_month = month_span(fx, "month_start")
    valid_rate = F.when(
        F.col("rate_month_avg") > 0, F.struct("rate_month_avg", "month_start")
    ).alias("own")
    series = fill_months(
        fx.select(*RATE_KEY, valid_rate),
        ["currency"],
        first_month,
        F.add_months(last_month, max_age),
    )
    filled_rate = F.last("own", ignorenulls=True).over(
        month_window(["currency"]).rowsBetween(-max_age, 0)
    )
    status = (
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("used"), "carried")
        .otherwise("missing")
    )
    return series.withColumn("used", filled_rate).select(
        *RATE_KEY,
        F.col("used.rate_month_avg").alias("jpy_rate"),
        F.col("used.month_start").alias("rate_month"),
        status.alias("status"),
    )
