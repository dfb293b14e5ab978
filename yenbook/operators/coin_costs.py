"""Cost basis, in yen, of cryptocurrency holdings and disposals.

FIFO and moving average are usually computed by iterating over an account's trades. Here they use running
aggregates instead, so that a single high-volume wallet is distributed across multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.entries import has_flow, is_deleted, is_transfer, net_flow_value
from yenbook.operators.balances import BOOKING_ORDER, HOLDING_KEY
from yenbook.operators.running import (
    following,
    latest,
    preceding_min,
    running_sum,
    with_opening_state,
    with_running_aggregates,
)
from yenbook.schemas import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import COINS


def _get_trades_with_holdings(ledger: DataFrame) -> DataFrame:
    """Return coin trades with the units ``acquired`` to date, ``held_before`` the trade and ``covered`` by holdings.

    Holdings are floored at zero, so they equal the running sum of net units plus the largest shortfall
    below zero that the sum has reached so far.
    """
    trades = ledger.filter(
        F.col("currency").isin(*COINS)
        & has_flow("IN", "OUT")
        & (F.col("amount") > 0)
        & F.isnotnull("jpy_amount")
        & ~is_deleted()
        & ~is_transfer()
    ).select(
        *HOLDING_KEY,
        *BOOKING_ORDER,
        "flow_type",
        "amount",
        "jpy_amount",
        net_flow_value("amount").alias("change"),
    )
    cumulative = with_running_aggregates(
        materialize(trades),
        HOLDING_KEY,
        BOOKING_ORDER,
        {
            "net_units": running_sum("change"),
            "acquired": running_sum(F.greatest("change", F.lit(0))),
        },
        {"lowest": preceding_min("net_units")},
    )
    covered = (
        F.when(has_flow("OUT"), F.least("amount", "held_before"))
        .otherwise(0)
        .cast(AMOUNT_TYPE)
    )
    return materialize(
        cumulative.withColumn(
            "held_before",
            F.expr("net_units - change - least(lowest, 0)").cast(AMOUNT_TOTAL_TYPE),
        )
        .withColumn("covered", covered)
        .drop("net_units", "lowest")
    )


def fifo_costs(ledger: DataFrame) -> DataFrame:
    """Compute each disposal's FIFO cost basis. Units in excess of holdings are ``uncovered`` and have zero cost.

    Lots and disposals each map to intervals over an account's cumulative acquired units. Each interval
    between two adjacent boundaries belongs to one lot and at most one disposal, which are found by
    scanning the boundaries in descending order.
    """
    is_lot = has_flow("IN")
    end_offset = F.when(is_lot, F.col("acquired")).otherwise(
        F.expr("acquired - held_before + covered")
    )
    trades = _get_trades_with_holdings(ledger)
    boundaries = trades.filter(is_lot | (F.col("covered") > 0)).select(
        *HOLDING_KEY,
        "id",
        (-end_offset).cast(AMOUNT_TOTAL_TYPE).alias("from_end"),
        F.when(is_lot, F.expr("double(jpy_amount) / double(amount)")).alias(
            "lot_unit_cost"
        ),
        F.when(~is_lot, F.col("id")).alias("disposal_id"),
    )
    intervals = with_running_aggregates(
        boundaries,
        HOLDING_KEY,
        ["from_end", "id"],
        {
            "unit_cost": latest("lot_unit_cost"),
            "disposal": latest("disposal_id"),
            "next_cut": following("from_end"),
        },
    )
    costs = intervals.groupBy(F.col("disposal").alias("id")).agg(
        F.expr("sum(double(coalesce(next_cut, 0) - from_end) * unit_cost)").alias(
            "cost_jpy"
        )
    )
    return (
        trades.filter(~is_lot)
        .join(costs, "id", "left")
        .select(
            "id",
            *HOLDING_KEY,
            "covered",
            F.expr("amount - covered").cast(AMOUNT_TYPE).alias("uncovered"),
            F.col("jpy_amount").alias("proceeds_jpy"),
            F.coalesce("cost_jpy", F.lit(0.0)).alias("cost_jpy"),
        )
    )


def moving_average_costs(ledger: DataFrame) -> DataFrame:
    """Compute holdings and their moving-average cost basis after each trade. Disposals release cost pro rata."""
    trades = _get_trades_with_holdings(ledger).withColumns(
        {
            "units_held": F.expr("greatest(held_before + change, 0)").cast(
                AMOUNT_TOTAL_TYPE
            ),
            "share_kept": F.expr(
                "coalesce(try_divide(double(held_before - covered), double(held_before)), 0)"
            ),
            "share_sold": F.expr(
                "coalesce(try_divide(double(covered), double(held_before)), 0)"
            ),
            "paid": F.when(
                has_flow("IN"), F.col("jpy_amount").cast("double")
            ).otherwise(0.0),
        }
    )
    updates = trades.select(
        *HOLDING_KEY, *BOOKING_ORDER, "units_held", "share_kept", "share_sold", "paid"
    )
    costs = with_opening_state(
        updates,
        HOLDING_KEY,
        BOOKING_ORDER,
        "cost_before",
        F.col("share_kept"),
        F.col("paid"),
    )
    return costs.selectExpr(
        "id",
        *HOLDING_KEY,
        "units_held",
        "cost_before * share_kept + paid AS cost_held_jpy",
        "if(share_sold = 0, 0, cost_before * share_sold) AS cost_released_jpy",
    )
