"""Yen cross rates for currencies that are quoted only against other foreign currencies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import month_of
from yenbook.operators.joins import (
    Join,
    first_per_key,
    choose_join_strategy,
    last_per_key,
)
from yenbook.sources.payloads import FETCH_ORDER, fiat_quotes
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import YEN


def _build_rate_edges(payloads: DataFrame) -> DataFrame:
    """Build monthly rate edges in both directions, where ``worth`` is the price of one ``currency`` unit in ``via``."""
    quotes = fiat_quotes(payloads.filter(F.col("kind") == "snapshot")).filter(
        "quote > 0 AND currency != base"
    )
    pair = F.sort_array(F.array("base", "currency"))
    keyed_quotes = quotes.withColumns(
        {"month_start": month_of("quote_date"), "pair": pair}
    ).drop("kind")
    latest_quotes = last_per_key(
        keyed_quotes, ["month_start", "pair"], ["quote_date", *FETCH_ORDER]
    )
    return latest_quotes.selectExpr(
        "month_start",
        "stack(2, base, currency, quote, currency, base, 1 / quote) AS (currency, via, worth)",
    )


def _expand_frontier(
    edges: DataFrame, levels: list[DataFrame], join: Join
) -> DataFrame:
    """Return the next breadth-first search level: the currencies one hop further from the yen.

    Edges are bidirectional, so any neighbour that was already visited is in one of the last two levels.
    """
    frontier = levels[-1].selectExpr(
        "month_start", "currency AS via", "hops", "jpy_rate"
    )
    neighbours = join(edges, frontier, ["month_start", "via"], "inner").selectExpr(
        "month_start",
        "currency",
        "hops + 1 AS hops",
        "via",
        "worth * jpy_rate AS jpy_rate",
    )
    with_visited = reduce(DataFrame.unionByName, levels[-2:], neighbours)
    shortest_paths = first_per_key(
        with_visited, ["month_start", "currency"], ["hops", "via"]
    )
    return shortest_paths.filter(F.col("hops") > len(levels))


def cross_rates(payloads: DataFrame) -> DataFrame:
    """Compute each currency's monthly yen rate along the shortest path of snapshot quotes, with no hop limit.

    ``hops`` is the path length and ``via`` is the next currency on the path; ties are broken by the lowest
    ``via`` code. The breadth-first search starts from the yen and processes all months at once.
    """
    edges = materialize(_build_rate_edges(payloads).filter(F.col("currency") != YEN))
    join = choose_join_strategy(edges)
    direct_quotes = edges.filter(F.col("via") == YEN)
    levels = [
        direct_quotes.selectExpr(
            "month_start", "currency", "1 AS hops", "via", "worth AS jpy_rate"
        )
    ]
    while not levels[-1].isEmpty():
        levels.append(materialize(_expand_frontier(edges, levels, join)))
    return reduce(DataFrame.unionByName, levels)
