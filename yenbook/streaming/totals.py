"""Streaming aggregations. They use no watermark, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yenbook.functions.dates import iso_date, months_late, trade_month, utc_day
from yenbook.functions.entries import has_flow, net_flow_value, on_dashboard
from yenbook.functions.numbers import yen_sum
from yenbook.functions.text import strip
from yenbook.jobs.history import filter_unseen, union_with_stored
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.scratch import materialize
from yenbook.streaming.feeds import build_store_writer


def keep_dashboard_totals(books: Books, entries: DataFrame) -> DataStreamWriter:
    """Maintain ``dashboard_totals`` (income, spending and net flow per month and segment) from new entries.

    The streaming state has only four rows per month, so the table is fully overwritten after each micro-batch.
    """
    totals_df = (
        entries.filter(has_flow("IN", "OUT") & on_dashboard())
        .groupBy(trade_month(), "segment")
        .agg(
            F.count("*").alias("entries"),
            yen_sum("jpy_amount", has_flow("IN")).alias("in_jpy"),
            yen_sum("jpy_amount", has_flow("OUT")).alias("out_jpy"),
            yen_sum(net_flow_value()).alias("net_jpy"),
        )
    )

    def write_totals(batch_df: DataFrame, step: CommitStep) -> None:
        books.commit(step, dashboard_totals=Replace(batch_df))

    return build_store_writer(
        totals_df, books, "dashboard_totals", write_totals
    ).outputMode("complete")


def watch_late_entries(books: Books, requests: DataFrame) -> DataStreamWriter:
    """Maintain ``late_entries``: counts of manual entries for open, closed and future months, per day received.

    The daily sync revalues only open months, so entries for closed months keep their original rate.
    """
    arrivals = requests.select(
        "request_id",
        utc_day("received_at").alias("received_day"),
        months_late(iso_date(strip("trade_date")), "received_at").alias("delay"),
    )
    return build_store_writer(
        arrivals, books, "late_entries", partial(_update_totals_for_batch, books)
    )


def _update_totals_for_batch(
    books: Books, arrivals: DataFrame, step: CommitStep
) -> None:
    # Request IDs must be retained indefinitely, so they are stored in a table. Streaming deduplication would keep
    # them all in state and shuffle every duplicate of a request to the same task.
    new_requests_df = materialize(
        filter_unseen(books, "counted_requests", arrivals, "request_id").distinct()
    )
    delay = F.col("delay")
    conditions = {
        "requests": F.lit(True),
        "undated": F.isnull(delay),
        "open_month": delay.between(0, 1),
        "closed_month": delay > 1,
        "future_month": delay < 0,
    }
    counts_df = new_requests_df.select(
        "received_day",
        *(F.when(condition, 1).alias(name) for name, condition in conditions.items())
    )
    aggregations = (F.zeroifnull(F.sum(name)).alias(name) for name in conditions)
    daily_totals_df = (
        union_with_stored(books, "late_entries", counts_df)
        .groupBy("received_day")
        .agg(*aggregations)
    )
    books.commit(
        step,
        late_entries=Replace(daily_totals_df),
        counted_requests=Append(new_requests_df.select("request_id")),
    )
