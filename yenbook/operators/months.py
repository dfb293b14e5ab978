"""Monthly time series: gap filling, previous-month values and month filters.

Window inputs already have one row per key and month, so partition size is bounded by the number of months.
"""

import math
from collections.abc import Collection, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yenbook.functions.dates import (
    date_literal,
    in_months,
    month_before,
    month_of,
    parse_month,
)
from yenbook.functions.text import ColumnOrName
from yenbook.operators.sieves import split_by_bloom_filter
from yenbook.session import SLICE_ROWS, option, get_shuffle_partitions


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_start")


def month_range(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the array of months from ``first`` to ``last``, or null if the range is empty."""
    return F.when(
        F.date_diff(last, first) >= 0,
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    )


def month_span(rows: DataFrame, day: str) -> tuple[Column, Column]:
    """Return the first and last month of a date column as scalar subqueries, for use in any other DataFrame."""
    bounds = rows.agg(F.array(month_of(F.min(day)), month_of(F.max(day)))).scalar()
    return bounds[0], bounds[1]


def fill_months(
    monthly: DataFrame,
    keys: Sequence[str],
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps so that each key has a row for every month from ``first`` to ``last``. Added rows have null values.

    The bounds default to the key's own first and last month. Each row is exploded over the missing months after it,
    which avoids joining a calendar table.
    """
    month = F.col("month_start")
    window = month_window(keys)
    start = (
        month
        if first is None
        else F.when(F.isnull(F.lag(month).over(window)), first).otherwise(month)
    )
    stop = F.coalesce(
        F.add_months(F.lead(month).over(window), -1), month if last is None else last
    )
    spans = monthly.withColumns({"_start": start, "_stop": stop})
    filled = spans.withColumn("_month", F.explode(month_range("_start", "_stop")))
    is_original = F.col("_month") == month
    value_cols = [
        name for name in monthly.columns if name not in (*keys, "month_start")
    ]
    original_values = (
        F.when(is_original, F.col(f"`{name}`")).alias(name) for name in value_cols
    )
    return filled.select(*keys, F.col("_month").alias("month_start"), *original_values)


def fill_years(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill gaps so that each key has all twelve months of every year it appears in. Added rows have null values."""
    with_year = monthly.withColumn("_year", F.trunc("month_start", "year"))
    return fill_months(
        with_year, [*keys, "_year"], F.col("_year"), F.add_months("_year", 11)
    ).drop("_year")


def previous_month(
    value: ColumnOrName, keys: Sequence[str], default: int | None = 0
) -> Column:
    """Return the key's value in the previous calendar month, or ``default`` if it has no row for that month."""
    window = month_window(keys)
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(value).over(window)).otherwise(default)


def filter_and_pad_months(
    rows: DataFrame, day: str, months: Collection[date] | None
) -> DataFrame:
    """Filter to rows whose ``day`` is in ``months``, if given, and add one null placeholder row per month.

    Placeholder rows do not affect sums, but ensure that months with no data still appear in reports.
    """
    if months is None:
        return rows
    exploded_months = F.explode(F.array(*map(date_literal, months)).cast("array<date>"))
    placeholders = rows.sparkSession.range(1, numPartitions=1).select(
        exploded_months.alias(day)
    )
    return rows.filter(in_months(day, months)).unionByName(
        placeholders, allowMissingColumns=True
    )


class MonthFilter:
    """A report filter for one ``YYYY-MM`` month, or ``None`` for all months. Malformed values are rejected."""

    def __init__(self, month: str | None):
        self._months = None if month is None else [parse_month(month)]

    def entries(self, ledger: DataFrame) -> DataFrame:
        """Filter the ledger to the selected month."""
        return (
            ledger
            if self._months is None
            else ledger.filter(in_months("trade_date", self._months))
        )

    def with_month_before(self, ledger: DataFrame) -> DataFrame:
        """Filter the ledger to the selected and previous months, padded so that both appear even if empty."""
        return filter_and_pad_months(
            ledger,
            "trade_date",
            self._months and [month_before(self._months[0]), *self._months],
        )

    def keep(self, report: DataFrame) -> DataFrame:
        """Filter a monthly report to the selected month."""
        return (
            report
            if self._months is None
            else report.filter(in_months("month_start", self._months))
        )


def distinct_months(rows: DataFrame, day: ColumnOrName) -> list[date]:
    """Return the sorted distinct months of a date column. There are few enough to collect to the driver."""
    months = rows.select(month_of(day).alias("month")).dropna().distinct()
    return sorted(row.month for row in months.collect())


def repartition_by_trade_month(entries: DataFrame) -> DataFrame:
    """Rebalance entries so that each partition holds few months and large months span several partitions."""
    return (
        entries.withColumn("_month", month_of("trade_date"))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def is_clustered_by_month(entries: DataFrame) -> bool:
    """Return whether most entries are in a partition with at least ``SLICE_ROWS`` rows of the same month.

    Such entries, as in a ledger kept in booking order, can be written by month without a shuffle.
    """
    partition_counts = entries.groupBy(
        F.spark_partition_id(), month_of("trade_date")
    ).count()
    is_large = F.col("count") >= option(entries.sparkSession, SLICE_ROWS)
    return bool(
        partition_counts.agg(
            F.sum(F.when(is_large, F.col("count"))) * 2 > F.sum("count")
        ).first()[0]
    )


def join_in_place(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``join_by_month`` to entries already clustered by month, shuffling only those that may have a change."""
    candidates, unchanged = split_by_bloom_filter(
        entries, changes, "id", changes.count()
    )
    return join_by_month(candidates, changes).unionByName(
        unchanged, allowMissingColumns=True
    )


def join_by_month(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Left-join entries to at most one change per ``id``, returning equal-sized partitions clustered by month.

    Each change must carry its entry's ``ledger_month``. A plain join would scatter each month across all partitions,
    requiring a second shuffle on write. Instead, months get consecutive offset ranges sized by row count, and the full
    range is split evenly into partitions. On both sides, the id's hash determines a row's offset within its month.
    """
    spark = entries.sparkSession
    months = (
        entries.groupBy(month_of("trade_date").alias("_month"))
        .agg(F.count("*").alias("_size"))
        .toArrow()
    )
    months = months.sort_by("_month")
    starts = np.append(0, np.cumsum(months["_size"].to_numpy()))
    total_rows = max(int(starts[-1]), 1)
    num_partitions = min(
        math.ceil(total_rows / option(spark, SLICE_ROWS)), get_shuffle_partitions(spark)
    )
    # Safe to broadcast: this table has one row per month.
    month_offsets = F.broadcast(
        spark.createDataFrame(
            months.append_column("_start", pa.array(starts[:-1], pa.int64()))
        )
    )
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64(id), _size)) * {num_partitions} div {total_rows}) AS task"
    )

    def assign_partitions(
        rows: DataFrame, month: Column, struct_name: str
    ) -> DataFrame:
        packed = rows.select(
            month.alias("month"),
            "id",
            F.struct(*rows.drop("id").columns).alias(struct_name),
        )
        return packed.join(month_offsets, F.expr("month <=> _month")).select(
            partition_id, "id", struct_name
        )

    sides = assign_partitions(
        entries, month_of("trade_date"), "entry"
    ), assign_partitions(changes, F.col("ledger_month"), "change")
    combined = DataFrame.unionByName(*sides, allowMissingColumns=True).repartitionById(
        num_partitions, "task"
    )
    change = F.first("change", ignorenulls=True).over(Window.partitionBy("task", "id"))
    return (
        combined.withColumn("change", change)
        .filter(F.isnotnull("entry"))
        .select("id", "entry.*", "change.*")
    )
