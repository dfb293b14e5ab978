"""DataFrame helpers for expensive per-row operations, such as decoding and hashing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.sources.files import count_inputs


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, but evaluate each expression only once.

    Predicate pushdown copies a computed column's entire expression into any downstream filter on it.
    Spark does not push down filters on generator output, so the values go through a single-row generator.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(struct_col))
    )


def spread(rows: DataFrame) -> DataFrame:
    """Rebalance a batch DataFrame's partitions by size if it has fewer input files than there are cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.hint("rebalance")
        if not rows.isStreaming and count_inputs(rows) < parallelism
        else rows
    )
