"""Helpers for running this package's Arrow functions on executors with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName
from yenbook.llm.arrow_texts import slice_by_bytes
from yenbook.workers import ship_library

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BYTES_PER_STEP = 2**20


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Each group is held in memory, so its size must be bounded."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_texts(
    spark: SparkSession,
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    sql_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF returning ``sql_type``, on about a megabyte of whole texts at a time.

    Only the text column leaves the JVM, so other columns may have any name and type. Invalid UTF-8 bytes are
    converted to replacement characters.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in slice_by_bytes(texts, _TEXT_BYTES_PER_STEP)
            ]
        )
        release_memory()
        return results

    ship_library(spark)
    return F.arrow_udf(process_batch, sql_type)(F.make_valid_utf8(text))


def split_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


@contextmanager
def batches_of(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about ``most_bytes`` for actions inside the block. A larger row is still sent whole.

    Each running task holds several off-heap copies of its batch. The previous setting is restored on exit.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
