"""Joins and per-key aggregations that handle data skew."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from yenbook.functions.ranges import in_keys, in_covering_ranges
from yenbook.operators.sieves import split_by_bloom_filter
from yenbook.session import (
    BROADCAST_BYTES,
    get_max_filter_keys,
    option,
    get_shuffle_partitions,
)
from yenbook.sources.scratch import materialize

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]

# Per-row hash table overhead, excluding the values.
_ROW_OVERHEAD_BYTES = 48
# These types take at most _FIXED_WIDTH_BYTES per value, so their size can be estimated without reading them.
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_FIXED_WIDTH_BYTES = 16
# The size of a content hash, the longest key type.
_KEY_BYTES = 32
# Salt buckets are hash-partitioned, so keep them small enough that several can share a task without overloading it.
_SALTS_PER_SHARE = 32
_SAMPLES_PER_TASK = 200


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to the lookup ``table``.

    The table's size is estimated first. A small table is broadcast to avoid shuffling the facts. With a
    large one, each hot key is salted across tasks in proportion to its share of the fact rows.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    ``tasks`` sets the partition count of a shuffle join. By default, Spark sizes partitions by compressed bytes,
    which greatly underestimates the memory used by short, repetitive rows.
    """
    return choose_join_strategy(table, tasks)(facts, table, list(keys), how)


def choose_join_strategy(table: DataFrame, tasks: int | None = None) -> Join:
    """Return the join function ``lookup_join`` would use, for reuse across tables no larger than this one."""
    return (
        _broadcast_join if fits_broadcast(table) else partial(_salted_join, tasks=tasks)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    [(total_bytes,)] = table.agg(
        F.sum(_estimate_row_bytes(table) + _ROW_OVERHEAD_BYTES)
    ).collect()
    return (total_bytes or 0) <= option(table.sparkSession, BROADCAST_BYTES)


def _estimate_row_bytes(table: DataFrame) -> Column:
    variable_width_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    )
    return sum(
        sizes,
        F.lit(
            _FIXED_WIDTH_BYTES * (len(table.columns) - len(variable_width_cols))
        ).cast("bigint"),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size allows. Use for joins whose keys cannot be skewed."""
    return F.broadcast(table) if fits_broadcast(table) else table


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a superset of the rows whose ``key``, an id or a hash, occurs in the batch.

    An outer or anti join cannot broadcast its preserved side, so even a tiny batch would shuffle all the table's
    keys. To avoid that, prefilter by exact keys for a small batch, or with a Bloom filter for a large one.
    Ids mostly increase over time, so id ranges are also pushed down to the scan to skip most historical data.
    """
    keys = batch.select(key)
    if keys.dtypes[0][1] != "bigint":
        return _prefilter_by_keys(table, keys, keys.count())
    [(key_count, min_key, max_key)] = keys.agg(
        F.count(key), F.min(key), F.max(key)
    ).collect()
    if key_count > get_max_filter_keys(batch.sparkSession):
        return _prefilter_by_keys(
            table.filter(F.col(key).between(min_key, max_key)), keys, key_count
        )
    ids = {key_value for (key_value,) in keys.dropna().collect()}
    return table.filter(in_keys(key, ids) & in_covering_ranges(key, ids))


def _prefilter_by_keys(table: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    [key] = keys.columns
    is_small = key_count * (_KEY_BYTES + _ROW_OVERHEAD_BYTES) <= option(
        keys.sparkSession, BROADCAST_BYTES
    )
    return (
        table.join(F.broadcast(keys), key, "left_semi")
        if is_small
        else split_by_bloom_filter(table, keys, key, key_count)[0]
    )


def _broadcast_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return facts.join(F.broadcast(table), keys, how)


def _shuffle_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        facts = facts.repartition(tasks, *keys)
        table = table.repartition(tasks, *keys)
    return facts.join(table, keys, how)


def _find_hot_keys(facts: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Return the keys (``_hot``) that exceed one task's share of a sample, and how many tasks each needs (``_shares``).

    The sample has a fixed number of rows per task, so the number of hot keys is roughly bounded by the task count.
    It affects only partitioning. The result is materialized so that both sides of the join see the same keys.
    """
    row_count = facts.count()
    sample_size = min(row_count, tasks * _SAMPLES_PER_TASK)
    tasks_per_key = F.ceil(F.count("*") / (sample_size // tasks + 1)).alias("_shares")
    sample = facts.select(F.struct(*keys).alias("_hot")).sample(
        sample_size / max(row_count, 1), seed=1
    )
    return materialize(sample.groupBy("_hot").agg(tasks_per_key).filter("_shares > 1"))


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    """Join with hot keys salted by a unique row id, which distributes even identical fact rows.

    The salted rows are materialized so that their partitioning is deterministic across task retries.
    """
    hot_keys = F.broadcast(
        _find_hot_keys(facts, keys, tasks or get_shuffle_partitions(facts.sparkSession))
    )
    if hot_keys.isEmpty():
        return _shuffle_join(facts, table, keys, how, tasks)
    is_hot = F.struct(*keys) == F.col("_hot")
    num_salts = F.coalesce(F.col("_shares") * _SALTS_PER_SHARE, F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts).alias(
        "_salt"
    )
    hot_facts = materialize(
        facts.join(hot_keys, is_hot).select("*", row_salt).drop("_hot", "_shares")
    )
    salted_facts = hot_facts.unionByName(
        facts.join(hot_keys, is_hot, "left_anti").withColumn("_salt", F.lit(0))
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    replicated_table = (
        table.join(hot_keys, is_hot, "left")
        .select("*", exploded_salts)
        .drop("_hot", "_shares")
    )
    return _shuffle_join(
        salted_facts, replicated_table, [*keys, "_salt"], how, tasks
    ).drop("_salt")


def materialize_deduplicated(df: DataFrame, key: str) -> DataFrame:
    """Materialize a log and deduplicate it by ``key``. Keys must be non-null, and rows sharing a key must be identical.

    Duplicates are detected from the keys alone. Full rows are shuffled only if there are too many duplicate keys
    to broadcast.
    """
    numbered = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    key_counts = numbered.groupBy(key).agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_copies")
    )
    duplicate_keys = materialize(key_counts.filter("_copies > 1").drop("_copies"))
    return (
        lookup_join(numbered, duplicate_keys, [key])
        .filter("_first IS NULL OR _first = _serial")
        .select(*df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any ``extra_aggs`` computed over all of the key's rows.

    Partial aggregation reduces each key's rows before the shuffle.
    """
    return _one_per_key(F.max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key``."""
    return _one_per_key(F.min_by, df, keys, order_by, extra_aggs)


def _one_per_key(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], extra_aggs
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return aggregated.select("*", "_row.*").drop("_row")


def upsert(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch into the table and return the result with the ``action`` taken per row.

    A batch row replaces the entire existing row, including with nulls. Batch-only columns are null in ``kept`` rows.
    Keys must be unique on each side.
    """
    combined = table.unionByName(
        batch.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    action = (
        F.when(F.count("_is_new") == 0, "kept")
        .when(F.count("*") == 1, "inserted")
        .otherwise("updated")
    )
    return last_per_key(combined, keys, ["_is_new"], action.alias("action")).select(
        *combined.columns[:-1], "action"
    )
