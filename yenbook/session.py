"""Spark session settings and library-specific tuning options."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Enlarge the codegen cache: a streaming job generates the same few hundred classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has min/max statistics, so history table scans can skip older data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Broadcast threshold for lookup tables, compared with their measured size in bytes.
BROADCAST_BYTES = "spark.yenbook.broadcastBytes"
# Minimum number of rows per slice when splitting an ordered group.
SLICE_ROWS = "spark.yenbook.sliceRows"
# Approximate number of blocking keys, such as description tokens, sorted per task during label prediction.
BLOCKING_KEYS_PER_TASK = "spark.yenbook.taskClues"
# Maximum number of directories per table or month partition before a streaming job compacts them.
MAX_FOLDERS = "spark.yenbook.mostFolders"
# Maximum size of a CSV file parsed by a single task. Larger files are split into chunks of about this size.
MAX_UPLOAD_BYTES = "spark.yenbook.largestUploadBytes"
# Maximum CSV record size guaranteed to be readable. A record must fit in a single value within one task.
MAX_RECORD_BYTES = "spark.yenbook.largestRecordBytes"
# Maximum number of ledger keys per bucket when writing a key index table.
KEYS_PER_BUCKET = "spark.yenbook.bucketKeys"
# Maximum bytes of Parquet input per micro-batch. A file above this limit is processed in its own batch.
BATCH_BYTES = "spark.yenbook.batchBytes"

_OPTION_DEFAULTS = {
    BROADCAST_BYTES: 32 * 2**20,
    SLICE_ROWS: 25_000,
    BLOCKING_KEYS_PER_TASK: 1_000_000,
    MAX_FOLDERS: 30,
    MAX_UPLOAD_BYTES: 8 * 2**20,
    MAX_RECORD_BYTES: 2**28,
    KEYS_PER_BUCKET: 1_000_000,
    BATCH_BYTES: 256 * 2**30,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("yenbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def option(spark: SparkSession, name: str) -> int:
    """Return a library tuning option from the session config, or its default if unset."""
    return int(spark.conf.get(name, str(_OPTION_DEFAULTS[name])))


def get_max_filter_keys(spark: SparkSession) -> int:
    """Return the limit on literal keys in a filter. Each task gets a copy, so it is far below the broadcast limit."""
    return min(option(spark, BROADCAST_BYTES) // 256, 5_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
