"""Bucketed Parquet tables for key lookups whose cost scales with the size of the batch.

Tables are bucketed by key, so a large batch is shuffled to match the buckets without shuffling the table.
A small batch is pushed down as a filter instead. Spark then prunes buckets, Bloom filters skip row groups with no
matching keys, and in the remaining row groups only pages near the keys' ``slot`` values (the sort key) are read.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.functions.fingerprints import pack_hash, unpack_hash
from yenbook.functions.ranges import in_keys, in_covering_ranges
from yenbook.operators.joins import fits_broadcast
from yenbook.session import KEYS_PER_BUCKET, get_max_filter_keys, option
from yenbook.sources.scratch import materialize

_MAX_BUCKETS = 2**16
_PAGE_ROWS = 200
_ROW_GROUP_ROWS = 100_000
# Each row group is probed with every key in a small batch, so the false positive rate must be far below 1 / batch size.
_BLOOM_FILTER_FPP = 1e-6


@dataclass(frozen=True)
class KeyTable:
    """Metadata for a stored table with one row per ``key``: its relative ``folder``, schema (``layout``) and size."""

    folder: str
    key: str
    layout: str
    rows: int
    buckets: int

    @classmethod
    def write(cls, df: DataFrame, key: str, num_rows: int, root: str) -> "KeyTable":
        """Write about ``num_rows`` rows to a new folder, with a power-of-two bucket count and one file per bucket."""
        spark = df.sparkSession
        with_slot_df = df.withColumn("slot", _bit_reversed_hash(key))
        num_buckets = min(
            2
            ** (math.ceil(num_rows / option(spark, KEYS_PER_BUCKET)) - 1).bit_length(),
            _MAX_BUCKETS,
        )
        table = cls(
            uuid4().hex,
            key,
            with_slot_df.schema.toNullable().toDDL(),
            num_rows,
            num_buckets,
        )
        data_skipping_options = {
            "parquet.page.row.count.limit": _PAGE_ROWS,
            "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
            f"parquet.enable.dictionary#{key}": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": min(
                num_rows // num_buckets + 1, _ROW_GROUP_ROWS
            ),
            f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
        }
        writer = (
            _repartition_by_bucket(df, key, num_buckets)
            .withColumn("slot", _bit_reversed_hash(key))
            .write.bucketBy(num_buckets, key)
        )
        # Unlike the default codec, zstd halves the size of hex strings, which make up most of these tables.
        writer = writer.sortBy("slot").option("compression", "zstd")
        with _temp_table_name(spark) as name:
            writer.saveAsTable(
                name, "parquet", path=f"{root}/{table.folder}", **data_skipping_options
            )
        return table

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read all rows, including ``slot``, into a DataFrame that retains the bucketing metadata."""
        storage_clause = f"USING parquet CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION :path"
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({self.layout}) {storage_clause}",
                {"path": f"{root}/{self.folder}"},
            )
            return spark.table(name)


class KeyBatch:
    """The distinct keys of a batch, materialized for lookups in multiple tables."""

    def __init__(self, batch: DataFrame, key: str):
        self._keys = materialize(batch.select(key).dropna().distinct())
        self._count = self._keys.count()
        self._filter = None
        if self._count <= get_max_filter_keys(batch.sparkSession):
            slot_by_key = dict(
                self._keys.select(key, _bit_reversed_hash(key)).collect()
            )
            self._filter = in_keys(key, slot_by_key) & in_covering_ranges(
                "slot", slot_by_key.values()
            )

    def rows_of(self, table: KeyTable, root: str) -> DataFrame:
        """Return the table's rows that match a key in this batch."""
        spark = self._keys.sparkSession
        df = table.read(spark, root)
        if self._filter is not None:
            return df.filter(self._filter).drop("slot")
        if table.rows < self._count and fits_broadcast(df):
            return F.broadcast(df).join(self._keys, table.key).drop("slot")
        if self._count > 2 * table.buckets * option(spark, KEYS_PER_BUCKET):
            # Too few buckets to parallelize this batch. Shuffle the table, which is less than half the batch's size.
            return (
                df.repartition(table.key)
                .join(self._keys, table.key, "left_semi")
                .drop("slot")
            )
        return df.join(
            self._keys.repartition(table.buckets, table.key), table.key, "left_semi"
        ).drop("slot")


def _repartition_by_bucket(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Repartition into one partition per bucket, packing hash strings to reduce shuffle size."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    packed_df = df.withColumns(
        {
            "_bucket": F.pmod(F.hash(key), num_buckets),
            **{name: pack_hash(name) for name in string_cols},
        }
    )
    shuffled_df = packed_df.repartitionById(num_buckets, "_bucket").drop("_bucket")
    return shuffled_df.withColumns({name: unpack_hash(name) for name in string_cols})


def _bit_reversed_hash(key: str) -> Column:
    """Bit-reverse the key's hash, whose low bits select the bucket, so each bucket is a contiguous range of slots."""
    bits = F.lpad(F.bin(F.pmod(F.hash(key).cast("bigint"), 2**32)), 32, "0")
    return F.conv(F.reverse(bits), 2, 10).cast("bigint")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit, leaving its files in place.

    A catalog table is needed because Spark stores bucketing metadata nowhere else.
    """
    name = f"yenbook_keys_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
