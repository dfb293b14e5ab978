"""Split CSV files of any size into *parts*: record-aligned byte ranges that a single task can process.

A line break ends a record only outside quotes, that is, after an even number of them, and a task starting mid-file
cannot know how many came before. A large file is therefore first scanned in byte ranges, each of which reports its
quote count and its last line break for either parity. A running sum of the counts then gives each range's actual
parity, and thus the valid split points. This is the two-pass approach described in Ge et al., "Speculative Distributed
CSV Data Parsing", 2019.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yenbook.session import MAX_RECORD_BYTES, MAX_UPLOAD_BYTES, option
from yenbook.sources.listings import FILE_SCHEMA, read_range
from yenbook.sources.scratch import materialize
from yenbook.workers import map_batches

_BYTES_PER_TASK = 32 * 2**20
_BYTES_PER_BATCH = 4 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_HEAD_BYTES = 4096


def as_single_parts(uploads: DataFrame) -> DataFrame:
    """Represent each upload as a single part covering the whole file."""
    return uploads.withColumns(
        {
            "start": F.lit(0).cast("bigint"),
            "end": F.col("length"),
            "is_unclosed": F.lit(False),
        }
    )


def split_files(uploads: DataFrame) -> DataFrame:
    """Split non-empty uploads into parts of about ``spark.yenbook.largestUploadBytes``, from ``start`` to ``end``.

    A part exceeds that size only if its first record does. Splits fall on record boundaries up to a file's first
    error; anything after it is rejected anyway. ``is_unclosed`` flags files with an odd number of quotes.
    """
    split_size = option(uploads.sparkSession, MAX_UPLOAD_BYTES)
    ranges = uploads.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_size)))
    )
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_size, "length"))
    schema = f"{ranges.schema.toNullable().toDDL()}, quotes bigint, cuts array<bigint>"
    upload_window = Window.partitionBy("upload_id").orderBy("start")
    starts_in_quotes = (
        (F.sum("quotes").over(upload_window) - F.col("quotes")) % 2
    ).cast("int")
    split_offset = F.when(
        F.col("end") < F.col("length"), F.get("cuts", starts_in_quotes)
    ).otherwise(F.col("end"))
    is_unclosed = F.sum("quotes").over(Window.partitionBy("upload_id")) % 2 == 1
    scanned_df = map_batches(_repartition_by_bytes(ranges), _scan_ranges, schema)
    parts = scanned_df.withColumns(
        {"end": split_offset, "is_unclosed": is_unclosed}
    ).filter(F.isnotnull("end"))
    return materialize(
        parts.withColumn("start", F.lag("end", 1, 0).over(upload_window)).drop(
            "quotes", "cuts"
        )
    )


def with_bodies(parts: DataFrame) -> DataFrame:
    """Add each part's text as ``body`` and the reason to reject its upload, if any, as ``file_fault``.

    The reason is ``changed`` if the file has changed since it was listed, and ``bad_encoding`` if the part is not valid
    UTF-8. A part whose first record exceeds ``spark.yenbook.largestRecordBytes`` is not read. It is flagged as
    ``broken_quoting`` if a quote is never closed, and as ``too_large`` otherwise.
    """
    max_part_bytes = sum(
        option(parts.sparkSession, name)
        for name in (MAX_RECORD_BYTES, MAX_UPLOAD_BYTES)
    )
    is_overlong = F.col("end") - F.col("start") > max_part_bytes
    end = F.when(is_overlong, F.col("start")).otherwise(F.col("end"))
    ranges = parts.withColumns({"is_overlong": is_overlong, "end": end})
    content_df = map_batches(
        _repartition_by_bytes(ranges),
        _read_parts,
        f"{ranges.schema.toNullable().toDDL()}, content binary",
    )
    text = F.col("content").cast("string")
    error_code = (
        F.when(F.isnull("content"), "changed")
        .when(
            F.col("is_overlong"),
            F.when(F.col("is_unclosed"), "broken_quoting").otherwise("too_large"),
        )
        .when(~F.is_valid_utf8(text), "bad_encoding")
    )
    body = F.coalesce(F.make_valid_utf8(text), F.lit(""))
    return content_df.select(
        *parts.drop("end", "is_unclosed").columns,
        body.alias("body"),
        error_code.alias("file_fault"),
    )


def _repartition_by_bytes(ranges: DataFrame) -> DataFrame:
    """Repartition file ranges by the bytes they cover, which Spark cannot estimate from these small metadata rows."""
    [(num_ranges, total_bytes)] = ranges.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start") + _HEAD_BYTES)
    ).collect()
    num_partitions = max(
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
        ranges.sparkSession.sparkContext.defaultParallelism,
    )
    split_size = option(ranges.sparkSession, MAX_UPLOAD_BYTES)
    partition_key = F.pmod(F.xxhash64("upload_id"), num_partitions) + F.expr(
        f"(start + end) div {2 * split_size}"
    )
    return ranges.repartitionById(
        num_partitions if num_ranges else 1,
        F.pmod(partition_key, num_partitions).cast("int"),
    )


def _read_byte_ranges(ranges: pa.RecordBatch) -> Iterator[bytes | None]:
    rows = ranges.select([*FILE_SCHEMA.names, "start", "end"]).to_pylist()
    return (read_range(row, row["start"], row["end"]) for row in rows)


def _scan_ranges(ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Add each range's quote count as ``quotes`` and its candidate split offsets as ``cuts``.

    The two offsets mark the end of the last record if the range starts outside or inside quotes, respectively.
    """
    quote_counts, split_offsets = [], []
    for start, content in zip(ranges["start"].to_pylist(), _read_byte_ranges(ranges)):
        data = np.frombuffer(content or b"", np.uint8)
        quotes, newlines = np.flatnonzero(data == ord('"')), np.flatnonzero(
            (data == ord("\n")) | (data == ord("\r"))
        )
        is_odd = np.searchsorted(quotes, newlines) % 2 == 1
        quote_counts.append(len(quotes))
        split_offsets.append(
            [
                start + offsets[-1] + 1 if len(offsets) else None
                for offsets in (newlines[~is_odd], newlines[is_odd])
            ]
        )
    with_counts = ranges.append_column("quotes", pa.array(quote_counts, pa.int64()))
    yield with_counts.append_column(
        "cuts", pa.array(split_offsets, pa.list_(pa.int64()))
    )


def _read_parts(parts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    batch_ids = (
        np.cumsum(parts["end"].to_numpy() - parts["start"].to_numpy())
        // _BYTES_PER_BATCH
    )
    for batch_id in np.unique(batch_ids):
        batch = parts.filter(batch_ids == batch_id)
        yield batch.append_column(
            "content", pa.array(_read_byte_ranges(batch), pa.binary())
        )
