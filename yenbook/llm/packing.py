"""Pack documents into token sequences of near-equal length using Karmarkar-Karp differencing.

A document longer than one sequence is split into full-length chunks and a remainder. Chunks are hashed into pools of
bounded size, and each pool is partitioned into as few sequences as differencing can fit. Chunks are split further only
if padding would exceed a configured fraction. Token ids are little-endian unsigned 32-bit integers in binary columns.
They are materialized once and shuffled once, using only 16 bits for those steps where they fit.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.llm.arrow_texts import binary_array, flat_bytes, slice_by_bytes
from yenbook.llm.columns import pack_row, unpack_row
from yenbook.llm.differencing import pack_with_padding_limit
from yenbook.llm.tokens import ID_TYPE, Encoder, shared_encoder
from yenbook.llm.workers import batches_of, map_groups, release_memory
from yenbook.operators.joins import broadcast_if_small, lookup_join
from yenbook.operators.running import position, with_running_aggregates
from yenbook.sources.scratch import materialize
from yenbook.workers import map_batches

_TEXT_BYTES_PER_STEP = 2 * 2**20
# A batch includes the row that crosses this limit, so leave headroom for it to nearly always fit in one step.
_TEXT_BYTES_PER_BATCH = _TEXT_BYTES_PER_STEP * 7 // 8
# A sequence id is the pool id followed by this many bits for the sequence's index within the pool.
_WINDOW_BITS = 24


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    longest: int = 2048,
    key_col: str = "doc_id",
    text_col: str = "text",
    narrow: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into chunks of ``longest`` tokens plus a remainder.

    Each chunk has its document's key, its ``start`` offset within the document's ``doc_tokens``, its ``length`` and its
    ``ids``. Null and empty texts produce only the end id. Every row is chunked, including duplicates and rows with a
    null key. Other columns are not read, and empty input produces no chunks. The tokenizer file is needed only on the
    driver. With ``narrow``, ids are stored in 16 bits where all of them fit, until ``pack_chunks`` widens them.
    """
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    chunk_batch = partial(
        _chunk_batch,
        definition=definition,
        end_id=end_id,
        longest=longest,
        narrow=narrow,
    )
    schema = f"key {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, chunk_batch, schema).withColumnRenamed("key", key_col)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    key_col: str = "doc_id",
    pool_pieces: int = 2048,
    most_padding: float = 0.01,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    For any chunk lengths, padding is at most the fraction ``most_padding`` of total capacity, or less than one sequence
    per pool. If whole chunks cannot meet that limit, some are split into several rows, each with its own ``start``,
    ``length`` and, if present, ``ids``. Other columns pass through unless their names collide with the two new columns.

    Sequence ids are not consecutive. Pools hold about ``pool_pieces`` chunks, even if thousands share a key or have a
    null key, and the result does not depend on input partitioning. Empty input produces empty output.
    """
    has_ids = ("ids", "binary") in chunks.dtypes
    ids = F.col("ids") if has_ids else F.lit(b"")
    df = pack_row(
        chunks,
        key=F.col(key_col),
        start=F.col("start"),
        length=F.col("length"),
        content=F.hash(ids),
        ids=ids,
    )
    if has_ids:
        df = df.withColumn("row", F.col("row").withField("ids", F.lit(b"")))
    with batches_of(chunks.sparkSession, _TEXT_BYTES_PER_BATCH):
        df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    pack = partial(_pack_pool, capacity=capacity, most_padding=most_padding)
    placement_schema = (
        "ids binary, skipped bigint, length bigint, sequence_id bigint, offset bigint"
    )
    schema = f"{df.select('row').schema.toNullable().toDDL()}, {placement_schema}"
    field_updates = {
        "start": F.col("row.start") + F.col("skipped"),
        "length": F.col("length"),
    }
    if has_ids:
        field_updates["ids"] = F.expr(
            f"substring(ids, skipped * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize})"
        )
    updated_row = reduce(
        lambda acc, name: acc.withField(name, field_updates[name]),
        field_updates,
        F.col("row"),
    )
    packed_df = map_groups(_assign_pools(df, pool_pieces), ["pool"], pack, schema)
    return unpack_row(packed_df.withColumn("row", updated_row), "sequence_id", "offset")


def _assign_pools(df: DataFrame, pool_pieces: int) -> DataFrame:
    """Hash each chunk to a ``pool``. In pools skewed by duplicate keys, salt rows by occurrence number and rehash."""
    num_pools = max(math.ceil(df.count() / pool_pieces), 1)
    pooled_df = df.withColumn("pool", F.pmod(F.xxhash64("key", "start"), num_pools))
    skewed_pools = materialize(
        pooled_df.groupBy("pool")
        .count()
        .filter(F.col("count") > 2 * pool_pieces)
        .select("pool")
    )
    if skewed_pools.isEmpty():
        return pooled_df
    skewed_df = materialize(
        lookup_join(pooled_df.drop("row", "ids"), skewed_pools, ["pool"], "left_semi")
    )
    salted_df = with_running_aggregates(
        skewed_df,
        ["key", "start"],
        ["length", "content", "serial"],
        {"repeat": position()},
    )
    reassignments = materialize(
        salted_df.select(
            "serial",
            F.pmod(F.xxhash64("key", "start", "repeat"), num_pools).alias("moved"),
        )
    )
    return pooled_df.join(
        broadcast_if_small(reassignments), "serial", "left"
    ).withColumn("pool", F.coalesce("moved", "pool"))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``tokenize_and_chunk`` followed by ``pack_chunks``."""
    return pack_chunks(
        tokenize_and_chunk(
            docs, tokenizer_file, end_id, capacity, key_col, text_col, narrow=True
        ),
        capacity,
        key_col,
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 2048, key_col: str = "doc_id"
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``capacity``.

    ``tokens`` counts the non-padding tokens and ``pieces`` lists the chunks. Expects the output of ``pack_documents``,
    including null and duplicate keys, and reads no other columns. Empty input produces no sequences.
    """
    chunk = F.struct("offset", key_col, "start", "length")
    sorted_chunks = F.sort_array(F.collect_list(F.struct(chunk.alias("piece"), "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("tokens")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        F.col("parts.piece").alias("pieces"),
    )


def _chunk_batch(
    batch: pa.RecordBatch, definition: str, end_id: int, longest: int, narrow: bool
) -> Iterator[pa.RecordBatch]:
    for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_STEP):
        yield _encode_chunks(
            batch[row_slice], shared_encoder(definition), end_id, longest, narrow
        )
        release_memory()


def _encode_chunks(
    docs: pa.RecordBatch, encoder: Encoder, end_id: int, longest: int, narrow: bool
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // longest)
    doc_indices = np.repeat(np.arange(docs.num_rows), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * longest
    lengths = np.minimum(doc_tokens[doc_indices] - starts, longest)
    ids = np.insert(ids, offsets[1:], end_id)
    chunks = binary_array(
        ids.astype("<u2") if narrow and ids.max() < 2**16 else ids,
        np.append(0, np.cumsum(lengths)),
    )
    columns = [
        docs["key"].take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        chunks.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["key", "start", "length", "doc_tokens", "ids"])


def _pack_pool(pool: pa.Table, capacity: int, most_padding: float) -> pa.Table:
    release_memory()
    tie_breakers = [(name, "ascending") for name in ("key", "start", "content")]
    order = pc.sort_indices(pool, [("length", "descending"), *tie_breakers]).to_numpy()
    sequences = pack_with_padding_limit(
        pool["length"].to_numpy()[order].tolist(), capacity, most_padding
    )
    chunk_indices, skipped, lengths = np.concatenate(sequences).T
    sequence_indices = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    row_indices = order[chunk_indices]
    pool_offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "row": pool["row"].take(row_indices),
            "ids": _widen_token_ids(
                pool["ids"].take(row_indices).combine_chunks(),
                pool["length"].to_numpy()[row_indices],
            ),
            "skipped": skipped,
            "length": lengths,
            "sequence_id": (pool["pool"][0].as_py() << _WINDOW_BITS) + sequence_indices,
            "offset": pool_offsets
            - pool_offsets[np.searchsorted(sequence_indices, sequence_indices)],
        }
    )


def _widen_token_ids(ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Return each chunk's token ids as 32-bit integers, accepting 16-bit or 32-bit input."""
    data, offsets = flat_bytes(ids)
    chunks = zip(np.split(data, offsets[1:-1]), lengths)
    id_arrays = [
        buffer.view("<u2" if len(buffer) == 2 * length else ID_TYPE)
        for buffer, length in chunks
    ]
    return binary_array(
        np.concatenate(id_arrays, dtype=ID_TYPE), np.cumsum([0, *map(len, id_arrays)])
    ).cast(pa.binary())
