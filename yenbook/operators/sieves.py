"""Pre-filter rows that cannot match a large batch, without shuffling them.

The batch's keys go into a blocked Bloom filter (Putze et al., 2007) that uses two bytes per key, or fewer if needed
to fit the broadcast limit. There are no false negatives, and the exact join handles the few false positives.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.session import BROADCAST_BYTES, option
from yenbook.sources.scratch import materialize

_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Size of one block when stored as a hash table row.
_BLOCK_BYTES = 200
# Bits per key for false positive rates of about 1% and 50%, respectively.
_AMPLE_BITS, _FEWEST_BITS = 16, 2


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, key: str, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose ``key`` may be in ``batch`` and rows whose key definitely is not.

    ``key`` is an ID or hash column, and ``batch_size`` is the batch's approximate row count.
    """
    max_blocks = option(table.sparkSession, BROADCAST_BYTES) // _BLOCK_BYTES
    num_blocks = min(math.ceil(batch_size * _AMPLE_BITS / _BLOCK_BITS), max_blocks)
    if num_blocks * _BLOCK_BITS <= batch_size * _FEWEST_BITS:
        return table, table.limit(0)
    # Disjoint bit ranges of the key's hash select the block, a word in that block, and three bits in that word.
    key_hash = F.xxhash64(F.col(key).cast("string")).alias("_hash")
    block_idx = F.pmod(F.shiftright("_hash", 24), num_blocks)
    word_idx = F.pmod(F.shiftright("_hash", 18), _BLOCK_WORDS)
    mask = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int((_hash >> {shift}) & 63))")
            for shift in (0, 6, 12)
        ),
    )
    key_masks = batch.select(key_hash).select(
        block_idx.alias("_block"), word_idx.alias("word"), mask.alias("bits")
    )
    words = (
        F.expr(f"bit_or(if(word = {index}, bits, 0L))") for index in range(_BLOCK_WORDS)
    )
    bloom_filter = materialize(
        key_masks.groupBy("_block").agg(F.array(*words).alias("_words"))
    )
    joined = table.select("*", key_hash).join(
        F.broadcast(bloom_filter), block_idx == F.col("_block"), "left"
    )
    may_match = F.get("_words", word_idx.cast("int")).bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).drop("_hash", *bloom_filter.columns)
        for condition in (may_match, ~may_match)
    )
