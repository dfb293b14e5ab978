"""Weighted sharding with rendezvous hashing.

Each (key, shard) pair is hashed to a uniform value ``u``, and the key is assigned to the highest-scoring shard. The
score ``weight / -ln(u)`` distributes keys in proportion to shard weight (Schindelhauer and Schomaker,
"Weighted Distributed Hash Tables", 2005). Adding, removing or reweighting a shard leaves all other scores
unchanged, so records move only into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, to_column
from yenbook.llm.columns import (
    nested_literal,
    let,
    pack_row,
    uniform_from_hash,
    unpack_row,
    unique_column_name,
)
from yenbook.operators.running import position, with_running_aggregates
from yenbook.sources.scratch import materialize

ShardWeights = Mapping[int, float]


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: ColumnOrName, weights: ShardWeights, seed: int = 0) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so widening an id's type does not change its shard.

    Shards with weight 0 receive no keys. Null is treated as a regular key.
    """
    if not all(
        math.isfinite(weight) and weight >= 0 for weight in weights.values()
    ) or not any(weights.values()):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    shards = [
        {"shard": shard, "weight": float(weight)}
        for shard, weight in weights.items()
        if weight > 0
    ]

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        uniform = uniform_from_hash(key_hash, candidate["shard"])
        return F.struct(
            (candidate["weight"] / -F.log(uniform)).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    candidates = nested_literal(shards, "array<struct<shard:int,weight:double>>")
    scores = let(
        _key_hash(key, seed),
        lambda key_hash: F.transform(
            candidates, lambda candidate: score_shard(key_hash, candidate)
        ),
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, weights: ShardWeights, key: ColumnOrName = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index per shard in a fixed pseudo-random order.

    Only the key is inspected, so nulls and texts of any length pass through. Rows with equal keys, including null,
    get the same shard and consecutive slots. Existing ``shard`` and ``slot`` columns are overwritten, and empty
    input gives empty output. Large shards are numbered in parallel across tasks.
    """
    sharded = pack_row(
        df,
        shard=shard_for_key(key, weights, seed),
        draw=_key_hash(key, seed),
        key=to_column(key),
    )
    # The tiebreaker id lets multiple tasks number rows with the same key. Materialize it to keep it stable.
    materialized = materialize(
        sharded.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_running_aggregates(
        materialized, ["shard"], ["draw", "key", "serial"], {"position": position()}
    )
    return unpack_row(
        numbered.withColumn("slot", F.col("position") - 1), "shard", "slot"
    )


def find_moved_rows(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: ColumnOrName = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``. Requires no shuffle.

    Keys are handled as in ``assign_shards``. Existing columns with either name are overwritten, and empty input
    gives empty output.
    """
    shard_cols = {
        "old_shard": shard_for_key(key, old_weights, seed),
        "new_shard": shard_for_key(key, new_weights, seed),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")


def write_shards(
    df: DataFrame,
    path: str,
    weights: ShardWeights,
    key: ColumnOrName = "doc_id",
    seed: int = 0,
) -> None:
    """Write the rows to a new directory as evenly sized Parquet files, partitioned as ``shard=<number>``.

    Keys are handled as in ``assign_shards``. An existing ``shard`` column raises ``ValueError``, since it would be
    overwritten. Empty input produces a directory with no partitions.
    """
    if unique_column_name(df, "shard") != "shard":
        raise ValueError("the rows have a column named shard; rename or drop it first")
    sharded = df.withColumn("shard", shard_for_key(key, weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _key_hash(key: ColumnOrName, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), to_column(key).cast("string"))
