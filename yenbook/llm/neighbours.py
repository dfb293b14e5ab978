"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index with early abandoning.

Each vector is rotated and assigned to the inverted list of its nearest centroid. Lists are stored in blocks of bounded
size regardless of skew, and blocks are grouped into shards (the ``shelf`` column) that each fit in one task. A search
routes each query once to every shard in which it probes a list, so neither side is broadcast. The nearest lists are
scanned first to give each query a search radius; in the remaining lists, ``dimension_scan`` prunes candidates that are
unlikely to fall within it. Returned distances are always exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yenbook.llm.columns import nested_literal
from yenbook.llm.dimension_scan import (
    Vectors,
    top_k_per_query,
    nearest_in_block,
    rejection_factors,
)
from yenbook.llm.samples import bounded_sample
from yenbook.llm.vector_lists import IvfModel, fit_ivf_model
from yenbook.llm.workers import map_groups, split_batch
from yenbook.sources.scratch import materialize
from yenbook.sources.tables import empty_table
from yenbook.workers import map_batches

_RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}
# Target number of vector components per block or query batch, and per shard.
_VALUES_PER_BLOCK = 65_536
_VALUES_PER_SHARD = 4 * 2**20
# Limit on the component-wise differences that one scan holds in memory.
_VALUES_PER_SCAN = 4 * 2**20
# A small index gets one shard per core, up to this limit. Each extra shard costs another copy of the queries.
_SHARDS_FOR_PARALLELISM = 64


@dataclass(frozen=True)
class Layout:
    """The IVF model, the block count per list (``parts``) and the shard of each block (``shelves``), in list order."""

    model: IvfModel
    parts: np.ndarray
    shelves: np.ndarray

    @classmethod
    def plan(cls, model: IvfModel, rows: int, cores: int) -> "Layout":
        """Plan blocks and shards for ``rows`` vectors, estimating list sizes from the sample."""
        list_sizes = model.sizes * rows / model.sizes.sum()
        blocks_per_list = np.ceil(
            list_sizes
            / min(_VALUES_PER_BLOCK / model.dimensions, 2 * list_sizes.mean())
        ).astype(int)
        num_shards = max(
            math.ceil(rows * model.dimensions / _VALUES_PER_SHARD),
            min(cores, _SHARDS_FOR_PARALLELISM),
        )
        block_sizes = np.repeat(list_sizes / blocks_per_list, blocks_per_list)
        return cls(
            model,
            blocks_per_list,
            ((np.cumsum(block_sizes) - block_sizes) * num_shards / rows).astype(
                np.int32
            ),
        )

    @cached_property
    def first_blocks(self) -> np.ndarray:
        """The index of each list's first block."""
        return np.cumsum(self.parts) - self.parts

    @cached_property
    def lists_by_shelf(self) -> dict[int, slice]:
        """The contiguous range of lists that have a block in each shard."""
        list_ids = np.repeat(np.arange(len(self.parts)), self.parts)
        shards = zip(*np.unique(self.shelves, return_index=True, return_counts=True))
        return {
            int(shard): slice(list_ids[first], list_ids[first + count - 1] + 1)
            for shard, first, count in shards
        }


# One (layout, blocks DataFrame) pair per vector dimensionality.
VectorIndex = list[tuple[Layout, DataFrame]]


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 20_000,
    coverage: float = 0.98,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over all valid rows, fitted on a sample of at most ``sample_rows`` rows.

    Searches probe enough lists to cover the fraction ``coverage`` of the true neighbours in the sample. Distance is
    undefined between vectors of different dimensionality, so each dimensionality is indexed separately.

    Rows are skipped if their integer id is null, or their vector is null, empty, all zeros, or contains a null or
    non-finite component. Duplicate rows are indexed once. Other columns are not read.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    index = []
    for dimensions, row_count in sorted(
        valid_df.groupBy(F.size("vector")).count().collect()
    ):
        same_dim_df = valid_df.filter(F.size("vector") == dimensions)
        sample = (
            bounded_sample(same_dim_df, "id", sample_rows, seed)
            .toArrow()["vector"]
            .combine_chunks()
        )
        model = fit_ivf_model(_to_matrix(sample), row_count, coverage, seed)
        layout = Layout.plan(
            model, row_count, vectors.sparkSession.sparkContext.defaultParallelism
        )
        index.append((layout, _build_blocks(same_dim_df, layout)))
    return index


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    significance: float = 0.005,
) -> DataFrame:
    """Return the ``k`` nearest rows found per ``query_id``, with 1-based ``rank``, ``vec_id`` and distance ``score``.

    Ties are broken by the smaller id. A query never matches its own id, and returns all other rows of the same
    dimensionality if there are at most ``k``. Queries that fail the index's row validation return nothing, and
    duplicate query ids are deduplicated by keeping the minimum vector. An empty index or query set returns no rows.
    ``significance`` is the probability that a single test prunes a candidate exactly at the query's radius.
    """
    unique_queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy(F.col("id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    unique_queries = materialize(unique_queries)
    results = (
        _search_dimension(layout, blocks, unique_queries, k, significance)
        for layout, blocks in index
    )
    return reduce(
        DataFrame.union, results, empty_table(queries.sparkSession, _RESULT_SCHEMA)
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of ``search``, measured against an exhaustive scan of all lists without pruning."""
    exhaustive_index = [
        (replace(layout, model=replace(layout.model, probes=len(layout.parts))), blocks)
        for layout, blocks in index
    ]
    exact_df = search(exhaustive_index, queries, k, id_col, vector_col, significance=0)
    approx_df = search(index, queries, k, id_col, vector_col).selectExpr(
        "query_id", "vec_id", "1 AS is_found"
    )
    [(recall,)] = (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("is_found")))
        .collect()
    )
    return 1.0 if recall is None else recall


def _build_blocks(vectors: DataFrame, layout: Layout) -> DataFrame:
    vector_type = vectors.dtypes[1][1]
    assigned_df = map_batches(
        vectors,
        partial(_assign_lists, model=layout.model),
        f"id bigint, vector {vector_type}, list int",
    )
    part = F.pmod(
        F.xxhash64("id"),
        F.get(nested_literal(layout.parts.tolist(), "array<int>"), "list"),
    ).cast("int")
    distinct_df = (
        assigned_df.withColumn("part", part).repartition("list", "part").distinct()
    )
    block_schema = f"shelf int, list int, ids array<bigint>, originals {vector_type}, columns array<array<float>>"
    return materialize(
        map_groups(
            distinct_df,
            ["list", "part"],
            partial(_encode_block, layout=layout),
            block_schema,
        )
    )


def _search_dimension(
    layout: Layout, blocks: DataFrame, queries: DataFrame, k: int, significance: float
) -> DataFrame:
    model = layout.model
    queries = queries.filter(F.size("vector") == model.dimensions)
    num_batches = max(
        math.ceil(queries.count() * model.dimensions / _VALUES_PER_BLOCK), 1
    )
    scanner = _ShardScanner(layout, k, rejection_factors(model.widths, significance))
    routed_schema = f"shelf int, query_ids array<bigint>, queries {queries.dtypes[1][1]}, radii array<double>, probes binary"

    def probe_lists(lists_of, queries_with_radius: DataFrame) -> DataFrame:
        route = partial(route_queries, layout=layout, lists_of=partial(lists_of, k=k))
        routed_df = map_batches(
            queries_with_radius.repartition(num_batches, "query_id"),
            route,
            routed_schema,
        )
        colocated_df = blocks.unionByName(
            routed_df, allowMissingColumns=True
        ).repartitionById(int(layout.shelves[-1]) + 1, "shelf")
        sorted_df = colocated_df.sortWithinPartitions(
            F.asc_nulls_last("list"), F.array_min("ids")
        )
        return sorted_df.mapInArrow(
            scanner.over_partition, "query_id bigint, vec_id bigint, score double"
        )

    initial_top_k = materialize(
        _select_top_k(
            probe_lists(
                model.nearest_lists, queries.withColumn("radius", F.lit(math.inf))
            ),
            k,
        )
    )
    radii = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id", "score AS radius"
    )
    bounded_queries = queries.join(radii, "query_id", "left").fillna(
        {"radius": math.inf}
    )
    return _select_top_k(
        initial_top_k.drop("rank").unionByName(
            probe_lists(model.further_lists, bounded_queries)
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select(*_RESULT_SCHEMA)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_lists(batch: pa.RecordBatch, model: IvfModel) -> Iterator[pa.RecordBatch]:
    yield batch.append_column(
        "list", pa.array(model.list_of(_to_matrix(batch["vector"])), pa.int32())
    )


def _encode_block(rows: pa.Table, layout: Layout) -> pa.Table:
    originals = _to_matrix(rows["vector"].combine_chunks())
    columns = [[block.ravel() for block in layout.model.column_blocks(originals)]]
    shard = layout.shelves[
        layout.first_blocks[rows["list"][0].as_py()] + rows["part"][0].as_py()
    ]
    payload = {
        "ids": [rows["id"].to_numpy()],
        "originals": [originals.ravel()],
        "columns": columns,
    }
    return pa.table({"shelf": [shard], "list": rows["list"][:1], **payload})


def route_queries(
    batch: pa.RecordBatch, layout: Layout, lists_of
) -> Iterator[pa.RecordBatch]:
    """Yield, per shard, the queries that probe any of its lists, with a bitmask of one bit per query and list."""
    for queries in split_batch(
        batch, max(_VALUES_PER_BLOCK // layout.model.dimensions, 1)
    ):
        ids = queries["query_id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        radii = queries["radius"].to_numpy()
        probes = lists_of(vectors)
        for shard, list_range in layout.lists_by_shelf.items():
            if (query_mask := probes[:, list_range].any(axis=1)).any():
                payload = {
                    "query_ids": [ids[query_mask]],
                    "queries": [vectors[query_mask].ravel()],
                    "radii": [radii[query_mask]],
                }
                probe_bits = np.packbits(
                    probes[query_mask, list_range], axis=1
                ).tobytes()
                yield pa.record_batch(
                    {"shelf": [np.int32(shard)], **payload, "probes": [probe_bits]}
                )


@dataclass(frozen=True)
class _ShardScanner:
    layout: Layout
    k: int
    factors: np.ndarray

    def over_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Load one shard's blocks, which must come first in the partition, then search them for each query batch."""
        blocks = []
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if row["list"].is_valid:
                ids, originals = (
                    row[name].values.to_numpy() for name in ("ids", "originals")
                )
                columns = [
                    column_block.values.to_numpy().reshape(len(ids), -1)
                    for column_block in row["columns"].values
                ]
                blocks.append(
                    (
                        row["list"].as_py(),
                        Vectors(ids, originals.reshape(len(ids), -1), columns),
                    )
                )
            else:
                yield self._answers(row, blocks)

    def _answers(
        self, row: pa.StructScalar, blocks: list[tuple[int, Vectors]]
    ) -> pa.RecordBatch:
        ids, vectors, radii = (
            row[name].values.to_numpy() for name in ("query_ids", "queries", "radii")
        )
        vectors = vectors.reshape(len(ids), -1)
        queries = Vectors(ids, vectors, self.layout.model.column_blocks(vectors))
        probes = np.unpackbits(
            np.frombuffer(row["probes"].as_py(), np.uint8).reshape(len(ids), -1), axis=1
        )
        first_list = self.layout.lists_by_shelf[row["shelf"].as_py()].start
        results = []
        for list_id, block in blocks:
            query_indices, batch_size = (
                np.flatnonzero(probes[:, list_id - first_list]),
                _VALUES_PER_SCAN // block.originals.size + 1,
            )
            for batch_indices in (
                query_indices[start : start + batch_size]
                for start in range(0, len(query_indices), batch_size)
            ):
                results.append(
                    nearest_in_block(
                        queries.take(batch_indices),
                        radii[batch_indices],
                        block,
                        self.k,
                        self.factors,
                    )
                )
        return pa.record_batch(
            top_k_per_query(*map(np.concatenate, zip(*results)), self.k),
            ["query_id", "vec_id", "score"],
        )
