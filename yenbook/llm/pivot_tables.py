"""Find all 64-bit fingerprints within a small Hamming distance of each other, using banding and pivot filtering.

A pivot is a fixed reference fingerprint. By the triangle inequality, two fingerprints within ``radius`` bits
differ by at most ``radius`` in their distance to every pivot. Each fingerprint therefore gets a vector of pivot
distances, pairs that differ by more in any coordinate are pruned, and only the remaining candidates are verified.

Pivot distances concentrate around 32, so pivots alone cannot avoid generating most pairs. Fingerprints are therefore
first bucketed by bands of bits, which eliminates far more pairs than the pivots do. Near-duplicates match in at least
two of ``radius + 2`` bands, so they share a bucket, or *cell*, keyed by some pair of bands. Oversized cells are split
recursively in the same way, on the bits of the remaining bands. There are no false negatives, and the work grows
linearly with the number of fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.llm.columns import let
from yenbook.llm.workers import split_batch
from yenbook.operators.joins import lookup_join
from yenbook.sources.scratch import materialize
from yenbook.workers import map_batches

MAX_RADIUS = 6
_ROWS_PER_SCAN = 131_072


def generate_pivots(pivot_count: int) -> np.ndarray:
    """Generate reference fingerprints. The choice of pivots affects performance, never the result."""
    return np.random.default_rng(0).integers(
        -(2**63), 2**63, pivot_count, dtype=np.int64
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, pivot_count: int = 32, cell_rows: int = 256
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the full near-duplicate graph.

    ``fingerprints`` must have one row per distinct ``fingerprint``, with an integer ``node`` id. A cell is
    scanned once it has at most ``cell_rows`` rows, and produces fewer edges than it has rows.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    pivots = generate_pivots(pivot_count)
    pending_df = fingerprints.selectExpr(
        "bigint(node) AS node", "fingerprint", "0L AS cell", "-1L AS open_bits"
    )
    leaf_dfs = []
    while not pending_df.isEmpty():
        split_df = _drop_singleton_cells(materialize(_split_cells(pending_df, radius)))
        # With fewer unused bits than bands, a cell holds at most 2 ** (radius + 1) fingerprints.
        needs_split = (F.col("rows") > cell_rows) & (
            F.bit_count("open_bits") >= radius + 2
        )
        leaf_dfs.append(split_df.filter(~needs_split))
        pending_df = split_df.filter(needs_split)
    cells = reduce(DataFrame.union, leaf_dfs or [pending_df]).groupBy(
        "cell", "open_bits"
    )
    members = cells.agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    ).select("members")
    scan = partial(
        _link_cells,
        pivots=pivots,
        radius=radius,
        cells_per_scan=max(_ROWS_PER_SCAN // cell_rows, 1),
    )
    return map_batches(members, scan, "node bigint, other bigint")


def _split_cells(df: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one child cell per pair of bands. ``open_bits`` masks the bits of the unused bands."""
    band_indices = range(radius + 2)

    def build_band_mask(bits: Column, band_index: int) -> Column:
        band_bits = F.filter(
            bits, lambda _, index: index % len(band_indices) == band_index
        )
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    def extract_band(mask: Column) -> Column:
        return F.struct(
            mask.alias("mask"), F.col("fingerprint").bitwiseAND(mask).alias("bits")
        )

    def build_child_cell(band_a: Column, band_b: Column) -> Column:
        remaining_bits = (
            F.col("open_bits").bitwiseXOR(band_a["mask"]).bitwiseXOR(band_b["mask"])
        )
        return F.struct(
            F.xxhash64("cell", band_a, band_b).alias("cell"),
            remaining_bits.alias("open_bits"),
        )

    open_bits = F.expr(
        "filter(transform(sequence(0, 63), at -> open_bits & shiftleft(1L, at)), bit -> bit != 0)"
    )
    bands = F.transform(
        let(
            open_bits,
            lambda bits: F.array(
                *(build_band_mask(bits, band_index) for band_index in band_indices)
            ),
        ),
        extract_band,
    )
    children = let(
        bands,
        lambda values: F.array(
            *(
                build_child_cell(values[a], values[b])
                for a, b in combinations(band_indices, 2)
            )
        ),
    )
    return df.select("node", "fingerprint", F.inline(children))


def _drop_singleton_cells(df: DataFrame) -> DataFrame:
    """Drop single-row cells and add each remaining cell's size as ``rows``."""
    cell_sizes = materialize(
        df.groupBy("cell").agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    return materialize(lookup_join(df, cell_sizes, ["cell"], "inner"))


def _link_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, radius: int, cells_per_scan: int
) -> Iterator[pa.RecordBatch]:
    for cells in split_batch(batch, cells_per_scan):
        nodes, fingerprints = (
            values.to_numpy() for values in cells["members"].flatten().flatten()
        )
        cell_ids = np.repeat(
            np.arange(cells.num_rows), cells["members"].value_lengths().to_numpy()
        )
        pairs = find_near_pairs(fingerprints, cell_ids, pivots, radius)
        yield pa.record_batch(list(_spanning_edges(nodes[pairs])), ["node", "other"])


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int8)


def find_near_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return the index pairs of fingerprints that share a cell and are within Hamming distance ``radius``.

    Within a cell, rows are sorted by first-pivot distance and compared with later rows until that pivot rules them out.
    """
    pivot_distances = _hamming_distances(fingerprints[:, None], pivots)
    order = np.lexsort((pivot_distances[:, 0], cell_ids))
    pivot_distances = pivot_distances[order]
    cell_ids = cell_ids[order]
    fingerprints = fingerprints[order]
    rows, pairs = np.arange(len(order)), []
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (cell_ids[rows] == cell_ids[rows + offset])
            & (pivot_distances[rows + offset, 0] - pivot_distances[rows, 0] <= radius)
        ]
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= radius
        ]
        verified = candidates[
            _hamming_distances(
                fingerprints[candidates], fingerprints[candidates + offset]
            )
            <= radius
        ]
        pairs.append(np.column_stack([verified, verified + offset]))
        if not len(rows):
            return order[np.concatenate(pairs)]


def _spanning_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]
