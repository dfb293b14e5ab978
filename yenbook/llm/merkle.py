"""Build Merkle trees of any size using only Spark SQL functions.

A tree's leaves are split into aligned blocks, each of which is a subtree. A block is one row that stores each of its
levels as a hex string. Digests have a fixed width, so a parent's children are a substring of the level below, and a
node's siblings are the substrings on either side of it. Block roots become the leaves of the next *tier*, until each
tree has a single root. No task needs to hold more than one block of a tree, and each tier costs one small shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, to_column
from yenbook.llm.columns import let
from yenbook.session import get_shuffle_partitions
from yenbook.sources.scratch import materialize

# The left and right sibling digests at each level of the path from leaf to root.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_DIGEST_HEX_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """The number of children per parent (``arity``) and the height of each block (``block_height``).

    The last parent on a level may have fewer children. Only the arity affects the digests.
    """

    arity: int = 2
    block_height: int = 8

    def __post_init__(self):
        if self.arity < 2 or not 1 < self.block_leaves <= 2**16:
            raise ValueError(
                "a parent needs at least two children, and a block from 2 to 65,536 leaves"
            )

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.arity**self.block_height

    @property
    def spans(self) -> Column:
        """The number of leaves under a node at each level of a block, excluding the root level."""
        return F.lit([self.arity**level for level in range(self.block_height)])


def sha256_digest(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 of the concatenated parts as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root digest from a leaf and its inclusion proof. Return null if either is null."""
    return F.aggregate(
        proof,
        to_column(leaf),
        lambda node, siblings: sha256_digest(siblings["left"], node, siblings["right"]),
    )


def build_trees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build Merkle trees as one row per ``tree``, ``tier`` and ``block``, with its ``levels`` from leaves to root.

    Each leaf has a ``tree``, that tree's leaf count (``width``), a zero-based ``position`` and a ``digest``. All trees
    get as many tiers as the widest needs; a tree reduced to one node is carried up unchanged as a single-level block.
    """
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    tiers = []
    while not tiers or max_width > shape.block_leaves ** len(tiers):
        blocks = materialize(_build_blocks(leaves, shape))
        tiers.append(
            blocks.select("tree", F.lit(len(tiers)).alias("tier"), "block", "levels")
        )
        width_expr = f"(width - 1) div {shape.block_leaves} + 1 AS width"
        leaves = blocks.selectExpr(
            "tree", width_expr, "block AS position", "element_at(levels, -1) AS digest"
        )
    return reduce(DataFrame.union, tiers)


def get_tree_roots(blocks: DataFrame) -> DataFrame:
    """Return the root ``digest`` of each ``tree``."""
    return blocks.filter(F.col("tier") == _get_max_tier(blocks)).select(
        "tree", F.element_at("levels", -1).alias("digest")
    )


def with_proofs(
    leaves: DataFrame, blocks: DataFrame, root_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add an inclusion ``proof`` to each row of ``leaves``, which must be unique by ``tree`` and ``position``.

    ``root_proofs`` has one row per tree. Its ``proof`` continues upward from that tree's root, and its other columns
    are propagated to the leaves. Each block is joined to the proof of its own root, from the top tier down. Leaf
    proofs are extracted after the last join, so they are never shuffled.
    """
    passthrough_cols = root_proofs.drop("tree", "proof").columns
    block_proofs = root_proofs.withColumn("block", F.lit(0).cast("bigint"))
    for tier in range(_get_max_tier(blocks), 0, -1):
        start = F.col("block") * shape.block_leaves
        positions = F.sequence(
            start,
            start + F.expr(f"octet_length(levels[0]) div {_DIGEST_HEX_LENGTH} - 1"),
        )
        child_requests = F.transform(
            positions, lambda position: F.struct(position.alias("position"))
        )
        joined = _join_without_broadcast(
            blocks.filter(F.col("tier") == tier), block_proofs
        ).withColumn("asking", child_requests)
        block_proofs = (
            _extend_proofs(joined, passthrough_cols, shape)
            .selectExpr("*", "row.position AS block")
            .drop("row")
        )
    # Blocks are much smaller than the proofs they produce, so Spark would otherwise coalesce too many into one task.
    requests = leaves.select("tree", _block(shape), F.struct("*").alias("row"))
    requests = requests.repartition(
        get_shuffle_partitions(leaves.sparkSession), "tree", "block"
    )
    requests_by_block = requests.groupBy("tree", "block").agg(
        F.collect_list("row").alias("asking")
    )
    joined = _join_without_broadcast(
        requests_by_block,
        _join_without_broadcast(blocks.filter("tier = 0"), block_proofs),
    )
    return _extend_proofs(joined, passthrough_cols, shape).select(
        "row.*", *passthrough_cols, "proof"
    )


def _get_max_tier(blocks: DataFrame) -> int:
    return blocks.agg(F.max("tier")).first()[0] or 0


def _join_without_broadcast(left: DataFrame, right: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark's size estimates miss that proofs multiply at each tier, so it would broadcast them."""
    return left.join(right.hint("merge"), ["tree", "block"])


def _block(shape: TreeShape) -> Column:
    return F.expr(f"position div {shape.block_leaves}").alias("block")


def _slice_digests(level: Column, start: Column, count: Column | int) -> Column:
    """Return up to ``count`` digests from index ``start``. A binary level lets Spark slice without counting characters."""
    return F.substring(
        level, start * _DIGEST_HEX_LENGTH + 1, count * _DIGEST_HEX_LENGTH
    )


def _build_blocks(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    def build_parent_level(level: Column) -> Column:
        starts = F.sequence(
            F.lit(0),
            (F.length(level) / _DIGEST_HEX_LENGTH).cast("int") - 1,
            F.lit(shape.arity),
        )
        return F.array_join(
            F.transform(
                starts,
                lambda start: sha256_digest(_slice_digests(level, start, shape.arity)),
            ),
            "",
        )

    def append_parent_level(levels: Column, _: Column) -> Column:
        return F.array_append(
            levels, let(F.element_at(levels, -1).cast("binary"), build_parent_level)
        )

    ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ]
    blocks = leaves.groupBy("tree", "width", _block(shape)).agg(
        F.array_join(ordered_digests, "").alias("lowest")
    )
    # A level has parents as long as it has several nodes in the whole tree, even if this block holds only one.
    non_root_spans = F.filter(shape.spans, lambda span: span < F.col("width"))
    levels = F.aggregate(
        non_root_spans, F.array("lowest").cast("array<string>"), append_parent_level
    )
    return blocks.select("tree", "width", "block", levels.alias("levels"))


def _extend_proofs(
    blocks: DataFrame, passthrough_cols: list[str], shape: TreeShape
) -> DataFrame:
    """Explode ``asking`` into one ``row`` per request, prepending its proof within the block to the block's own proof."""

    def build_proof(levels: Column, row: Column) -> Column:
        def get_siblings(span: Column, height: Column) -> Column:
            level = F.get(levels, height)
            index = F.floor(row["position"] % shape.block_leaves / span).cast("int")
            n_left = index % shape.arity
            left = _slice_digests(level, index - n_left, n_left)
            right = _slice_digests(level, index + 1, shape.arity - 1 - n_left)
            return F.struct(
                left.cast("string").alias("left"), right.cast("string").alias("right")
            )

        steps = F.transform(F.slice(shape.spans, 1, F.size(levels) - 1), get_siblings)
        return F.struct(row.alias("row"), F.concat(steps, "proof").alias("proof"))

    proofs = let(
        F.col("levels").cast("array<binary>"),
        lambda levels: F.transform("asking", lambda r: build_proof(levels, r)),
    )
    return blocks.select("tree", *passthrough_cols, F.inline(proofs))
