"""Merkle manifests for datasets: a single root digest to publish, and a short inclusion proof for each row.

Each row is a leaf. The rows of a *group*, such as a language, form a tree whose root is the group's *subroot*, and
the subroots form a top tree whose root identifies the whole dataset. There is no limit on the size or number of
groups. Texts are hashed within their input partitions; only keys and digests are shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.frames import with_columns_no_inline
from yenbook.llm.merkle import (
    PROOF_TYPE,
    TreeShape,
    sha256_digest,
    compute_root_from_proof,
    build_trees,
    get_tree_roots,
    with_proofs,
)
from yenbook.operators.joins import lookup_join
from yenbook.operators.running import group_total, position, with_running_aggregates
from yenbook.sources import files
from yenbook.sources.scratch import materialize

_TABLES = ("leaves", "blocks", "groups", "top_blocks")
# A dataset has only a few groups, so even a medium-sized one must be ranked in slices to keep all cores busy.
_LEAVES_PER_SLICE = 1024


@dataclass(frozen=True)
class ManifestSpec:
    """The ``fields`` hashed into each leaf, the ``group`` column, and the ``key`` that orders leaves within a group."""

    fields: Sequence[str]
    key: str = "doc_id"
    group: str = "lang"
    shape: TreeShape = TreeShape()

    def leaf(self) -> Column:
        """Return the digest of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return sha256_digest(
            *(F.coalesce(field, F.lit("-")) for field in length_prefixed)
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` digest, with the leaf and block tables of its group trees and its top tree."""

    scheme: ManifestSpec
    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    groups: DataFrame
    top_blocks: DataFrame

    def subroots(self) -> DataFrame:
        """Return each group's ``subroot``. Comparing these across dataset versions shows exactly which groups changed."""
        return self.groups.select(
            F.col("group.name").alias(self.scheme.group),
            F.col("digest").alias("subroot"),
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. ``manifest.json`` holds the root and marks the write as complete."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = json.dumps({"root": self.root, **asdict(self.scheme)}, indent=1)
        files.create_text(self.leaves.sparkSession, f"{path}/manifest.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        metadata = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        spec = ManifestSpec(
            tuple(metadata["fields"]),
            metadata["key"],
            metadata["group"],
            TreeShape(**metadata["shape"]),
        )
        return cls(
            spec,
            metadata["root"],
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES),
        )


def build_manifest(df: DataFrame, spec: ManifestSpec) -> Manifest:
    """Build a manifest of all rows. The result is independent of row order and partitioning.

    Leaves are sorted by key within each group, and subroots by group, in ascending byte order with nulls first. Ties
    on key are broken by leaf digest, and duplicate rows produce duplicate leaves. A group's only leaf is its subroot,
    and a dataset's only subroot is its root. Fields are hashed in full, null is distinct from empty, and other columns
    are not read. The root is ``None`` for empty input.
    """
    leaves = _assign_leaf_positions(_hash_rows(df, spec), ["key", "digest", "serial"])
    blocks = build_trees(leaves, spec.shape)
    groups = _assign_leaf_positions(
        get_tree_roots(blocks).selectExpr("0 AS tree", "tree AS group", "digest"),
        ["group"],
    )
    top_blocks = build_trees(groups, spec.shape)
    root_row = get_tree_roots(top_blocks).first()
    return Manifest(
        spec,
        root_row and root_row.digest,
        leaves.drop("serial"),
        blocks,
        groups,
        top_blocks,
    )


def build_proofs(manifest: Manifest, keys: DataFrame | None = None) -> DataFrame:
    """Return the key, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf, optionally filtered to ``keys``.

    A row and its proof can be verified against the published root alone, using ``ManifestSpec.leaf`` and
    ``merkle.compute_root_from_proof``. Keys that are not in the manifest are ignored.
    """
    leaves = manifest.leaves.select(
        "tree", "position", "key", F.col("digest").alias("leaf")
    )
    if keys is not None:
        requested_keys = keys.select(
            F.struct(F.col(manifest.scheme.key).alias("key")).alias("wanted")
        ).distinct()
        leaves = lookup_join(
            leaves.withColumn("wanted", F.struct("key")),
            requested_keys,
            ["wanted"],
            "left_semi",
        )
    return _with_manifest_proofs(manifest, leaves).select(
        F.col("key").alias(manifest.scheme.key), "leaf", "subroot", "root", "proof"
    )


def verify_manifest(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a dataset against its manifest, returning one result per leaf and one per unmatched row.

    The output has the columns of ``build_proofs``, plus ``folded_root`` (the root recomputed from the current row and
    the leaf's proof), ``verified`` (whether it equals the manifest root) and a ``status``: ``intact``, ``changed``,
    ``missing`` for a leaf without a row, or ``unlisted`` for a row without a leaf.

    Rows are matched to leaves by a null-safe join on the key. For duplicate keys, equal digests are matched first, so
    an intact row is never flagged in place of another; the rest are paired in digest order. Other columns are not
    read, and the result is empty if both inputs are empty.
    """
    digest_matches = _match_leaves_to_rows(
        manifest.leaves, _hash_rows(df, manifest.scheme), ["key", "digest"]
    )
    unmatched_leaves = digest_matches.filter("found IS NULL").selectExpr(
        "tree", "position", "key", "leaf AS digest"
    )
    unmatched_rows = digest_matches.filter("leaf IS NULL").selectExpr(
        "serial", "key", "found AS digest"
    )
    paired = digest_matches.filter("leaf = found").union(
        _match_leaves_to_rows(unmatched_leaves, unmatched_rows, ["key"])
    )
    listed = paired.filter("leaf IS NOT NULL").drop("serial")
    unlisted = paired.filter("leaf IS NULL")
    recomputed = with_columns_no_inline(
        _with_manifest_proofs(manifest, listed),
        folded_root=compute_root_from_proof("found", "proof"),
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    status = (
        F.when(verified, "intact")
        .when(F.isnull("found"), "missing")
        .when(F.isnull("leaf"), "unlisted")
        .otherwise("changed")
    )
    return recomputed.unionByName(unlisted, allowMissingColumns=True).select(
        F.col("key").alias(manifest.scheme.key),
        *("leaf", "subroot", "root", "proof", "folded_root"),
        verified.alias("verified"),
        status.alias("status"),
    )


def _hash_rows(df: DataFrame, spec: ManifestSpec) -> DataFrame:
    """Return each row's ``tree`` (its group, wrapped in a struct for null-safe joins), ``key`` and ``digest``.

    ``serial`` is a tiebreaker that lets identical rows be ranked across tasks. It is materialized to keep it stable.
    """
    tree = F.struct(F.col(spec.group).alias("name"))
    hashed = df.select(
        tree.alias("tree"), F.col(spec.key).alias("key"), spec.leaf().alias("digest")
    )
    return materialize(hashed.withColumn("serial", F.monotonically_increasing_id()))


def _assign_leaf_positions(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    aggregates = {"position": position(), "width": group_total(F.lit(1))}
    ranked = with_running_aggregates(
        leaves, ["tree"], order_by, aggregates, slice_rows=_LEAVES_PER_SLICE
    )
    return materialize(ranked.withColumn("position", F.col("position") - 1))


def _match_leaves_to_rows(
    leaves: DataFrame, hashed: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join leaves to hashed rows, one to one. Unmatched records have a null ``leaf`` or ``found``."""
    expected = _with_row_identity(
        leaves, join_keys, ["digest", "tree", "position"]
    ).withColumnRenamed("digest", "leaf")
    actual = _with_row_identity(hashed, join_keys, ["digest", "serial"]).selectExpr(
        "identity", "serial", "digest AS found"
    )
    joined = expected.join(actual, "identity", "full")
    return materialize(
        joined.select("tree", "position", "serial", "identity.key", "leaf", "found")
    )


def _with_row_identity(
    leaves: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a unique ``identity`` struct made of ``key_cols`` and the row number within that key."""
    numbered = with_running_aggregates(
        leaves,
        key_cols,
        [name for name in order_by if name not in key_cols],
        {"repeat": position()},
    )
    return numbered.withColumn("identity", F.struct(*key_cols, "repeat"))


def _with_manifest_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    shape = manifest.scheme.shape
    top_root = get_tree_roots(manifest.top_blocks)
    top_root = top_root.select(
        "tree", F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof")
    )
    groups = with_proofs(manifest.groups, manifest.top_blocks, top_root, shape)
    subroot_proofs = materialize(
        groups.selectExpr("group AS tree", "digest AS subroot", "root", "proof")
    )
    return with_proofs(leaves, manifest.blocks, subroot_proofs, shape)
