"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and even a long chain converges in a number of iterations that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.operators.joins import Join, choose_join_strategy
from yenbook.sources.scratch import materialize


def find_component_roots(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots have no row of their own."""
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct())
    join = choose_join_strategy(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, join), join))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join(edges, _min_neighbours(edges, "node"), ["node"], "inner")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    node_flags = endpoints.groupBy("name").agg(
        F.expr("min(end) = 0 AND count(*) > 1").alias("is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
