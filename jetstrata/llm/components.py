"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step redirects edges to the minimum neighbor and never increases the edge count. Even a long
chain converges to a star in a logarithmic number of iterations. High-degree nodes are partially
aggregated within each task, and adaptive query execution splits their skewed join partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from jetstrata.llm.corpus import store


def connected_components(pairs: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to `root`, the minimum of its component.

    Root nodes have no row of their own.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    edges = pairs.filter("a != b").select(*endpoints)
    while True:
        edges = store(
            _small_star(_large_star(edges, scratch_dir), scratch_dir), scratch_dir
        )
        if _is_star_forest(edges):
            return edges


def _min_smaller_neighbors(edges: DataFrame, scratch_dir: str | None) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("least")), scratch_dir)


def _large_star(edges: DataFrame, scratch_dir: str | None) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(
        _min_smaller_neighbors(edges, scratch_dir).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, scratch_dir: str | None) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = edges.join(_min_smaller_neighbors(edges, scratch_dir), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a child and a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    star_counts = roles.groupBy("id").agg(
        (F.sum("has_root") + F.max("is_root")).alias("ties")
    )
    return star_counts.filter("ties > 1").isEmpty()
