"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from rxspark.runtime import ScratchSpace, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as a two-column edge list.

    Returns `node` and `component`, the smallest node in its component (the root). Roots
    themselves are omitted.
    """
    edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(edges.filter("child != parent").distinct())
        while not _is_star_forest(edges):
            edges = scratch.table(_small_star(_large_star(edges)))
        return scratch.keep(edges.toDF("node", "component"))


def link_by_shared_key(df: DataFrame, node: str, key: Sequence[str]) -> DataFrame:
    """Group nodes that share a key, directly or transitively, into connected components.

    Returns `node` and `component`, the smallest node in its component (the root). Roots themselves
    are omitted. Rows with a null in any key column are ignored. Each node is linked only to the
    smallest node with its key, so a key shared by n nodes produces n - 1 edges rather than all pairs.
    """
    node_keys = checkpoint(
        df.dropna(subset=list(key))
        .select(col(node).alias("child"), struct(*key).alias("key"))
        .distinct()
    )
    edges = node_keys.join(
        _min_by_key(node_keys, by="key", value="child"), "key"
    ).select("child", "smallest")
    return connected_components(edges).toDF(node, "component")


def _min_by_key(df: DataFrame, by: str, value: str) -> DataFrame:
    """Return each `by` key with its minimum `value` as `smallest`.

    `by` is also aggregated to force a separate shuffle on this side of the downstream join. Adaptive
    query execution needs that shuffle to split the skewed partition of a high-degree node.
    """
    return (
        df.groupBy(col(by).alias("_by"))
        .agg(F.min(by).alias(by), F.min(value).alias("smallest"))
        .drop("_by")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if any. Parents are always smaller than children."""
    grandparents = _min_by_key(edges, by="child", value="parent").withColumnRenamed(
        "child", "parent"
    )
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("child", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that parent."""
    child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    joined = edges.join(_min_by_key(edges, by="child", value="parent"), "child")
    return joined.select(
        child.alias("child"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()
