"""Connected components of a graph that is too large for a single machine.

Alternating the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), turns each component into a star around its smallest node within a
few iterations, even if it is a long chain. No iteration increases the edge count or collects a
node's neighbours: they are aggregated to their minimum before the shuffle, and the edges of a
high-degree node are either joined without a shuffle or salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize


def _get_min_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("child")
        .agg(F.min("parent").alias("lowest"))
        .toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    joined = join_summary(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = edges.join(_get_min_parents(edges, "child"), "child")
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest node in its component.

    ``pairs`` has two columns of node ids, in either order, and may contain duplicates.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("child"), least(*id_cols).alias("parent")
    )
    edges = materialize(edges.filter("child != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component_id")
