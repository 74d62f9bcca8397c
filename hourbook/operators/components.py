"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. Each step is a min
aggregation and a join, so no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes have no row of their own in the output.
    """
    directed_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbors."""
    min_neighbors = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "via"), min_neighbors, "via", "left"
    )
    return joined.selectExpr("node", "coalesce(smallest, via) as root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        join_lookup(edges, min_neighbors, "node")
        .selectExpr("if(root = smallest, node, root) as node", "smallest as root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, pointing to its root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("max(points) = 1 and count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
