"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and convergence takes a logarithmic number of steps in practice.
Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.rows import stored
from tillhouse.operators.combine import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    The smallest node of each component is omitted from the result. ``edges`` has two columns of
    node IDs. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    links = valid_edges.select(
        *alias_columns(node=greatest("a", "b"), parent=least("a", "b"))
    )
    for step in cycle([_small_star, _large_star]):
        links = stored(links.distinct(), "links")
        non_star_nodes = stored(_find_non_star_nodes(links), "unsettled-nodes")
        if non_star_nodes.isEmpty():
            return links.toDF("node", "component")
        links = step(links, non_star_nodes)


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Find nodes that are neither centre nor leaf of a star, with minimum neighbour ``least``.

    Each link points from a node to a smaller one, its parent. Neither step changes any other node.
    """
    as_child = struct(*alias_columns(id=col("node"), smaller=col("parent")))
    as_parent = struct(
        *alias_columns(id=col("parent"), smaller=when(lit(False), col("node")))
    )
    endpoints = links.select(inline(array(as_child, as_parent)))
    nodes = endpoints.groupBy("id").agg(
        F.min("smaller").alias("least"), count("*").alias("degree")
    )
    return nodes.filter("least is not null and degree > 1")


def _large_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    links = skew_safe_join(
        links, unsettled.withColumnRenamed("id", "parent"), "parent", "degree"
    )
    return links.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    links = skew_safe_join(
        links, unsettled.withColumnRenamed("id", "node"), "node", "degree"
    )
    node = when(col("parent") > col("least"), col("parent")).otherwise(col("node"))
    return links.select(node.alias("node"), coalesce("least", "parent").alias("parent"))
