"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows and long paths halve in each iteration. Each step is one aggregation and
one join, so the neighbors of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebook.operators.skew import lookup_join
from duebook.storage import materialize, materialize_as_parquet


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row, so callers should left join and coalesce to the node itself.
    """
    edges = materialize(_to_canonical_edges(raw_edges))
    while not _is_star_forest(edges):
        # A checkpoint inherits its plan's size estimate, which each self-join squares until it is
        # too large for the planner to multiply. Writing Parquet resets it to the actual size.
        edges = materialize_as_parquet(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _to_canonical_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    is_unconverged = expr("max(points) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("tangled").isEmpty()


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup_join(edges, _min_neighbors(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _min_neighbors(edges, "high"), ["high"], "inner")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
