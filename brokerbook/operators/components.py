"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Each step is a per-node minimum and an equi-join, so no task holds a node's adjacency list. The number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerbook.operators.joins import join_lookup
from brokerbook.sources.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum id in its component.

    Root nodes have no row of their own.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        join_lookup(edges, root_neighbours, "root")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(edges, _min_neighbours(edges), "node")
        .select(source, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    degrees = endpoints.agg(
        F.count("*").alias("edges"), F.bool_or(F.col("role") == "node").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
