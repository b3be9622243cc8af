"""Compute the connected components of a graph of any size and diameter.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step increases the edge count, and each iteration halves the
length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.operators.joins import join_lookup
from nightbook.session import materialize


def build_edges_from_shared_codes(codes_df: DataFrame) -> DataFrame:
    """Build edges between nodes that share a code, from distinct (``node``, ``code``) rows.

    Each node is linked to the minimum node for its code, giving one edge per row rather than one per pair.
    """
    roots_df = codes_df.groupBy("code").agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    shared_codes_df = roots_df.filter("nodes > 1").select("code", "root")
    return join_lookup(codes_df, shared_codes_df, ["code"], "inner").select(
        "node", "root"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given (``node``, ``root``) edges.

    The minimum node of each component has no row of its own.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = materialize(oriented_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if the root has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges_df, min_neighbours_df, ["root"])
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no root has any."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points_down = 1 AND edges > 1").isEmpty()
