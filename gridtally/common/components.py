"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.joins import attach
from gridtally.common.scratch import materialize, create_scratch_folder


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no output row.

    ``input_edges`` holds undirected edges in the columns ``node`` and ``other``.
    """
    folder = create_scratch_folder(input_edges.sparkSession, "components")
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = materialize(edges.distinct(), folder)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), folder)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_smaller_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, keyed by ``node_col``."""
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = attach(edges, _min_smaller_neighbour(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = attach(edges, _min_smaller_neighbour(edges, "high"), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter("down = 1 and n > 1").isEmpty()
