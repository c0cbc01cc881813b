"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from gaugewell.operators.joins import FEW_SALTS, salted_join
from gaugewell.sources.storage import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], salts=FEW_SALTS)


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. The number of iterations grows logarithmically with path length.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")
