"""Distributed connected components for graphs of any size.

Uses the alternating large-star and small-star algorithm from Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import store
from orderloom.operators.skew import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges in the columns ``node`` and ``root``. The result has no row
    for the root of a component itself.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
        edges = _orient_edges(
            join_lookup(edges, min_neighbours, ["root"]).select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
        )
        source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = _orient_edges(
            join_lookup(edges, _min_neighbours(edges), ["node"]).select(
                source.alias("node"), F.col("lowest").alias("root")
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest("node", "root").alias("node"),
        F.least("node", "root").alias("root"),
    ]
    return store(
        edges.where(F.col("node") != F.col("root")).select(*endpoints).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("down"), F.count("*").alias("all")
    )
    return degrees.where((F.col("down") == 1) & (F.col("all") > 1)).isEmpty()
