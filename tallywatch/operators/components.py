"""Find the connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``a`` and ``b``.

    The root is the component's minimum node and gets no row of its own. Nodes may be of any
    orderable type.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length,
    the edge count never grows, and no task collects a node's adjacency list.
    """
    edges = materialize(
        input_edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_by_root = _min_neighbour(edges).withColumnRenamed("node", "root")
    return skew_aware_join(edges, min_by_root, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    is_min = F.col("root") == F.col("least")
    return (
        skew_aware_join(edges, _min_neighbour(edges), ["node"])
        .select(
            F.when(is_min, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.max("hangs").alias("hangs"), F.count("*").alias("n_edges"))
        .where((F.col("hangs") == 1) & (F.col("n_edges") > 1))
        .isEmpty()
    )
