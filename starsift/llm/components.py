"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from starsift.sources.storage import Materialize


def find_connected_components(edges: DataFrame, store: Materialize) -> DataFrame:
    """Map each ``key`` to ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has the same two columns and is undirected. In each iteration, a node picks the
    minimum of its smaller neighbors as its parent, relinks the others to that parent, and then
    points to its grandparent (pointer jumping), so paths shrink geometrically. Only minima are
    aggregated, so no task has to collect a node's full adjacency list.
    """
    edges = edges.filter(col("root") != col("key")).select(
        greatest("key", "root").alias("key"), least("key", "root").alias("root")
    )
    while True:
        min_neighbors = store(edges.groupBy("key").agg(F.min("root").alias("root")))
        parents = min_neighbors.withColumnRenamed("root", "parent")
        relinked_edges = edges.join(parents, "key").filter(col("root") != col("parent"))
        grandparents = min_neighbors.join(
            parents.withColumnRenamed("key", "root"), "root", "left"
        )
        edges = store(
            grandparents.select("key", coalesce("parent", "root"), isnotnull("parent"))
            .union(relinked_edges.select("root", "parent", lit(True)).distinct())
            .toDF("key", "root", "moved")
        )
        if edges.filter("moved").isEmpty():
            return min_neighbors
