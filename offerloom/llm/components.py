"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from offerloom.llm.staging import materialise_compacted
from offerloom.operators.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest, given edges from ``node`` to a smaller ``root``.

    Each iteration moves both endpoints of every edge to their smallest neighbour, shortening all
    paths at once, until every node has one outgoing edge and no root has any. The smallest node of
    a component gets no row. ``edges`` is read several times, so it should be materialised.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        grandparents = parents.select(
            col("node").alias("root"), col("parent").alias("grandparent")
        )
        joined = salted_join(edges, grandparents, ["root"], "node", "left").join(
            parents, "node"
        )
        joined = materialise_compacted(joined, like=edges)
        if joined.filter("parent != root OR grandparent IS NOT NULL").isEmpty():
            return edges.distinct()
        root_parent = coalesce("grandparent", "root")
        new_edges = joined.select(
            explode(array("node", greatest("parent", root_parent))).alias("node"),
            least("parent", root_parent).alias("root"),
        )
        edges = materialise_compacted(
            new_edges.filter("node != root").distinct(), like=edges
        )
