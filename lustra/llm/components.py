"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.llm.tables import remove, save


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for each node of the edges ``a``, ``b``.

    Every round links each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to the smallest of those, until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the graph's size. Edges without a link to another
    node (null or equal ends) are left out.
    """
    spark = edges.sparkSession
    links, path = save(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40))).first()) != state:
        state = now
        both = links.union(links.select("to", "node"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = both.where("to > node").join(nearest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        # From here on every link leads to a smaller node.
        nearest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(nearest, "node")
        small = small.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to")).union(nearest.select("node", "least")).distinct()
        links, new = save(small, "links")
        remove(spark, path)
        path = new
    return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
