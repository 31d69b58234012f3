"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node below its smallest neighbour, halves the paths
    and contracts the links to what still joins different roots, so the number
    of rounds grows with the logarithm of a component's size.  Nodes in no link
    are left out.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    ends = settle(ends, "links")
    roots = settle(ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
                   .select("node", F.col("node").alias("root")), "roots")
    while not ends.isEmpty():
        up = ends.groupBy("a").agg(F.min("b").alias("b"))
        for _ in range(2):
            above = up.select(F.col("a").alias("b"), F.col("b").alias("above"))
            up = settle(up.join(above, "b", "left").select("a", F.coalesce("above", "b").alias("b")), "up")

        def lifted(df: DataFrame, column: str) -> DataFrame:
            parents = up.select(F.col("a").alias(column), F.col("b").alias("parent"))
            return df.join(parents, column, "left").withColumn(column, F.coalesce("parent", column)).drop("parent")

        roots = settle(lifted(roots, "root").select("node", "root"), "roots")
        ends = lifted(lifted(ends, "a"), "b").where("a <> b")
        ends = settle(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return roots
