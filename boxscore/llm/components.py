"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One pass over neighbourhoods.  ``large``: each node's larger
    neighbours move to the smallest node of its neighbourhood; else its
    smaller neighbours and itself do."""
    if large:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Smallest neighbours come from a grouped minimum and a join, so that a
    # node with very many neighbours is spread over tasks.
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    if large:
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        moved = (near.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))))
    return moved.where("a <> b").distinct()


def _stars(edges: DataFrame) -> bool:
    """Whether each node a has one edge, to a smaller node b that has none:
    then b is the smallest of its component."""
    twice = edges.groupBy("a").count().where("count > 1").select("a")
    chained = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return twice.unionAll(chained).unionAll(edges.where("a < b").select("a")).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star passes until only stars are left.

    ``edges`` has two integer columns, a and b.  Returns (node, component):
    every node that an edge joins to another, with the smallest node it can
    reach.  Edges with a null end, loops and repeated edges change nothing;
    without edges the result is empty.  The passes needed grow with the
    logarithm of the longest path.
    """
    scratch = Scratch(spark, "components")
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    edges, step = scratch.keep(edges, "0"), 0
    while not _stars(edges):
        step += 1
        edges = scratch.keep(_star(_star(edges, large=True), large=False), str(step))
        scratch.drop(str(step - 1))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
