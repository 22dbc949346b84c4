"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Each round joins every node to one neighbour and keeps only the links between what
    then still differs. The first round picks the smallest neighbour, which settles
    stars; later ones pick by a hash that changes with the round, which shrinks
    chains by a constant share.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    labels, turn = links.select(F.col("a").alias("node"), F.col("b").alias("label")).limit(0), 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = (lambda c: F.xxhash64(c, F.lit(turn))) if turn else F.col
        best = F.least(F.min(F.struct(order("b").alias("o"), F.col("b").alias("x"))),
                       F.first(F.struct(order("a").alias("o"), F.col("a").alias("x"))))
        parents = both.groupBy(F.col("a").alias("node")).agg(best["x"].alias("parent")).checkpoint()
        labels = (parents.toDF("node", "label") if turn == 0 else
                  labels.join(parents.toDF("label", "parent"), "label", "left")
                  .select("node", F.coalesce("parent", "label").alias("label"))).checkpoint()
        links = (links.join(parents.toDF("a", "x"), "a").join(parents.toDF("b", "y"), "b")
                 .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint())
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
