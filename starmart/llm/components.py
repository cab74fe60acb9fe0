"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank(node: str) -> Column:
    """The order in which nodes are joined. Links from the least of a group to its others join them in one round."""
    return F.xxhash64(node)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked with over any number of the links ``a``, ``b``.

    In each round every node joins the neighbour of least rank, and the links are drawn anew between what is left, until none is
    left. Ranks are hashes, so about half of the nodes go in each round, however long the chains are. Links and labels are
    checkpointed each round.
    """
    ranked = lambda node: F.struct(rank(node).alias("rank"), F.col(node).alias("id"))
    links = links.where("a != b").select(ranked("a").alias("a"), ranked("b").alias("b"))
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x"))
        joins = both.groupBy("x.node").agg(F.min("x.other").alias("other")).select("node", F.least("node", "other").alias("to")).checkpoint()
        at = lambda column, to: joins.select(F.col("node").alias(column), F.col("to").alias(to))
        labels = labels.join(at("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        moved = links.join(at("a", "to_a"), "a").join(at("b", "to_b"), "b").where("to_a != to_b")
        links = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().checkpoint()
    least = labels.groupBy("component").agg(F.min("node.id").alias("least"))
    return labels.join(least, "component").select(F.col("node.id").alias("node"), F.col("least").alias("component"))
