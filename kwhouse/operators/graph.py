"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhouse.runtime import materialized


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(node, other)``: the smallest node that it is connected with.

    Nodes may be of any type that can be ordered, structs included.
    Each round hangs a node's larger neighbours, then its smaller ones, below its smallest neighbour,
    until every tree is a star. The number of rounds grows with the logarithm of the longest path. Each
    round is written to the checkpoint folder; only a count and a checksum reach the driver.
    """

    def below_smallest(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("node").agg(F.min("other").alias("root"))
        return pairs.join(smallest.withColumn("root", F.least("node", "root")), "node")

    def links(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))

    trees = links(edges, "node", "other").distinct()
    before = None
    while True:
        both = trees.unionByName(trees.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = links(below_smallest(both).where(F.col("other") > F.col("node")), "other", "root").distinct()
        small = below_smallest(hung)
        trees = materialized(links(small, "other", "root").unionByName(links(small, "node", "root")).distinct())
        state = trees.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        before = state
    roots = trees.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return trees.withColumnRenamed("other", "root").unionByName(roots)
