"""Connected components by alternating large-star and small-star steps.

Each step hands the neighbours of every node to the smallest of them, which
shortens a chain to a fraction of its length, so the number of steps grows with
the logarithm of the longest chain. A node with very many neighbours costs one
row per map partition when its smallest neighbour is sought. These smallest
neighbours are written out before they meet the links again: Spark splits a hot
key only in a join whose sides it shuffles for that join alone. Links are written to
the shared work folder too, so a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.tables import drop_stage, stage


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(both: DataFrame, least: DataFrame) -> DataFrame:
    """Links every greater neighbour of a node to the node's smallest neighbour or itself."""
    return both.join(least, "a").where("b > a").select("b", F.least("a", "m").alias("m")).toDF("a", "b").distinct()


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    moved = links.join(least, "a").where("b <> m").select("b", "m").toDF("a", "b")
    return moved.unionByName(least.toDF("a", "b")).distinct()


def smallest_members(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node that has a link to a smaller one.

    ``links`` has two columns of one orderable type, in any direction. ``component``
    is the smallest node that can be reached; such nodes themselves are left out.
    Null ends and links of a node to itself count as no link.
    """
    spark, used = links.sparkSession, []

    def written(rows: DataFrame) -> DataFrame:
        used.append(stage(rows, "links"))
        return spark.read.parquet(used[-1])

    ends = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = written(ends.distinct()), None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.toDF("node", "component")
        both = _both_ways(now)
        large = written(_large_star(both, written(_smallest_neighbours(both))))
        now, before = written(_small_star(large, written(_smallest_neighbours(large)))), state
        while len(used) > 1:
            drop_stage(spark, used.pop(0))


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """(``node``, component, size): component is the smallest node of its group.

    ``nodes`` lists every node (one column ``node``); ``links`` holds (``node``,
    ``via``) pairs, and nodes that share a non-null ``via`` belong together. Nodes
    without links form groups of one.
    """
    pairs = links.select(node, via).where(F.col(via).isNotNull())
    spark = nodes.sparkSession
    first = spark.read.parquet(stage(pairs.groupBy(via).agg(F.min(node).alias("_first")), "links"))
    found = smallest_members(pairs.join(first, via).select(node, "_first"))
    labels = nodes.select(node).distinct().join(found, F.col(node) == F.col("node"), "left")
    labels = labels.select(F.col(node), F.coalesce("component", F.col(node)).alias("component"))
    sizes = spark.read.parquet(stage(labels.groupBy("component").agg(F.count("*").alias("size")), "sizes"))
    return labels.join(sizes, "component").select(
        node, "component", "size"
    )
