"""Connected components of a link table, as joins and aggregations.

Alternates two steps until every node points to the smallest one: every node points its larger
neighbours, then its smaller ones, to the smallest node it knows.  The link
table never grows, and each round ends in ``checkpoint()``, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """links: (a, b) with a > b.  Points the larger or the smaller neighbours of each node to its least one."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(turned) if larger else links
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select("a", F.col("m").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)
    return moved.where("a <> b")


def _settled(links: DataFrame) -> bool:
    """Whether every node points to one other, which points to none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    nodes = ends.groupBy("end.id").agg(F.sum("end.out").alias("out"), F.max("end.into").alias("into"))
    return nodes.where("out > 1 or (out = 1 and into = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) pairs -> (id, component): the smallest id that each linked id reaches.

    Pairs may repeat and stand in either order; a pair with a null or of an id
    with itself says nothing.  An empty table gives an empty result.
    """
    now = (links.where("a is not null and b is not null and a <> b")
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    while not _settled(now):
        now = _star(_star(now, True), False).distinct().checkpoint()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
