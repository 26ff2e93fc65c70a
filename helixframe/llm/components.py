"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.session import checkpointed


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links of every node's neighbours to the least node among them and itself.

    Large-star moves the neighbours above a node, small-star those below it
    and the node itself.  The least neighbour is an aggregate joined back,
    so no node's neighbours meet in one task.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else \
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else \
        joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): ``node`` and its least member.

    Nulls and links of a node to itself are left out.  Each round is written
    to the checkpoint folder; rounds go on until the links no longer change,
    which takes about log(nodes) squared of them at most.
    """
    links = checkpointed(links.select("a", "b").where("a is not null and b is not null and a != b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(links)
    while before[0]:
        links = checkpointed(_star(_star(links, large=True), large=False))
        if (after := state(links)) == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
