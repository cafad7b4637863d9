"""Connected components of a large set of links, by joins and sums that Spark spreads out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import materialize


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among it and them.

    With ``larger_only`` each node moves its larger neighbours; otherwise its smaller ones and itself.
    The least neighbour is an aggregate, so a node with very many links is summed up before it moves.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.where("b > a" if larger_only else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (``a`` > ``b``) as stars: each linked node ``a`` and ``b``, the least node it can reach.

    Large and small neighbours are moved to the least one in turn until nothing changes, which takes
    about as many rounds as the logarithm of the longest chain.  The least nodes have no row.
    """
    def state(found: DataFrame) -> tuple:
        return tuple(found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.distinct(), "links")
    before = state(links)
    while True:
        links = materialize(_toward_least(_toward_least(links, True), False), "links")
        now = state(links)
        if now == before:
            return links
        before = now
