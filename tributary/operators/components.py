"""Connected components of a graph given as rows of links, without gathering any node's links in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Alternates two star steps until nothing changes: each node hooks its larger
    neighbours to the smallest one it knows, then does the same with its
    smaller ones. The number of links never grows, and a few steps suffice,
    about the logarithm of the longest path. A null end makes no link. `store`
    keeps the links after each step.
    """
    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a is not null and b is not null and a != b")
    stars = store(stars.distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        hooked = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = hooked.groupBy("high").agg(F.min("low").alias("least"))
        joined = hooked.join(least, "high")
        down = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = store(down.unionByName(least.select("high", F.col("least").alias("low"))).distinct())
