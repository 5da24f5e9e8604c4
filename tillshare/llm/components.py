"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshare.llm.ordering import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long): the smallest node it reaches.

    Alternates two steps until the links stop changing: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones.  Every component ends as a star around its
    smallest node after a number of rounds that grows with the logarithm of its diameter.  The
    neighbours of a node are never gathered: minima combine before the shuffle, and a node with very
    many links is an ordinary skewed join.  Links are joined by merging: a broadcast in every round would
    gather them in the driver again and again.  Self-links and repeated links do no harm; without
    links the result is empty.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.where("b > a").join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = checkpointed(smaller.union(smallest.select("a", "low")).distinct())
