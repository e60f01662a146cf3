"""Connected components of a table of links, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them and itself: all larger
    neighbours (larger_only), or the smaller ones together with the node."""
    if larger_only:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    tied = both.join(smallest, "a")
    if larger_only:
        tied = tied.where("b > a").select("b", "root")
    else:
        tied = tied.select("b", "root").union(smallest.select(F.col("a").alias("b"), "root"))
    return tied.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being the
    smallest node reachable.

    Alternates the large-star and small-star steps, which keep components whole
    and turn each into a star around its smallest node in a logarithmic number of
    rounds.  Each round is cut off with a reliable checkpoint.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
