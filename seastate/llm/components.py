"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.common import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b`` long): ``node``, ``root``.

    Alternates two steps until nothing changes: link every larger neighbour,
    then every smaller one, to a node's smallest neighbour.  Each step is a
    minimum per node and an equi-join, so no neighbourhood is ever gathered in
    one place, and the number of rounds grows with the logarithm of the longest
    path.  Every round is written, so lost executors cost one round at most.
    """

    def nearest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("m"))

    def larger_to_smallest(links: DataFrame) -> DataFrame:
        both = links.union(links.select("b", "a"))
        least = nearest(both).select("a", F.least("a", "m").alias("m"))
        return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))

    def smaller_to_smallest(links: DataFrame) -> DataFrame:
        # Each link points from the larger node to the smaller one.
        joined = links.join(nearest(links), "a")
        return (joined.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(nearest(links).select("a", F.col("m").alias("b")))).distinct()

    links = scratch.write(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a <> b").distinct(), "links-0")
    before, turn = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        new = scratch.write(smaller_to_smallest(larger_to_smallest(links).distinct()), f"links-{turn}")
        scratch.drop(links)
        links = new
