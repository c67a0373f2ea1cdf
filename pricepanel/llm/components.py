"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import shared_dir


def _largest_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of whole numbers, each linked node and the smallest node it reaches: (node, component).

    Alternates two steps until nothing changes: each node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Both need only a
    minimum per node, so a node with very many links burdens no single task.  Links
    are written to the shared checkpoint folder after each round.  Links with a null
    end are ignored; without links the result is empty.
    """
    shared_dir(links.sparkSession)
    links, before = _largest_first(links.select("a", "b")).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct().join(
                    links.select(F.col("a").alias("node")), "node", "left_anti"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        upward = _largest_first(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = upward.groupBy("a").agg(F.min("b").alias("m"))
        joined = upward.join(smallest, "a")
        links = _largest_first(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))).checkpoint()
