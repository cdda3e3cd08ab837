"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscope.llm.stages import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): the label is the
    smallest node that links lead to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Links are
    only ever rewired, so a hub with many neighbours never grows a list, and the
    number of steps follows the logarithm of the longest path.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stages.keep(edges.filter("a <> b").select(low.alias("a"), high.alias("b")).distinct(), "links-0")
    seen, step = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        large = large.filter("a <> b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = stages.keep(small.filter("a <> b").distinct(), f"links-{step}")
        stages.drop(f"links-{step - 1}")
    return links.select(F.col("b").alias("node"), F.col("a").alias("label")).unionAll(
        links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    )
