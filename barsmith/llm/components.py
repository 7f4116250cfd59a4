"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.store import stored

JUMPS = 2


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it is connected with, for every node of the links (``a``, ``b``).

    In each round every node points at its smallest neighbour, pointers are
    followed a few steps, and the links are drawn anew between the nodes
    pointed at, until none is left. Near copies form stars, which take one or
    two rounds. Nodes with very many links are reduced by partial minima.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "to")
        points = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("to"))
        for _ in range(JUMPS):
            further = points.toDF("via", "next")
            points = points.join(further, F.col("to") == F.col("via")).select("node", F.col("next").alias("to"))
        points = stored(points)
        steps.append(points)
        ends = points.toDF("node_a", "to_a"), points.toDF("node_b", "to_b")
        moved = (links.join(ends[0], F.col("a") == F.col("node_a")).join(ends[1], F.col("b") == F.col("node_b"))
                 .where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        links = stored(moved)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    found = steps[0].toDF("node", "component_id")
    for points in steps[1:]:
        found = (found.join(points.toDF("via", "next"), F.col("component_id") == F.col("via"), "left")
                 .select("node", F.coalesce("next", "component_id").alias("component_id")))
    return found
