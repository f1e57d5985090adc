"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that links lead to, for all nodes of the edges (a, b).

    Each round replaces every node by its smallest neighbour's smallest neighbour, which leaves the components
    as they are, and goes on with the links that still join different nodes. Their number falls fast, as
    chains shrink to a quarter of their length and stars to one node. Edges from a node to itself are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        least = stored(least, "nearest")
        onward = least.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = stored(least.join(onward, "to").select("node", F.col("next").alias("to")), "steps")
        rounds.append(step)
        moved = edges.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
        edges = stored(moved.where("a2 <> b2").select(F.greatest("a2", "b2").alias("a"), F.least("a2", "b2").alias("b")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def further(done: DataFrame, earlier: DataFrame) -> DataFrame:
        """Nodes of an earlier round, taken on by what the later rounds made of them."""
        return earlier.join(done.toDF("to", "end"), "to", "left").select("node", F.coalesce("end", "to").alias("to"))

    return stored(reduce(further, reversed(rounds)), "components").select("node", F.col("to").alias("component"))
