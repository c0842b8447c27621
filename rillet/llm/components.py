"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Links (u, v) to (id, component): the smallest id that a linked id can reach.

    Alternates large and small stars: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Both keep the
    components, and the links shrink to one star per component in about
    log-squared rounds, however long the chains are.
    """
    edges = written(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("node"), F.least("u", "low").alias("low"))
        large = both.join(least, both["u"] == least["node"]).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("node"), "low")
        small = large.join(lowest, large["u"] == lowest["node"]).select("v", "low").where("v != low").select(
            F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select(F.col("node").alias("u"), F.col("low").alias("v"))).distinct()
        edges = written(small)
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
