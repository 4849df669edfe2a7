"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.lookups import Lookup


def connected_components(edges: DataFrame, n_edges: int) -> Lookup:
    """Map each ``node`` to the smallest id in its connected ``component``. That smallest node is itself omitted.

    ``edges`` is a materialized table of ``n_edges`` rows, each with a ``node`` and a smaller id as its initial
    ``component``. In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows, and paths shrink
    geometrically.
    """
    larger = F.col("node")
    smaller = F.col("component")
    while True:
        endpoints = edges.select(
            F.explode(F.array(larger, smaller)).alias("end"), smaller
        )
        parents = endpoints.groupBy("end").agg(
            F.min(smaller).alias("parent"), F.count("*").alias("n_rows")
        )
        parents = Lookup.of(parents, "end", 2 * n_edges)
        joined = parents.join(edges.select(larger, smaller), "node", of_larger="parent")
        joined = parents.join(joined, "component", of_smaller="parent")

        new_edge = F.when(smaller == F.col("of_larger"), larger).otherwise(
            F.col("of_larger")
        ), F.col("of_smaller")
        changed = ((new_edge[0] != larger) | (new_edge[1] != smaller)).alias(
            "has_moved"
        )
        updated = joined.select(
            F.greatest(*new_edge).alias("node"),
            F.least(*new_edge).alias("component"),
            changed,
        )
        distinct = (
            updated.filter(larger != smaller)
            .groupBy(larger, smaller)
            .agg(F.max("has_moved").alias("has_moved"))
        )
        components = Lookup.store(distinct, "node", n_moved=F.count_if("has_moved"))
        if not components.figures["n_moved"]:
            return components
        edges = components.table
        n_edges = components.max_keys
