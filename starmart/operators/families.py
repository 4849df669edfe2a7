"""Identify products relisted under a different stock code by their shared descriptions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null, is_sale
from starmart.functions.text import strip
from starmart.operators.frames import union_by_name
from starmart.operators.skew import Groups, Span, running_count, running_min
from starmart.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in an undirected edge list (``node``, ``neighbour``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges into the node
    with the lowest hash among itself and its neighbours. This removes a roughly constant fraction of the nodes, so
    even a long chain converges in O(log n) iterations on shrinking data. No adjacency list is collected in one task.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    labels = edges.limit(0).select(node, node.alias("component"))
    contractions = []
    for iteration in count():
        symmetric_edges = F.inline(
            F.array(F.struct(node, neighbour), _edge(neighbour, node))
        )
        edges = edges.filter(node != neighbour).select(symmetric_edges).distinct()
        edges, metrics = materialize_with_metrics(edges, n_edges=F.count("*"))
        if metrics["n_edges"] == 0:
            break
        node_key, neighbour_key = (
            F.struct(F.xxhash64(endpoint, F.lit(iteration)), endpoint.alias("leader"))
            for endpoint in (node, neighbour)
        )
        leaders = materialize(
            edges.groupBy("node").agg(
                F.min(F.least(node_key, neighbour_key))["leader"].alias("leader")
            )
        )
        node_stats = Groups.measure(edges, ["node"])
        contractions.append((leaders, node_stats))
        for _ in ("one end", "the other end"):
            edges = node_stats.lookup(edges, leaders, "inner").select(
                F.inline(F.array(_edge(neighbour, F.col("leader"))))
            )

    for leaders, node_stats in reversed(contractions):
        # Reuse the edge skew stats: only neighbours merge into a node, so a node with many followers has many edges.
        followers = node_stats.lookup(leaders.toDF("follower", "node"), labels)
        labels = followers.select(
            F.col("follower").alias("node"),
            F.coalesce("component", node).alias("component"),
        )
    return labels


def _edge(src: Column, dst: Column) -> Column:
    return F.struct(src.alias("node"), dst.alias("neighbour"))


def find_product_code_families(raw: DataFrame) -> DataFrame:
    """Return the family's smallest code and its size for each stock code sold at a positive price.

    A family is a connected component of stock codes linked by shared descriptions.
    """
    sales = raw.filter(
        is_sale() & all_not_null("stock_code") & (F.col("unit_price") > 0)
    )
    listings = sales.select("stock_code", "description").distinct()
    listings = materialize(
        listings.select(
            F.col("stock_code").alias("node"), strip("description").alias("text")
        )
    )

    # Linking each code to the smallest code with the same description gives the same components as linking all pairs.
    described_listings = listings.filter(F.col("text") != "")
    edges = Groups.measure(described_listings, ["text"]).scan(
        described_listings, ["node"], neighbour=running_min(F.col("node"), Span.ALL)
    )
    components = connected_components(edges.select("node", "neighbour"))

    codes = union_by_name([listings.select("node"), components]).groupBy("node")
    codes = materialize(
        codes.agg(F.coalesce(F.max("component"), F.col("node")).alias("component"))
    )
    families = Groups.measure(codes, ["component"]).scan(
        codes,
        ["node"],
        family_code=running_min(F.col("node"), Span.ALL),
        family_size=running_count(Span.ALL),
    )
    return families.select(
        F.col("node").alias("stock_code"), "family_code", "family_size"
    )
