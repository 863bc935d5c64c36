"""Connected components of a graph held as rows, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    """Tells two sets of distinct edges apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def star_components(edges: DataFrame) -> DataFrame:
    """Components of an edge list (``u``, ``v``): one row per node with an edge to another, (``node``, ``component``).

    The component is its smallest node. Large and small stars alternate (Kiveris et al.,
    2014): each node links its larger neighbours, then its smaller ones, to the smallest
    of them, until every component is a star. A node with very many neighbours meets only
    its own minimum in a join, which adaptive execution can split.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    mark, before = _mark(edges), None
    while mark != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = linked.unionByName(smallest.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, mark = mark, _mark(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def shared_link_edges(links: DataFrame) -> DataFrame:
    """Edges that connect the nodes of each link value, from (``node``, ``link``) pairs: each to the smallest."""
    leaders = links.groupBy("link").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v != last").select("link", "v")
    return links.join(leaders, "link").where("node != v").select(F.col("node").alias("u"), "v")


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """One row per distinct node: ``component``, the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``links`` has (``node``, ``link``) pairs, and nodes
    that share a link value are connected. Nodes without links are their own component;
    null nodes and links connect nothing.
    """
    pairs = links.select(F.col(node).alias("node"), F.col(link).alias("link")).dropna()
    found = star_components(shared_link_edges(pairs)).withColumnRenamed("node", "n")
    own = nodes.select(F.col(node).alias("node")).distinct()
    return own.join(found, F.col("node") == F.col("n"), "left").select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
