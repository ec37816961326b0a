"""Connected components of the co-author graph.

Authors are linked when they share a book.  Instead of emitting every pair
of co-authors of a book (quadratic in its author count), each book links its
authors to the book's smallest author id, a star with the same connectivity.
Components are then found by alternating the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): each step is a grouped minimum and a join, the number of rounds
grows with the logarithm of the component size, and every round is
checkpointed to the cluster's checkpoint folder so lineage stays short and a
lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        e.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .dropDuplicates()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    e = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u")
    moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).dropDuplicates()


def _normalized(edges: DataFrame) -> DataFrame:
    """Each edge once, larger end first, without self loops."""
    return (
        edges.select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        )
        .where(F.col("u") != F.col("v"))
        .dropDuplicates()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: the smallest node id connected to it.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v``.  Returns
    ``node, component``.  Rounds stop when a round changes no edge.
    """
    current = _normalized(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _normalized(_small_star(_normalized(_large_star(current)))).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every component is a star around its smallest node.
    label = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(label, nodes["node"] == label["u"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def coauthor_components(bridge: DataFrame) -> DataFrame:
    """Co-author networks: per author, its component's smallest author id and size."""
    links = bridge.where(F.col("author_id").isNotNull()).select("book_id", "author_id").dropDuplicates()
    centre = links.groupBy("book_id").agg(F.min("author_id").alias("centre"))
    edges = links.join(centre, "book_id").select(
        F.col("author_id").alias("u"), F.col("centre").alias("v")
    )
    nodes = links.select(F.col("author_id").alias("node")).dropDuplicates()
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("author_id"), "component", "size"
    )
