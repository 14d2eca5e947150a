"""Connected components of an edge list, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.inputs import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder: later steps neither recompute nor depend on lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct edges (a, b) with a < b, self-loops dropped."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than u is re-linked to the smallest node around u."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _undirected(adj.where(F.col("v") > F.col("u")).join(low, "u")
                       .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """u and its smaller neighbours are all re-linked to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(low, "u")
    return _undirected(linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
                       .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def star_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Edges (a, b) turned into stars (a: smallest node of the component, b: each other node).

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): each round is a few grouped aggregations and joins over the edge
    list, and the number of rounds grows with the logarithm of the component size, not with the
    length of the longest chain. Only whether a non-star edge is left reaches the driver.
    """
    edges = cut(_undirected(edges))
    for _ in range(max_rounds):
        if edges.select(F.col("a").alias("b")).join(edges.select("b"), "b", "left_semi").limit(1).count() == 0:
            # a star has no edge whose smaller end is another edge's larger end; a node linked to
            # two smaller ones still needs a round
            if edges.groupBy("b").count().where("count > 1").limit(1).count() == 0:
                return edges
        edges = cut(_small_star(_large_star(edges)))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


