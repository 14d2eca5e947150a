"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import DEFAULT_LABEL
from shoplens.operators.components import cut
from shoplens.operators.facts import event_key, kept_purchases


def item_sets(events: DataFrame) -> DataFrame:
    """Each set of items that was bought in one purchase, sorted, and how often; re-delivered copies count once."""
    items = F.sort_array(F.array_distinct(F.filter("items.item_id", lambda i: i != DEFAULT_LABEL)))
    baskets = kept_purchases(events).select(event_key(events).alias("event"), items.alias("items"))
    return (baskets.where(F.size("items") > 0).dropDuplicates(["event"])
            .groupBy("items").agg(F.count(F.lit(1)).alias("baskets")))


def items_bought_together(events: DataFrame) -> DataFrame:
    """Every pair of items found in one purchase, with its lift: how much more often than by chance.

    Equal item sets are counted first, so a bundle that sells often gives its pairs once.
    """
    sets = cut(item_sets(events))
    single = sets.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(F.sum("baskets").alias("n"))
    pairs = (sets.select("items", "baskets", F.posexplode("items").alias("place", "item_a"))
             .select("baskets", "item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets_both")))
    everything = sets.agg(F.sum("baskets").alias("all_baskets"))  # one row
    return (pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(single.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .crossJoin(F.broadcast(everything))
            .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
                    (F.col("baskets_both") * F.col("all_baskets") / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))
