"""Item lines of purchases: revenue by catalog category, best sellers, unknown ids.

Lines are one narrow explode of the purchase rows. The join with the product feed is
left to the planner: it broadcasts the feed when its statistics show it is small (the
feed is a fixed-size product list) and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_money_sum, month_start, shard_date
from shoplens.operators.facts import PURCHASE, kept_purchases

UNKNOWN_ITEM = "(unknown item)"
NOT_SET = "(not set)"


def item_lines(rows: DataFrame) -> DataFrame:
    """One row per element of `items`, with the row's raw shard date."""
    return rows.select("event_date", F.explode("items").alias("it")).select(
        "event_date",
        F.col("it.item_id").alias("item_id"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.item_revenue_in_usd").alias("item_revenue_in_usd"),
    )


def purchase_lines(events: DataFrame) -> DataFrame:
    """Item lines of the rows kept as purchase facts."""
    return item_lines(kept_purchases(events))


def item_revenue_by_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly lines, quantity and exact item revenue per catalog category."""
    lines = purchase_lines(events)
    feed = catalog.select(F.col("item_id").alias("c_item_id"), "item_category")
    j = lines.join(feed, lines["item_id"] == feed["c_item_id"], "left")
    category = (F.when(F.col("c_item_id").isNull(), F.lit(UNKNOWN_ITEM))
                .when(F.col("item_category").isNull(), F.lit(NOT_SET))
                .otherwise(F.col("item_category")))
    return j.groupBy(month_start(shard_date("event_date")).alias("report_month"),
                     category.alias("item_category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        exact_money_sum("item_revenue_in_usd").alias("revenue_usd"),
    )


def top_items_per_month(events: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling items by quantity per month (ties by item id)."""
    lines = purchase_lines(events).where(F.col("item_id").isNotNull() & (F.col("item_id") != NOT_SET))
    per_item = lines.groupBy(month_start(shard_date("event_date")).alias("report_month"), "item_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    w = Window.partitionBy("report_month").orderBy(F.desc("quantity"), F.asc("item_id"))
    return (per_item.withColumn("item_rank", F.row_number().over(w).cast("int"))
            .where(F.col("item_rank") <= k)
            .select("report_month", "item_rank", "item_id", "quantity"))


def unknown_item_audit(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchased item ids (NULL included) that the product feed does not list."""
    lines = item_lines(events.where(F.col("event_name") == PURCHASE))
    unknown = lines.join(catalog.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
    )


def heavy_hitter_items(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding more than `share` of all purchased quantity.

    Quantities are summed per item with partial aggregation (the item space is the
    product list, not the event volume); the grand total is a one-row aggregate joined
    by broadcast. Exact, so well inside any approximate bound.
    """
    lines = purchase_lines(events).where(F.col("item_id").isNotNull())
    per_item = lines.groupBy("item_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("q"))
    total = lines.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("total")).withColumn("_k", F.lit(1))
    j = per_item.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return (j.where(F.col("q") > F.col("total") * share)
            .select("item_id", F.col("q").alias("approx_quantity")))
