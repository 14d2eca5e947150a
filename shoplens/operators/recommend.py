"""Item recommendations: what sells, moved up or down by what a device looked at before.

An item's score is its share of all purchased items plus how much more often than usual it was bought soon after the items
that the device touched last, on average over these. The excess is damped by the evidence, so rare pairs count little.
A device is scored only against the items that follow its own ones and the best sellers, never against the whole
catalog, and pairs come from a short window over a device's items, so their number grows with the rows. All that a device
could be offered is made and ranked where its items lie, so only these are sent between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.components import cut
from shoplens.operators.facts import PURCHASE

NEAR = 5  # items touched before a purchase that count as leading to it
RECENT = 10  # items of a device that its recommendations follow from
FOLLOWERS = 20  # items kept for each item as bought after it
DAMPING = 100.0  # pairs seen less often than about this count little
TASK_ROWS = 20_000  # touched items in one task, each of which may bring FOLLOWERS candidates
SENT_ITEMS = 100_000  # up to so many active items, their followers go to every executor (some 70 MB)


def touched_items(events: DataFrame) -> DataFrame:
    """Per device and item: when it was touched last, and how many purchases held it.

    Devices whose items all lack an id keep one row without item_id.
    """
    lines = (events.where(F.col("user_pseudo_id").isNotNull() & (F.size("items") > 0))
             .select("user_pseudo_id", "event_timestamp", (F.col("event_name") == PURCHASE).cast("long").alias("purchase"),
                     F.explode(F.array_distinct("items.item_id")).alias("item_id")))
    return lines.groupBy("user_pseudo_id", "item_id").agg(
        F.max("event_timestamp").alias("last_touch"), F.coalesce(F.sum("purchase"), F.lit(0)).alias("purchases"))


def best_sellers(touched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every active item with its share of all purchased items and its rank by it, from 1 (ties by item_id)."""
    sold = touched.groupBy("item_id").agg(F.sum("purchases").alias("purchases"))
    active = catalog.where("is_active AND item_id IS NOT NULL").select("item_id").distinct().join(sold, "item_id", "left").fillna(0, ["purchases"])
    everything = Window.partitionBy()  # one row for each product of the feed, whose size doesn't follow the events
    return active.select("item_id", F.coalesce(F.col("purchases") / F.nullif(F.sum("purchases").over(everything), F.lit(0)), F.lit(0.0)).alias("share"),
                         F.row_number().over(everything.orderBy(F.desc("purchases"), "item_id")).alias("seller_rank"))


def followers(touched: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per item, the items bought soon after touching it more often than their share of sales.

    Returns led_from, item_id, seller_rank and excess.
    """
    before = Window.partitionBy("user_pseudo_id").orderBy("last_touch", "item_id").rowsBetween(-NEAR, -1)
    pairs = (touched.where("item_id IS NOT NULL").withColumn("led_from", F.collect_list("item_id").over(before))
             .where("purchases > 0").select(F.explode("led_from").alias("led_from"), "item_id")
             .groupBy("led_from", "item_id").agg(F.count(F.lit(1)).alias("n")))
    of_item = Window.partitionBy("led_from")
    excess = (F.col("n") - F.col("all") * F.col("share")) / (F.col("all") + F.lit(DAMPING))
    return (pairs.withColumn("all", F.sum("n").over(of_item)).join(sellers, "item_id").withColumn("excess", excess).where("excess > 0")
            .withColumn("place", F.row_number().over(of_item.orderBy(F.desc("excess"), "item_id")))
            .where(F.col("place") <= FOLLOWERS).select("led_from", "item_id", "seller_rank", "excess"))


def recommend_items(touched: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k best active items that a device hasn't bought yet, fewer only if fewer are left.

    `touched` comes from touched_items and is read several times, so it should be stored. Returns user_pseudo_id,
    item_rank (from 1) and item_id for every device in it.
    """
    sellers = cut(best_sellers(touched, catalog))
    near = F.broadcast if sellers.count() <= SENT_ITEMS else (lambda df: df)
    by_device = touched.repartition(touched.count() // TASK_ROWS + 1, "user_pseudo_id")
    following = (followers(by_device, near(sellers)).groupBy(F.col("led_from").alias("item_id"))
                 .agg(F.collect_list(F.struct("seller_rank", "excess")).alias("following")))
    device = Window.partitionBy("user_pseudo_id")
    latest = device.orderBy(F.col("item_id").isNull(), F.desc("last_touch"), "item_id")
    bought = F.col("purchases") > 0
    own = (by_device.withColumn("place", F.row_number().over(latest))
           .withColumn("n", F.least(F.count("item_id").over(device), F.lit(RECENT)))
           .withColumn("n_bought", F.count_if(bought).over(device).cast("int"))
           .join(near(sellers.select("item_id", F.col("seller_rank").alias("own_rank"))), "item_id", "left")
           .join(near(following), "item_id", "left"))

    def candidate(rank, excess, had):
        return F.struct(rank.alias("seller_rank"), excess.alias("excess"), F.lit(had).alias("had"))

    nothing = F.array().cast("array<struct<seller_rank: int, excess: double, had: boolean>>")
    followed = F.when((F.col("place") <= RECENT) & F.col("following").isNotNull(), F.transform(
        "following", lambda f: candidate(f["seller_rank"], f["excess"] / F.col("n"), False))).otherwise(nothing)
    # as many best sellers as leave k after all that the device may have bought
    selling = F.when(F.col("place") == 1, F.transform(
        F.sequence(F.lit(1), F.col("n_bought") + F.lit(k)), lambda r: candidate(r, F.lit(0.0), False))).otherwise(nothing)
    had = F.when(bought & F.col("own_rank").isNotNull(), F.array(candidate(F.col("own_rank"), F.lit(0.0), True))).otherwise(nothing)
    candidates = (own.select("user_pseudo_id", F.inline(F.concat(followed, selling, had))).groupBy("user_pseudo_id", "seller_rank")
                  .agg(F.sum("excess").alias("excess"), F.bool_or("had").alias("had")).where("NOT had"))
    best = device.orderBy(F.desc(F.col("share") + F.col("excess")), "seller_rank")
    return (candidates.join(near(sellers), "seller_rank").withColumn("item_rank", F.row_number().over(best).cast("int"))
            .where(F.col("item_rank") <= k).select("user_pseudo_id", "item_rank", "item_id"))


def hits(recommended: DataFrame, touched: DataFrame, later: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many devices later bought an item they could have been recommended, and how many of them were: devices, hits.

    `later` comes from touched_items over events after those the recommendations were learned from.
    """
    known = touched.select("user_pseudo_id").distinct()
    new = (later.where("purchases > 0").join(known, "user_pseudo_id").join(catalog.where("is_active").select("item_id").distinct(), "item_id")
           .join(touched.where("purchases > 0"), ["user_pseudo_id", "item_id"], "left_anti").select("user_pseudo_id", "item_id"))
    hit = new.join(recommended.withColumn("hit", F.lit(1)), ["user_pseudo_id", "item_id"], "left")
    return hit.groupBy("user_pseudo_id").agg(F.max("hit").alias("hit")).agg(F.count(F.lit(1)).alias("devices"), F.count("hit").alias("hits"))
