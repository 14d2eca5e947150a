"""Abandoned carts as events arrive: what to remind a device of that put items in its cart and didn't buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import SESSION_KEY, param_value
from shoplens.functions.columns import DEFAULT_LABEL, MICROS_PER_HOUR
from shoplens.operators.facts import PURCHASE
from shoplens.sinks import tables
from shoplens.sinks.tables import StoredTable
from shoplens.sinks.warehouse import Warehouse

ADDED = "add_to_cart"
HOURS = 24  # a purchase within this time after the last item went in keeps a cart from being abandoned
BATCH = "batch"
ACTIVITY = T.StructType([
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField(SESSION_KEY, T.LongType()),  # of rows that describe a cart
    T.StructField("purchase_hour", T.LongType()),  # of rows that describe purchases
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField(BATCH, T.StringType())])


def cart_activity(events: DataFrame) -> DataFrame:
    """One row per session with a cart, and one per device and hour with purchases: their first and last time."""
    added, bought = F.col("event_name") == ADDED, F.col("event_name") == PURCHASE
    session = F.when(added, param_value("event_params", SESSION_KEY))
    hour = F.when(bought, F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_HOUR)))
    rows = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id", session.alias(SESSION_KEY), hour.alias("purchase_hour"), "event_timestamp",
        F.explode_outer(F.when(added, F.array_distinct("items.item_id"))).alias("item"))
    return (rows.where(F.col(SESSION_KEY).isNotNull() | F.col("purchase_hour").isNotNull())
            .groupBy("user_pseudo_id", SESSION_KEY, "purchase_hour").agg(
                F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
                F.collect_set(F.when(F.col("item") != DEFAULT_LABEL, F.col("item"))).alias("item_ids")))


def activity_table(wh: Warehouse) -> StoredTable:
    return wh.table("silver", "cart_activity", ACTIVITY, BATCH, ("user_pseudo_id",), comment="Carts and purchase times per device")


def start_cart_stream(events: DataFrame, table: StoredTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add what each batch tells about carts and purchases, reduced to a few rows per device.

    The latest arrival time is the clock by which carts fall due, so a device whose own clock runs ahead makes none
    due early. It is published together with the rows and the number of the batch, so a replayed batch is skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        known = tables.notes(batch.sparkSession, table)
        if known.get("batch") == str(batch_id):
            return
        latest = batch.agg(F.max(F.unix_micros("ingested_at"))).collect()[0][0]  # one number per batch
        clock = max(latest or 0, int(known.get("clock", 0)))
        tables.store(cart_activity(batch).withColumn(BATCH, F.lit(str(batch_id))), table, batch=str(batch_id), clock=str(clock))

    used = events.select("user_pseudo_id", "event_name", "event_timestamp", "event_params", "items", "ingested_at")
    writer = used.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")).start()


def read_abandoned_carts(spark: SparkSession, table: StoredTable, hours: int = HOURS) -> DataFrame:
    """Carts that are due by now and weren't followed by a purchase of their device in time.

    A purchase that arrives late takes its carts off the list again, and an item added late puts off its cart's time.
    Carts meet purchases by device and hour, at most `hours` + 1 rows for each cart, however much a device buys.
    """
    activity = tables.read(spark, table)
    carts = activity.where(F.col(SESSION_KEY).isNotNull()).groupBy("user_pseudo_id", SESSION_KEY).agg(
        F.max("last").alias("cart_time"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    wait = hours * MICROS_PER_HOUR
    due = (carts.where(F.col("cart_time") + F.lit(wait) < F.lit(int(tables.notes(spark, table).get("clock", 0))))
           .withColumn("hour", F.floor(F.col("cart_time") / F.lit(MICROS_PER_HOUR))))
    bought = activity.where(F.col("purchase_hour").isNotNull()).groupBy("user_pseudo_id", "purchase_hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    bought = bought.select(F.col("user_pseudo_id").alias("buyer"), "first", "last",
                           F.explode(F.sequence(F.col("purchase_hour") - hours, "purchase_hour")).alias("cart_hour"))
    in_time = ((F.col("user_pseudo_id") == F.col("buyer")) & (F.col("hour") == F.col("cart_hour"))
               & (F.col("last") >= F.col("cart_time")) & (F.col("first") <= F.col("cart_time") + F.lit(wait)))
    return due.join(bought, in_time, "left_anti").select("user_pseudo_id", SESSION_KEY, "cart_time", "item_ids")
