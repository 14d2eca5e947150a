"""How many devices were active lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import shard_date

SPANS = (1, 7, 28)


def rolling_active_devices(events: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per calendar date the exact distinct devices of the last 1, 7 and 28 days.

    A device active on some date counts from then on until its next active date, or until the span is
    over. So each (device, date) is needed once, and only counts by date and days until the next one,
    a small table, are spread over the dates that they cover.
    """
    days = (events.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "event_date").distinct()
            .withColumn("event_date", shard_date("event_date")))
    following = F.lead("event_date").over(Window.partitionBy("user_pseudo_id").orderBy("event_date"))
    counted = (days.withColumn("days", F.least(F.date_diff(following, "event_date"), F.lit(max(spans))))
               .groupBy("event_date", "days").agg(F.count(F.lit(1)).alias("devices")))
    # a date's devices on the date itself and after it
    covered = counted.select(F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("age"), "event_date", "devices").select(
        F.date_add("event_date", F.col("age")).alias("event_date"), "age", "devices")
    active = [F.sum(F.when(F.col("age") < n, F.col("devices"))).alias(f"active_{n}d") for n in spans]
    by_date = covered.groupBy("event_date").agg(F.max(F.when(F.col("age") == 0, F.col("event_date"))).alias("own"), *active)
    # these windows see one row per date
    dated = by_date.withColumns({"last": F.max("own").over(Window.partitionBy(F.lit(0))),
                                 "next": F.lead("event_date").over(Window.partitionBy(F.lit(0)).orderBy("event_date"))})
    until = F.coalesce(F.date_sub("next", 1), "event_date")  # dates without any active device get a row too
    return (dated.where(F.col("event_date") <= F.col("last"))
            .withColumn("day", F.explode(F.sequence("event_date", until)))
            .select(F.col("day").alias("event_date"), *[
                F.when(F.col("day") == F.col("event_date"), F.coalesce(f"active_{n}d", F.lit(0))).otherwise(0).cast("long")
                .alias(f"active_{n}d") for n in spans]))
