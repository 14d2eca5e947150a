"""Next month's purchase value per traffic medium."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MONEY, exact_money_sum, medium_group

BLOCK_DAYS = 28  # whole weeks, so that all blocks hold the same weekdays


def medium_value_forecast(facts: DataFrame, month: dt.date) -> DataFrame:
    """Value of the month before, and the value expected in the month that starts on `month`, per medium.

    A medium's level is that of its last four weeks. Growth is the trend of all mediums together, as the logarithm of
    their value per four weeks, because that of a single small medium is mostly noise; with less than eight weeks of
    history, or no sales in them, there is none. Only facts before the month are used.
    """
    before = (month - dt.timedelta(days=1)).replace(day=1)
    after = (month + dt.timedelta(days=31)).replace(day=1)
    days = (after - month).days
    block = F.floor(F.date_diff(F.lit(month - dt.timedelta(days=1)), "event_date") / F.lit(BLOCK_DAYS))
    value = F.col("event_value_in_usd")
    known = facts.where(F.col("event_date") < F.lit(month)).withColumn("block", block).withColumn(
        "value", F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value).cast(MONEY))
    blocks = known.groupBy("block").agg(F.sum("value").cast("double").alias("value"))
    begins = F.date_sub(F.lit(month), ((F.col("block") + 1) * BLOCK_DAYS).cast("int"))
    history = known.agg(F.min("event_date").alias("start"))
    trend = (blocks.crossJoin(F.broadcast(history)).where((F.col("value") > 0) & (begins >= F.col("start")))  # one row
             .agg(F.coalesce(F.regr_slope(F.ln("value"), -F.col("block")), F.lit(0.0)).alias("growth")))
    ahead = (days + BLOCK_DAYS) / 2 / BLOCK_DAYS  # blocks from the middle of the last one to that of the month
    mediums = known.groupBy(medium_group("traffic_source_medium").alias("traffic_source_medium")).agg(
        F.coalesce(exact_money_sum(F.when(F.col("event_date") >= F.lit(before), value)), F.lit(0.0)).alias("last_month_usd"),
        F.coalesce(F.sum(F.when(F.col("block") == 0, F.col("value"))).cast("double"), F.lit(0.0)).alias("level"))
    expected = F.col("level") * F.lit(days / BLOCK_DAYS) * F.exp(F.col("growth") * F.lit(ahead))
    return mediums.crossJoin(F.broadcast(trend)).select(
        "traffic_source_medium", "last_month_usd", F.round(F.greatest(expected, F.lit(0.0)), 2).alias("forecast_usd"))
