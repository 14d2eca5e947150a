"""Per-device purchase behaviour: summaries, first-time versus returning buyers, cohorts.

Devices are reduced to one row per (device, month) before any per-device window, so the
window partitions hold at most one row per active month even for the busiest device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_money_sum, month_start


def _buyers(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("user_pseudo_id").isNotNull())


def user_purchase_summary(facts: DataFrame) -> DataFrame:
    """Per device: purchases, value, items, distinct sessions, first and last purchase date."""
    return _buyers(facts).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        exact_money_sum("event_value_in_usd").alias("value_usd"),
        F.sum("total_items").cast("long").alias("total_items"),
        F.count_distinct("ga_session_id").alias("sessions"),
        F.min("event_date").alias("first_purchase_date"),
        F.max("event_date").alias("last_purchase_date"),
    )


def buyer_months(facts: DataFrame) -> DataFrame:
    """Distinct (device, month) pairs with the device's first purchase month."""
    pairs = _buyers(facts).groupBy("user_pseudo_id", month_start("event_date").alias("month")).agg(
        F.lit(1).alias("_one")).drop("_one")
    first = F.min("month").over(Window.partitionBy("user_pseudo_id"))
    return pairs.withColumn("first_month", first)


def new_vs_returning_buyers(facts: DataFrame) -> DataFrame:
    g = buyer_months(facts).groupBy(F.col("month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") == F.col("first_month")).cast("long").alias("new_buyers"),
    )
    return g.withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))


def buyer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Buyers per first-purchase month and months elapsed, with retention against month 0."""
    bm = buyer_months(facts).withColumn(
        "months_since", F.months_between("month", "first_month").cast("int"))
    g = bm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return (g.withColumn("cohort_size", size)
            .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
            .select("cohort_month", "months_since", "buyers", "cohort_size", "retention"))
