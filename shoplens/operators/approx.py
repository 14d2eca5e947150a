"""Approximate aggregates for cheap dashboards: HLL distinct-count sketches, quantile
sketches, and a device-sampled report.

All are mergeable sketches computed per task and combined after the shuffle, so their
cost grows with the data but their state per group stays fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, exact_money_sum, medium_group, month_start

# Distinct counts use the DataSketches HLL sketch built into Spark: it keeps exact coupon
# lists while a group is small (where one HyperLogLog++ register collision would already
# exceed a 5% error) and switches to 2^16 registers beyond, about 0.4% standard error.
# Sketches are mergeable, so daily sketches can be rolled up to months without rescans.
SKETCH_LG_K = 16


def approx_distinct(col) -> F.Column:
    """Aggregate: estimated number of distinct non-null values (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)), F.lit(0)).cast("long")
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_medium_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        month_start("event_date").alias("report_month"),
        medium_group("traffic_source_medium").alias("traffic_source_medium"),
    ).agg(approx_distinct("user_pseudo_id").alias("approx_buyers"))


def approx_daily_active_devices(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(
        approx_distinct("user_pseudo_id").alias("approx_devices"))


def approx_purchase_value_quantiles(facts: DataFrame) -> DataFrame:
    v = F.col("event_value_in_usd")
    rows = facts.where(v.isNotNull() & ~F.isnan(v))
    g = rows.groupBy(medium_group("traffic_source_medium").alias("traffic_source_medium")).agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return g.select("traffic_source_medium", "values", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sampled_monthly_report(facts: DataFrame, percent: int = 10, salt: str = "") -> DataFrame:
    """Monthly report estimated from a fixed, hash-selected sample of devices.

    A device with n purchases is in the sample with probability min(1, n * percent / 100), decided by the
    hash of salt + id: the same devices every run, with all their purchases. Each counts with the inverse of its
    probability, so estimates are right on average although a few devices buy most. The standard error of
    total purchases is at most 1 / sqrt(purchases * percent / 100) of the total. Purchases without a device id
    all count once.
    """
    keys = ["report_month", "traffic_source_medium"]
    device = F.col("user_pseudo_id")
    per_device = facts.groupBy(
        month_start("event_date").alias(keys[0]), medium_group("traffic_source_medium").alias(keys[1]), device,
    ).agg(F.count(F.lit(1)).alias("n"), exact_money_sum("event_value_in_usd").alias("value"),
          F.sum("total_items").alias("items"))
    all_purchases = F.sum("n").over(Window.partitionBy(device))
    chance = F.when(device.isNull(), 1.0).otherwise(F.least(F.lit(1.0), all_purchases * (percent / 100.0)))
    draw = F.pmod(F.xxhash64(F.concat(F.lit(salt), device)), F.lit(1_000_000)) / 1e6
    sample = (per_device.withColumn("chance", chance).where(device.isNull() | (draw < F.col("chance")))
              .withColumn("weight", 1 / F.col("chance")))
    return sample.groupBy(*keys).agg(
        F.sum("n").alias("sampled_purchases"),
        approx_distinct(device).alias("sampled_buyers"),
        F.round(F.sum(F.col("n") * F.col("weight"))).cast("long").alias("est_total_purchases"),
        F.round(F.sum(F.col("value") * F.col("weight")), 2).alias("est_purchased_value_usd"),
        F.round(F.sum(F.col("items") * F.col("weight"))).cast("long").alias("est_total_purchased_items"),
    ).withColumn("sample_fraction", F.lit(percent / 100.0))


def daily_medium_partials(facts: DataFrame) -> DataFrame:
    """Mergeable daily partials per medium: exact value sum, items, purchases and a buyer
    sketch. Stored once, they roll up to any coarser grain without rescanning facts."""
    return facts.groupBy(
        F.col("event_date"), medium_group("traffic_source_medium").alias("traffic_source_medium"),
    ).agg(
        F.sum(F.col("event_value_in_usd").cast(MONEY)).alias("value_exact"),
        F.sum("total_items").alias("items"),
        F.count(F.lit(1)).alias("purchases"),
        F.hll_sketch_agg("user_pseudo_id", SKETCH_LG_K).alias("buyer_sketch"),
    )


def weekly_medium_report(facts: DataFrame) -> DataFrame:
    """Weekly (Monday-start) value, items, purchases and approximate distinct buyers per
    medium, rolled up from the daily partials: sums add, sketches merge."""
    daily = daily_medium_partials(facts)
    g = daily.groupBy(F.trunc("event_date", "week").alias("week_start"), "traffic_source_medium").agg(
        F.round(F.sum("value_exact"), 2).cast("double").alias("purchased_value_usd"),
        F.sum("items").cast("long").alias("total_purchased_items"),
        F.sum("purchases").cast("long").alias("total_purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).cast("long").alias("approx_buyers"),
    )
    return g
