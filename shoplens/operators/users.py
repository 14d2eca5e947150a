"""Daily user snapshots: latest state per device (an upsert), versioned history, audiences,
and the vendor's lifetime figures against the event facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_money_sum, month_start, shard_date

STATE_COLUMNS = [
    ("occurrence_date", "occurrence_date"),
    ("last_updated_date", "last_updated_date"),
    ("last_active_timestamp", "user_info.last_active_timestamp"),
    ("first_purchase_date", "user_info.first_purchase_date"),
    ("device_category", "device.category"),
    ("country", "geo.country"),
    ("ltv_purchases", "user_ltv.purchases"),
    ("ltv_revenue_usd", "user_ltv.revenue_in_usd"),
]
# newest first: occurrence date, then rewrite date, then last activity
RECENCY = ["occurrence_date", "last_updated_date", "last_active_timestamp"]


def snapshot_rows(users: DataFrame) -> DataFrame:
    """Flat per-snapshot state columns."""
    return users.select("user_pseudo_id", *[F.col(src).alias(name) for name, src in STATE_COLUMNS])


def latest_per_device(rows: DataFrame, keys=("user_pseudo_id",)) -> DataFrame:
    """Newest row per key: max over a struct led by the recency columns.

    A grouped max is partially aggregated, so even a device with many snapshots is reduced
    map-side; no window sort per device.
    """
    order = [c for c in RECENCY if c not in keys]
    others = [c for c in rows.columns if c not in keys and c not in order]
    newest = F.max(F.struct(*order, *others))
    g = rows.groupBy(*keys).agg(newest.alias("_s"))
    return g.select(*keys, *[F.col("_s").getField(c).alias(c) for c in order + others])


def user_snapshot_latest(users: DataFrame) -> DataFrame:
    out = latest_per_device(snapshot_rows(users))
    return out.select("user_pseudo_id", *[name for name, _ in STATE_COLUMNS])


def user_snapshot_history(users: DataFrame) -> DataFrame:
    """Versions of (device category, country, ads personalisation) with validity intervals.

    One snapshot per device and date, then a window per device over its dated snapshots
    (one row per snapshot date, never per event).
    """
    rows = users.select(
        "user_pseudo_id", "occurrence_date", "last_updated_date",
        F.col("user_info.last_active_timestamp").alias("last_active_timestamp"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("privacy_info.is_ads_personalization_allowed").alias("ads_personalization"),
    )
    daily = latest_per_device(rows, keys=("user_pseudo_id", "occurrence_date"))
    state = ["device_category", "country", "ads_personalization"]
    w = Window.partitionBy("user_pseudo_id").orderBy("occurrence_date")
    prev = F.lag(F.struct(*state)).over(w)
    changed = prev.isNull() | ~F.struct(*state).eqNullSafe(prev)
    versions = daily.withColumn("_new", changed).where("_new")
    w2 = Window.partitionBy("user_pseudo_id").orderBy("valid_from")
    return (versions.select("user_pseudo_id", shard_date("occurrence_date").alias("valid_from"), *state)
            .withColumn("valid_to", F.lead("valid_from").over(w2))
            .select("user_pseudo_id", "valid_from", "valid_to", *state))


def audience_membership_counts(users: DataFrame) -> DataFrame:
    """Distinct devices per audience (id, name) and month of the snapshot date."""
    m = users.select("user_pseudo_id", "occurrence_date", F.explode("audiences").alias("a"))
    return m.groupBy(
        F.col("a.id").alias("audience_id"), F.col("a.name").alias("audience_name"),
        month_start(shard_date("occurrence_date")).alias("report_month"),
    ).agg(F.count_distinct("user_pseudo_id").alias("devices"))


def ltv_reconciliation(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Vendor lifetime purchases and revenue per device against the purchase facts."""
    latest = user_snapshot_latest(users).select(
        "user_pseudo_id", F.col("ltv_purchases").alias("vendor_purchases"),
        F.col("ltv_revenue_usd").alias("vendor_revenue_usd"))
    ev = facts.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("event_purchases"),
        exact_money_sum("event_value_in_usd").alias("event_revenue_usd"))
    j = latest.join(ev, "user_pseudo_id", "left")
    ep = F.coalesce("event_purchases", F.lit(0)).cast("long")
    return j.select("user_pseudo_id", "vendor_purchases", ep.alias("event_purchases"),
                    "vendor_revenue_usd", "event_revenue_usd",
                    (F.col("vendor_purchases") == ep).alias("purchases_match"))
