"""One profile per person, over all devices that the person signed in on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.breakdowns import money_parts, money_total
from shoplens.operators.facts import dedup_purchase_facts
from shoplens.operators.graph import identity_components

CONSENT = ["unknown", "allowed", "denied"]  # a later one outweighs those before it


def customer_profiles(events: DataFrame, users: DataFrame) -> DataFrame:
    """Customer id, purchases and one consent answer per person; a device without events is a person of its own.

    A device's answer is that of its latest snapshots. One refusal among them, or among a person's devices, decides.
    """
    device = "user_pseudo_id"
    allowed = F.col("privacy_info.is_ads_personalization_allowed")
    answer = F.when(allowed == "No", 2).when(allowed == "Yes", 1).otherwise(0)
    known = F.col(device).isNotNull()
    parts = [
        events.where(known).groupBy(device).agg(F.min("user_id").alias("customer_id")),
        dedup_purchase_facts(events).where(known).groupBy(device).agg(
            F.count(F.lit(1)).alias("purchases"), *money_parts(), F.max("event_date").alias("last_purchase_date")),
        users.where(known).groupBy(device).agg(F.max(F.struct("occurrence_date", answer.alias("answer")))["answer"].alias("answer")),
    ]
    devices = parts[0].join(parts[1], device, "left").join(parts[2], device, "full")
    persons = identity_components(events).select(device, "person_key")
    return (devices.join(persons, device, "left").groupBy(F.coalesce("person_key", device).alias("person_key")).agg(
        F.count(F.lit(1)).alias("devices"), F.min("customer_id").alias("customer_id"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        money_total(F.sum("finite"), F.sum("not_finite")).alias("value_usd"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.get(F.array(*map(F.lit, CONSENT)), F.coalesce(F.max("answer"), F.lit(0))).alias("consent")))
