"""Purchases seen beside what was last known of their device at the time.

The latest earlier row is a running maximum over (device, time), taken in two levels (see
sequence.with_reach), so that a device with a large share of all rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import exact_money_sum, medium_group, month_start, or_default, shard_date
from shoplens.functions.columns import DELETED_MARKER, MICROS_PER_DAY
from shoplens.operators.facts import PURCHASE, kept_purchases
from shoplens.operators.sequence import HOUR_MICROS, with_reach

CAMPAIGN_PARAMETER = "utm_medium="
CREDIT_DAYS = 30


def campaign_medium(page: Column) -> Column:
    """The campaign medium that a page address names in its query part; NULL if none or empty."""
    address = F.substring_index(page, "#", 1)
    query = F.when(F.instr(address, "?") > 0, F.substr(address, F.instr(address, "?") + 1))
    named = F.get(F.filter(F.split(query, "&"), lambda piece: piece.startswith(CAMPAIGN_PARAMETER)), F.lit(0))
    return F.nullif(F.substr(named, F.lit(len(CAMPAIGN_PARAMETER) + 1)), F.lit(""))


def campaign_attribution(events: DataFrame, credit_days: int = CREDIT_DAYS) -> DataFrame:
    """Monthly purchases and value by first-acquisition medium and the last campaign followed.

    A campaign gets the credit for purchases up to `credit_days` after its link was followed. The events are
    read once: a row can be a link followed, a purchase, or both.
    """
    keys = F.col("event_params.key")
    page = F.get(F.col("event_params.value.string_value"), F.array_position(keys, "page_location").cast("int") - 1)
    medium = F.col("traffic_source.medium")
    is_fact = (F.col("event_name") == PURCHASE) & (medium.isNull() | ~medium.contains(DELETED_MARKER))
    rows = events.select("user_pseudo_id", "event_timestamp", "event_date", medium.alias("medium"), "event_value_in_usd",
                         is_fact.alias("is_fact"), campaign_medium(page).alias("campaign"))
    followed = F.col("campaign").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    steps = rows.withColumn("purchase", F.explode(F.array_compact(F.array(
        F.when(followed, F.lit(False)), F.when(F.col("is_fact"), F.lit(True))))))
    link = F.when(~F.col("purchase"), F.struct(F.col("event_timestamp").alias("at"), "campaign"))
    last = with_reach(steps.withColumn("link", link), ["user_pseudo_id"], ["event_timestamp", "purchase"], "link",
                      F.floor(F.col("event_timestamp") / F.lit(HOUR_MICROS)))
    recent = F.col("_reach.at") >= F.col("event_timestamp") - F.lit(credit_days * MICROS_PER_DAY)
    return last.where("purchase").groupBy(
        month_start(shard_date("event_date")).alias("report_month"),
        medium_group("medium").alias("traffic_source_medium"),
        or_default(F.when(recent, F.col("_reach.campaign"))).alias("campaign_medium"),
    ).agg(F.count(F.lit(1)).alias("purchases"), exact_money_sum("event_value_in_usd").alias("value_usd"))


def consented_value_by_country(events: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly purchases and value per country and consent to ad personalisation.

    Consent is that of the device's latest snapshot date up to the purchase date; where the snapshots of
    that date differ, a refusal counts before a permission, and that before no answer.
    """
    answer = F.col("privacy_info.is_ads_personalization_allowed")
    rank = F.when(answer == "No", 2).when(answer == "Yes", 1).otherwise(0)
    snapshots = users.where(F.col("occurrence_date").isNotNull() & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("occurrence_date").alias("event_date"), F.lit(False).alias("purchase"),
        F.struct(F.col("occurrence_date").alias("date"), rank.alias("rank")).alias("answer"))
    purchases = kept_purchases(events).select(
        "user_pseudo_id", "event_date", F.lit(True).alias("purchase"),
        or_default("geo.country").alias("country"), "event_value_in_usd")
    known = with_reach(purchases.unionByName(snapshots.distinct(), allowMissingColumns=True),
                       ["user_pseudo_id"], ["event_date", "purchase"], "answer", F.col("event_date"))
    consent = F.when(F.col("_reach.rank") == 2, "denied").when(F.col("_reach.rank") == 1, "allowed").otherwise("unknown")
    return known.where("purchase").groupBy(
        month_start(shard_date("event_date")).alias("report_month"), "country", consent.alias("consent"),
    ).agg(F.count(F.lit(1)).alias("purchases"), exact_money_sum("event_value_in_usd").alias("value_usd"))
