"""Sessions: rebuilt from inactivity gaps, or taken from the reported session id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import DEFAULT_LABEL, SESSION_KEY, exact_money_sum, medium_group, month_start, param_value, shard_date
from shoplens.functions.columns import page_location
from shoplens.operators.breakdowns import money_parts, money_total
from shoplens.operators.facts import PURCHASE, event_key
from shoplens.operators.sequence import HOUR_MICROS

GAP_MICROS = 1_800_000_000  # 30 minutes of inactivity end a session


def inactivity_sessions(events: DataFrame, gap_micros: int = GAP_MICROS,
                        bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per device, a new session starts at the first event and after every gap > `gap_micros`.

    Events are first joined to pieces of sessions inside each (device, hour), so a device with a large share
    of all events is spread over its hours. Then the pieces of a device, a few per hour, are joined up.
    """
    rows = (events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("user_pseudo_id", F.col("event_timestamp").alias("session_start"),
                    F.col("event_timestamp").alias("session_end"), F.lit(1).cast("long").alias("events"),
                    (F.col("event_name") == PURCHASE).cast("long").alias("purchases"),
                    F.floor(F.col("event_timestamp") / F.lit(bucket_micros)).alias("hour")))
    pieces = _joined_up(rows, ["user_pseudo_id", "hour"], gap_micros).drop("hour", "session_index")
    return _joined_up(pieces, ["user_pseudo_id"], gap_micros)


def _joined_up(intervals: DataFrame, keys: list[str], gap_micros: int) -> DataFrame:
    """Number and merge the runs of disjoint intervals that lie at most the gap apart, per key."""
    ordered = Window.partitionBy(*keys).orderBy("session_start")
    before = F.lag("session_end").over(ordered)
    first = F.when(before.isNull() | (F.col("session_start") - before > gap_micros), 1).otherwise(0)
    return (intervals.withColumn("first", first)
            .withColumn("session_index", F.sum("first").over(ordered).cast("long"))
            .groupBy(*keys, "session_index").agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"), F.sum("purchases").alias("purchases")))


def with_session(events: DataFrame) -> DataFrame:
    """Rows that belong to a reported session: device and session id both present."""
    return (events.withColumn(SESSION_KEY, param_value("event_params", SESSION_KEY))
            .where(F.col("user_pseudo_id").isNotNull() & F.col(SESSION_KEY).isNotNull()))


def reported_session_summary(events: DataFrame) -> DataFrame:
    """One row per (device, reported session id) with span, counts, purchases and value."""
    rows = with_session(events)
    is_purchase = F.col("event_name") == PURCHASE
    return rows.groupBy("user_pseudo_id", SESSION_KEY).agg(
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").cast("long").alias("page_views"),
        F.count_if(is_purchase).cast("long").alias("purchases"),
        exact_money_sum(F.when(is_purchase, F.col("event_value_in_usd"))).alias("purchase_value_usd"),
        F.count_distinct(F.col("traffic_source.medium")).alias("mediums"),
    )


def session_conversion_by_medium(events: DataFrame) -> DataFrame:
    """Monthly sessions and purchasing sessions per medium (deleted-data mediums included).

    First reduced to one row per (month, medium, session), then counted: both steps are
    partially aggregated, so one busy device never lands whole in one task.
    """
    rows = with_session(events)
    per_session = rows.groupBy(
        month_start(shard_date("event_date")).alias("report_month"),
        medium_group("traffic_source.medium").alias("traffic_source_medium"),
        "user_pseudo_id", SESSION_KEY,
    ).agg(F.max((F.col("event_name") == PURCHASE).cast("int")).alias("bought"))
    g = per_session.groupBy("report_month", "traffic_source_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("bought").cast("long").alias("purchase_sessions"),
    )
    return g.withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))


FUNNEL = ["view_item", "add_to_cart", "begin_checkout", "purchase"]


def checkout_funnel_by_medium(events: DataFrame, steps: list[str] = FUNNEL) -> DataFrame:
    """Sessions per medium reaching each step in order (each step at or after the previous).

    A session reaches step k at its earliest step-k event not before the time of step k-1. Rows are reduced to
    the different times of each step, then shuffled once by session, where all steps are worked out.
    """
    keys = ["traffic_source_medium", "user_pseudo_id", SESSION_KEY]
    step = F.when(F.col("event_name").isin(steps) & F.col("event_timestamp").isNotNull(), F.col("event_name"))
    rows = with_session(events).select(
        medium_group("traffic_source.medium").alias("traffic_source_medium"), "user_pseudo_id", SESSION_KEY,
        step.alias("step"), F.when(step.isNotNull(), F.col("event_timestamp")).alias("ts"),
    ).distinct()
    session = Window.partitionBy(*keys)
    for i, name in enumerate(steps):
        reached = F.col("step") == name
        if i:
            reached = reached & (F.col("ts") >= F.col(f"t{i - 1}"))
        rows = rows.withColumn(f"t{i}", F.min(F.when(reached, F.col("ts"))).over(session))
    per_session = rows.groupBy(*keys).agg(*[F.max(f"t{i}").alias(f"t{i}") for i in range(len(steps))])
    return per_session.groupBy("traffic_source_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(f"t{i}").alias(f"step{i + 1}_{name}") for i, name in enumerate(steps)])


BOUNCE_MICROS = 10_000_000  # a visit of one page and at most this long is a bounce


def landing_page_performance(events: DataFrame, bounce_micros: int = BOUNCE_MICROS) -> DataFrame:
    """Sessions, bounces, purchasing sessions and value per page on which sessions begin.

    Only views and purchases are told apart by their event key, so that re-delivered copies count once; all other
    rows of a session become one row before the first shuffle.
    """
    keys = ["user_pseudo_id", SESSION_KEY]
    name, page = F.col("event_name"), F.regexp_extract(page_location(), "^[^?#]*", 0)
    counted = name.isin("page_view", PURCHASE)
    rows = with_session(events.withColumn("event", F.when(counted, event_key(events)))).select(
        *keys, "event", F.when(counted, name).alias("kind"), F.col("event_timestamp").alias("ts"),
        F.when(name == "page_view", page).alias("page"), F.when(name == PURCHASE, F.col("event_value_in_usd")).alias("value"))
    once = rows.groupBy(*keys, "kind", "event").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.first("page").alias("page"), F.first("value").alias("value"))
    entry = F.min(F.when(F.col("page").isNotNull(), F.struct(F.col("first").isNull(), "first", "page")))["page"]
    per_session = once.groupBy(*keys).agg(
        F.coalesce(entry, F.lit(DEFAULT_LABEL)).alias("landing_page"), F.count_if(F.col("kind") == "page_view").alias("views"),
        F.count_if(F.col("kind") == PURCHASE).alias("bought"),
        F.coalesce(F.max("last") - F.min("first"), F.lit(0)).alias("span"), *money_parts("value"))
    bounced = (F.col("views") < 2) & (F.col("bought") == 0) & (F.col("span") <= bounce_micros)
    return per_session.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(bounced).alias("bounces"),
        (F.count_if(bounced) / F.count(F.lit(1))).alias("bounce_rate"), F.count_if(F.col("bought") > 0).alias("purchase_sessions"),
        money_total(F.sum("finite"), F.sum("not_finite")).alias("value_usd"))
