"""Breakdowns of purchases: every subtotal, a form fit for partners, and the report as it grew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, medium_group, month_start, rounded_ratio
from shoplens.functions.columns import local_date_of_micros, or_default
from shoplens.operators.components import cut
from shoplens.operators.facts import fact_columns, flatten, kept_purchases

ATTRIBUTES = ["report_month", "country", "device_category", "traffic_source_medium"]
OTHER = "<Other>"  # stands for a value that was coarsened away
COARSENED = ["country", "traffic_source_medium", "device_category"]  # in this order, until enough devices share a group


def purchases_by_attribute(events: DataFrame) -> DataFrame:
    """Purchase facts with month, country, device type and medium; missing labels are '(not set)'."""
    columns = fact_columns()
    return flatten(kept_purchases(events), {
        "report_month": month_start(columns["event_date"]),
        "country": or_default("geo.country"),
        "device_category": or_default("device.category"),
        "traffic_source_medium": medium_group("traffic_source.medium"),
        **{c: columns[c] for c in ("event_date", "user_pseudo_id", "event_value_in_usd", "total_items")},
        "ingested_at": "ingested_at",
    })


def money_parts(value: str = "event_value_in_usd") -> list[Column]:
    """Aggregates that can be summed again: the exact sum of finite values, and the sum of all others."""
    c = F.col(value)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return [F.sum(F.when(finite, c).cast(MONEY)).alias("finite"), F.sum(F.when(~finite, c)).alias("not_finite")]


def money_total(finite: Column, not_finite: Column) -> Column:
    """The sum in cents, from summed parts; NaN or infinite if any value was."""
    return F.coalesce(not_finite, F.round(finite, 2).cast("double"))


def purchase_cube(events: DataFrame) -> DataFrame:
    """Purchases, value and distinct buyers for all 16 subsets of the attributes; null means all values.

    Rows are first reduced to one per device and combination, so what the subtotals multiply is that and not events.
    """
    per_device = purchases_by_attribute(events).groupBy(*ATTRIBUTES, "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("n"), *money_parts())
    return per_device.cube(*ATTRIBUTES).agg(
        F.sum("n").alias("purchases"), money_total(F.sum("finite"), F.sum("not_finite")).alias("value_usd"),
        F.count_distinct("user_pseudo_id").alias("buyers"))


def shareable_purchases(events: DataFrame, least_devices: int = 10) -> DataFrame:
    """Purchases without ids, coarsened until each published combination covers enough devices.

    A combination that too few devices share loses its country, then its medium, then its device type. Purchases that
    are still too few are withheld. Decisions are made on different devices per combination, not on purchases.
    """
    facts = purchases_by_attribute(events)
    waiting = cut(facts.select(*ATTRIBUTES, "user_pseudo_id").distinct())
    shown = [f"shown_{a}" for a in ATTRIBUTES]
    published = []
    for stage in range(len(COARSENED) + 1):
        coarse = waiting.select("*", *[(F.lit(OTHER) if a in COARSENED[:stage] else F.col(a)).alias(s)
                                       for a, s in zip(ATTRIBUTES, shown)])
        enough = coarse.groupBy(*shown).agg(F.count_distinct("user_pseudo_id").alias("n")).where(F.col("n") >= least_devices)
        published.append(cut(coarse.select(*ATTRIBUTES, *shown).distinct().join(enough.drop("n"), shown, "left_semi")))
        waiting = waiting.join(published[-1], ATTRIBUTES, "left_anti")
    combinations = published[0]
    for more in published[1:]:
        combinations = combinations.unionByName(more)
    return facts.join(combinations, ATTRIBUTES).select(
        *[F.col(f"shown_{a}").alias(a) for a in ("report_month", "country", "traffic_source_medium", "device_category")],
        "event_value_in_usd", "total_items")


def report_history(events: DataFrame) -> DataFrame:
    """The monthly report at the end of every day on which purchases of a group arrived.

    Facts are summed per group and day of arrival; the running totals then go over days, not facts.
    """
    group = ["report_month", "traffic_source_medium"]
    arrived = local_date_of_micros(F.unix_micros("ingested_at"))
    days = purchases_by_attribute(events).withColumn("as_of_date", arrived).groupBy(*group, "as_of_date").agg(
        *money_parts(), F.sum("total_items").alias("items"), F.count(F.lit(1)).alias("added_purchases"),
        F.count_if(F.col("event_date") < F.col("as_of_date")).alias("late_purchases"))
    so_far = Window.partitionBy(*group).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    return days.select(
        *group, "as_of_date", money_total(total("finite"), total("not_finite")).alias("purchased_value_usd"),
        total("items").alias("total_purchased_items"), total("added_purchases").alias("total_purchases"),
        rounded_ratio(total("items"), total("added_purchases")).alias("avg_items_per_purchase"),
        "added_purchases", "late_purchases", (F.col("as_of_date") > F.last_day("report_month")).alias("month_closed"))
