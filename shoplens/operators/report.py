"""Purchase facts -> monthly report per traffic medium (the gold layer), and its variants.

Every report is one aggregation over the facts: partial aggregation per task, one
shuffle of at most (months x mediums) rows per task, so skew in the facts never reaches
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    DELETED_MARKER, MONEY, exact_money_sum, medium_group, month_start, rounded_ratio,
)
from shoplens.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, PROPERTY_UTC_OFFSET_HOURS


def grouped_sum_count(df: DataFrame, keys: dict, value: str = "event_value_in_usd",
                      items: str | None = "total_items") -> DataFrame:
    """Exact money sum, item sum and row count per computed key ({alias: Column})."""
    measures = [exact_money_sum(value).alias("purchased_value_usd")]
    if items:
        measures.append(F.sum(items).cast("long").alias("total_purchased_items"))
    measures.append(F.count(F.lit(1)).alias("total_purchases"))
    return df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*measures)


def monthly_report(facts: DataFrame) -> DataFrame:
    """One row per month and medium: value, items, purchases and items per purchase.

    NULL and a literal '(not set)' medium form one group because the grouping key is the
    coalesced expression itself, not a name that could bind to the input column.
    """
    agg = grouped_sum_count(facts, {
        "report_month": month_start("event_date"),
        "traffic_source_medium": medium_group("traffic_source_medium"),
    })
    return agg.select(
        "report_month", "traffic_source_medium", "purchased_value_usd",
        "total_purchased_items", "total_purchases",
        rounded_ratio("total_purchased_items", "total_purchases").alias("avg_items_per_purchase"),
    )


def ordered_report(report: DataFrame) -> DataFrame:
    """Newest month first, highest value first (NULL last), then medium by code point."""
    return report.orderBy(*_presentation_order())


def ordered_in_one_partition(report: DataFrame) -> DataFrame:
    """The ordered report as a single partition, for an export to one file."""
    return report.repartition(1).sortWithinPartitions(*_presentation_order())


def _presentation_order() -> list:
    return [F.desc("report_month"), F.desc_nulls_last("purchased_value_usd"), F.asc("traffic_source_medium")]


def daily_medium_purchases(facts: DataFrame) -> DataFrame:
    """Daily value, items and purchases per medium."""
    return grouped_sum_count(facts, {
        "event_date": F.col("event_date"),
        "traffic_source_medium": medium_group("traffic_source_medium"),
    })


def _monthly_exact(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        month_start("event_date").alias("report_month"),
        medium_group("traffic_source_medium").alias("traffic_source_medium"),
    ).agg(
        F.sum(F.col("event_value_in_usd").cast(MONEY)).alias("value_exact"),
        F.count(F.lit(1)).alias("purchases"),
    )


def medium_share_by_month(facts: DataFrame) -> DataFrame:
    """Each medium's share of its month's exact purchase value and purchase count.

    The month totals come from a window over the already aggregated report rows (a few
    hundred per month), never over facts.
    """
    g = _monthly_exact(facts)
    month = Window.partitionBy("report_month")
    month_value = F.sum("value_exact").over(month)
    month_count = F.sum("purchases").over(month)
    value_share = F.when(
        g["value_exact"].isNull() | month_value.isNull() | (month_value == 0), F.lit(None)
    ).otherwise(g["value_exact"].cast("double") / month_value.cast("double"))
    return g.select(
        "report_month", "traffic_source_medium",
        value_share.cast("double").alias("value_share"),
        (F.col("purchases") / month_count).cast("double").alias("purchase_share"),
    )


def top_mediums_per_month(facts: DataFrame, k: int = 3) -> DataFrame:
    """Top-k mediums by purchase value within each month; ties broken by medium."""
    r = monthly_report(facts)
    w = Window.partitionBy("report_month").orderBy(
        F.desc_nulls_last("purchased_value_usd"), F.asc("traffic_source_medium"))
    return (r.withColumn("medium_rank", F.row_number().over(w).cast("int"))
             .where(F.col("medium_rank") <= k)
             .select("report_month", "medium_rank", "traffic_source_medium",
                     "purchased_value_usd", "total_purchases"))


def medium_month_over_month(facts: DataFrame) -> DataFrame:
    """Purchase value next to the same medium's value in the previous calendar month.

    A self-join of the small report on (medium, month - 1) instead of lag(), so a gap month
    yields NULL rather than an older month's value.
    """
    r = monthly_report(facts).select("report_month", "traffic_source_medium", "purchased_value_usd")
    prev = r.select(
        F.add_months("report_month", 1).alias("report_month"),
        "traffic_source_medium",
        F.col("purchased_value_usd").alias("prev_value_usd"),
    )
    j = r.join(prev, ["report_month", "traffic_source_medium"], "left")
    change = F.when(
        F.col("prev_value_usd").isNull() | F.col("purchased_value_usd").isNull()
        | (F.col("prev_value_usd") == 0), F.lit(None).cast("double")
    ).otherwise((F.col("purchased_value_usd") - F.col("prev_value_usd")) / F.col("prev_value_usd"))
    return j.select("report_month", "traffic_source_medium", "purchased_value_usd",
                    "prev_value_usd", change.alias("change_ratio"))


def refund_adjusted_report(events: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Gross purchases, refunds and net value per month and medium, from raw events."""
    from shoplens.operators.facts import drop_marked
    from shoplens.functions import shard_date

    rows = drop_marked(events.where(F.col("event_name").isin("purchase", "refund")), marker=marker)
    v = F.col("event_value_in_usd")
    is_purchase = F.col("event_name") == "purchase"
    g = rows.groupBy(
        month_start(shard_date("event_date")).alias("report_month"),
        medium_group("traffic_source.medium").alias("traffic_source_medium"),
    ).agg(
        exact_money_sum(F.when(is_purchase, v)).alias("gross_usd"),
        exact_money_sum(F.when(~is_purchase, v)).alias("refunds_usd"),
        F.sum(F.when(is_purchase, v).cast(MONEY)).alias("g"),
        F.sum(F.when(~is_purchase, v).cast(MONEY)).alias("r"),
    )
    net = F.round(F.coalesce("g", F.lit(0).cast(MONEY)) + F.coalesce("r", F.lit(0).cast(MONEY)), 2)
    return g.select("report_month", "traffic_source_medium", "gross_usd", "refunds_usd",
                    net.cast("double").alias("net_usd"))


def hourly_purchase_profile(facts: DataFrame) -> DataFrame:
    """Purchases and value by local weekday (1 = Monday) and hour, in the property's zone."""
    local = F.col("event_timestamp") + F.lit(PROPERTY_UTC_OFFSET_HOURS * MICROS_PER_HOUR)
    day = F.floor(local / F.lit(MICROS_PER_DAY))
    weekday = (F.pmod(day + 3, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    hour = F.floor(F.pmod(local, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    return (facts.where(F.col("event_timestamp").isNotNull())
            .groupBy(weekday.alias("weekday"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 exact_money_sum("event_value_in_usd").alias("value_usd")))


def daily_value_anomalies(facts: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag days whose value per medium departs from its trailing `days`-day mean by > threshold sd.

    The dense calendar is (mediums x dates), built from the aggregated daily table, so it
    grows with the number of mediums and days, not with events. The trailing statistics
    are a range window per medium over that small table.
    """
    daily = facts.groupBy(
        F.col("event_date"), medium_group("traffic_source_medium").alias("traffic_source_medium"),
    ).agg(F.sum(F.col("event_value_in_usd").cast(MONEY)).alias("v"))
    # One row of overall bounds (size proven: a global aggregate), attached to each medium
    # and exploded into that medium's calendar: output-sized, no cartesian product.
    bounds = F.broadcast(daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
                         .withColumn("one", F.lit(1)))
    mediums = daily.select("traffic_source_medium").distinct().withColumn("one", F.lit(1))
    calendar = (mediums.join(bounds, "one")
                .select("traffic_source_medium", F.explode(F.sequence("lo", "hi")).alias("event_date")))
    dense = (calendar.join(daily, ["event_date", "traffic_source_medium"], "left")
             .select("event_date", "traffic_source_medium",
                     F.coalesce(F.col("v").cast("double"), F.lit(0.0)).alias("v"),
                     F.datediff("event_date", F.lit("1970-01-01")).alias("day")))
    w = Window.partitionBy("traffic_source_medium").orderBy("day").rangeBetween(-days, -1)
    first_day = F.min("day").over(Window.partitionBy("traffic_source_medium"))
    mean = F.avg("v").over(w)
    std = F.stddev_pop("v").over(w)
    scored = dense.select(
        "event_date", "traffic_source_medium", F.col("v").alias("value_usd"),
        mean.alias("trailing_mean"), std.alias("trailing_std"),
        (F.col("day") - first_day).alias("age"),
    ).where(F.col("age") >= days)
    z = F.when(F.col("trailing_std") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("value_usd") - F.col("trailing_mean")) / F.col("trailing_std"))
    return scored.select(
        "event_date", "traffic_source_medium", "value_usd", "trailing_mean", "trailing_std",
        z.alias("z_score"), F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )
