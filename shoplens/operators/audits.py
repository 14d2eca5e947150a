"""Audits of the raw export: shards, duplicates, arrival delays, labels, parameters, items.

All are grouped aggregates over the raw events with map-side partial aggregation; the
shuffles carry at most one row per (task, group) whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    DELETED_MARKER, SESSION_KEY, is_shard_date, item_total, local_date_of_micros, month_start,
    normalized_label, shard_date,
)
from shoplens.functions.columns import MICROS_PER_HOUR
from shoplens.operators.facts import PURCHASE, kept_purchases

ARRIVAL = "ingested_at"


def _delay_micros() -> F.Column:
    return F.unix_micros(F.col(ARRIVAL)) - F.col("event_timestamp")


def shard_manifest(events: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per shard: rows, purchases, distinct devices, arrival window and late rows."""
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_if(F.col("event_name") == PURCHASE).cast("long").alias("purchase_rows"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min(ARRIVAL).alias("first_ingested_at"),
        F.max(ARRIVAL).alias("last_ingested_at"),
        F.count_if(_delay_micros() > late_hours * MICROS_PER_HOUR).cast("long").alias("late_rows"),
    )


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per shard: rows, exact copies, and copies that differ only in arrival time.

    Whole rows (nested values compared whole, NULLs equal) are shuffled once, by all columns but the
    arrival time. Both groupings then run in place, and a hot device or shard is spread over its events.
    """
    identity = [c for c in events.columns if c != ARRIVAL]
    rows = events.repartition(*identity).groupBy(*identity, ARRIVAL).agg(F.count(F.lit(1)).alias("n"))
    seen = rows.groupBy(*identity).agg(F.count(F.lit(1)).alias("arrivals"), F.sum("n").alias("n"))
    return seen.groupBy("event_date").agg(
        F.sum("n").alias("event_rows"),
        (F.sum("n") - F.sum("arrivals")).alias("exact_copies"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies_ignoring_arrival"),
    ).where(F.col("event_date").isNotNull())


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows per shard and arrival-delay band (ingested_at minus event time)."""
    d = _delay_micros()
    band = (F.when(d.isNull(), "unknown")
            .when(d < MICROS_PER_HOUR, "under_1h")
            .when(d < 24 * MICROS_PER_HOUR, "1h_to_24h")
            .when(d < 72 * MICROS_PER_HOUR, "1d_to_3d")
            .otherwise("over_3d"))
    return events.groupBy("event_date", band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("event_rows"))


def missed_late_facts(events: DataFrame, cutoff) -> DataFrame:
    """Facts a strict high-water-mark load skipped: arrived at or after `cutoff` for a date
    on or before the mark M that the load of rows arrived before `cutoff` reached.

    M is a one-row aggregate attached by a broadcast join, so the plan stays lazy.
    """
    from shoplens.operators.facts import fact_columns, flatten

    kept = kept_purchases(events).withColumn("_d", shard_date("event_date"))
    before = F.col(ARRIVAL) < F.lit(cutoff)
    mark = kept.where(before).agg(F.max("_d").alias("_mark")).withColumn("_k", F.lit(1))
    late = kept.where(~before).withColumn("_k", F.lit(1))
    missed = late.join(F.broadcast(mark), "_k").where(F.col("_d") <= F.col("_mark"))
    return flatten(missed, fact_columns())


def raw_event_quarantine(events: DataFrame) -> DataFrame:
    """One row per raw row and broken structural rule (rows breaking none produce nothing)."""
    good_date = F.coalesce(is_shard_date("event_date"), F.lit(False))
    has_ts = F.col("event_timestamp").isNotNull()
    local_day = F.date_format(local_date_of_micros("event_timestamp"), "yyyyMMdd")
    keys = F.col("event_params.key")
    key_count = F.size(keys) - F.size(F.array_remove(keys, SESSION_KEY))
    rules = F.array_compact(F.array(
        F.when(~good_date, F.lit("bad_event_date")),
        F.when(~has_ts, F.lit("no_timestamp")),
        F.when(good_date & has_ts & (local_day != F.col("event_date")), F.lit("date_mismatch")),
        F.when(F.coalesce(key_count > 1, F.lit(False)), F.lit("repeated_session_key")),
        F.when((F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNull(),
               F.lit("purchase_without_user")),
    ))
    return events.select(F.explode(rules).alias("rule"), "event_date", "event_timestamp",
                         "event_name", "user_pseudo_id")


def clean_events(events: DataFrame) -> DataFrame:
    """Rows breaking no structural rule: what the fact load may consume after quarantine."""
    good_date = F.coalesce(is_shard_date("event_date"), F.lit(False))
    has_ts = F.col("event_timestamp").isNotNull()
    local_day = F.date_format(local_date_of_micros("event_timestamp"), "yyyyMMdd")
    keys = F.col("event_params.key")
    key_count = F.coalesce(F.size(keys) - F.size(F.array_remove(keys, SESSION_KEY)), F.lit(0))
    no_user = (F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNull()
    return events.where(good_date & has_ts & (local_day == F.col("event_date"))
                        & (key_count <= 1) & ~F.coalesce(no_user, F.lit(False)))


def event_param_inventory(events: DataFrame) -> DataFrame:
    """Per parameter key: rows having it, rows repeating it, and value types carried.

    Two narrow explodes and two grouped aggregates joined on the key: one over the
    entries (value types), one over each row's distinct keys, counting repeats from the
    row's own key list. No row identity is needed, and nothing is gathered per row.
    """
    v = F.col("p.value")
    fields = ["string_value", "int_value", "float_value", "double_value"]
    all_null = v.getField(fields[0]).isNull()
    for f in fields[1:]:
        all_null = all_null & v.getField(f).isNull()
    entries = events.select(F.explode("event_params").alias("p"))
    types = entries.groupBy(F.col("p.key").alias("param_key")).agg(
        *[F.count(v.getField(f)).alias(f.split("_")[0] + "_values") for f in fields],
        F.count_if(v.isNull() | all_null).cast("long").alias("empty_values"),
    )
    keys = F.col("event_params.key")
    per_row = events.select(keys.alias("keys")).select(
        "keys", F.explode(F.array_distinct("keys")).alias("param_key"))
    occurrences = F.when(
        F.col("param_key").isNull(), F.size("keys") - F.size(F.array_compact("keys"))
    ).otherwise(F.size("keys") - F.size(F.array_remove("keys", F.col("param_key"))))
    rows = per_row.groupBy("param_key").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if(occurrences > 1).cast("long").alias("rows_repeating_key"),
    )
    j = rows.join(types, rows["param_key"].eqNullSafe(types["param_key"]), "full")
    return j.select(
        F.coalesce(rows["param_key"], types["param_key"]).alias("param_key"),
        F.coalesce("rows_with_key", F.lit(0)).cast("long").alias("rows_with_key"),
        F.coalesce("rows_repeating_key", F.lit(0)).cast("long").alias("rows_repeating_key"),
        *[F.coalesce(f.split("_")[0] + "_values", F.lit(0)).cast("long").alias(f.split("_")[0] + "_values")
          for f in fields],
        F.coalesce("empty_values", F.lit(0)).cast("long").alias("empty_values"),
    )


def item_total_audit(events: DataFrame) -> DataFrame:
    """How purchase item totals arise: quantities, item-count fallback, or zero."""
    q = F.col("items.quantity")
    n = F.size(q)
    set_count = F.size(F.array_compact(q))
    case = (F.when(F.col("items").isNull(), "null_items")
            .when(n == 0, "empty_items")
            .when(set_count == 0, "all_quantities_null")
            .when(set_count < n, "some_quantities_null")
            .otherwise("all_quantities_set"))
    rows = kept_purchases(events)
    return rows.groupBy(case.alias("case_name")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(item_total("items")).cast("long").alias("total_items"),
        F.sum(F.when(q.isNull(), 0).otherwise(n)).cast("long").alias("items"),
    )


def medium_label_audit(events: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Per exact medium label: rows, purchase rows, normalised form, and the deleted-data tests.

    The label normalisation (a pandas UDF) runs on the distinct labels after grouping.
    """
    g = events.groupBy(F.col("traffic_source.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_if(F.col("event_name") == PURCHASE).cast("long").alias("purchase_rows"),
    )
    norm = normalized_label("medium")
    return g.select(
        "medium", "event_rows", "purchase_rows", norm.alias("normalized_medium"),
        F.coalesce(F.col("medium").contains(marker), F.lit(False)).alias("dropped_by_rule"),
        F.coalesce(norm.contains(marker), F.lit(False)).alias("deleted_any_case"),
    )


def deleted_data_audit(events: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Per month: purchases, those dropped as deleted data, and kept case variants."""
    m = F.col("traffic_source.medium")
    dropped = F.coalesce(m.contains(marker), F.lit(False))
    variant = ~dropped & F.coalesce(F.lower(m).contains(marker), F.lit(False))
    rows = events.where(F.col("event_name") == PURCHASE)
    g = rows.groupBy(month_start(shard_date("event_date")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(dropped).cast("long").alias("dropped"),
        F.count_if(variant).cast("long").alias("kept_case_variant"),
    )
    return g.select("report_month", "purchases", "dropped",
                    (F.col("purchases") - F.col("dropped")).alias("kept"), "kept_case_variant")
