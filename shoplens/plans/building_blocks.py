"""One job per building block of the pipeline, each run over the whole export.

They expose every operator on its own (scan, filter, lookup, aggregate, scalar function,
sink, check) so each can be timed, inspected with explain() and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import (
    item_total, month_start, or_default, param_value, round2, safe_ratio, shard_date,
)
from shoplens.operators import quality
from shoplens.operators.facts import drop_marked, flatten, keep_events, purchase_facts
from shoplens.operators.report import grouped_sum_count, monthly_report
from shoplens.plans import inputs
from shoplens.plans.refresh import refresh, stored_report
from shoplens.sinks import loads, tables

RAW_COLUMNS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "event_value_in_usd"]


def _events(spark, data_dir):
    return inputs.events(spark, data_dir, schemas.FACT_SOURCE)


def _facts(spark, data_dir):
    return purchase_facts(_events(spark, data_dir))


def scan_sharded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard as one nested relation, with the declared minimal event schema."""
    return _events(spark, data_dir)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the fact layer, then read it back with its declared schema and order."""
    facts = inputs.new_warehouse(spark, "scan_table").facts
    loads.load_full_refresh(spark, _events(spark, data_dir), facts)
    return loads.stored_facts(spark, facts)


def write_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts written partitioned by date and sorted by medium within files; read back."""
    facts = inputs.new_warehouse(spark, "write_partitioned_clustered").facts
    tables.store(loads.facts_of(_events(spark, data_dir)), facts)
    return loads.stored_facts(spark, facts)


def write_rebuild_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report written twice as one file sorted by month; the second run replaces the first."""
    stored = inputs.new_warehouse(spark, "write_rebuild_clustered").report
    report = monthly_report(_facts(spark, data_dir))
    for _ in range(2):
        tables.store(report, stored)
    return tables.read(spark, stored)


def filter_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_events(inputs.events(spark, data_dir)).select(*RAW_COLUMNS)


def filter_deleted_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_marked(inputs.events(spark, data_dir)).select(
        *RAW_COLUMNS, F.col("traffic_source.medium").alias("medium"))


def project_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(inputs.events(spark, data_dir), {
        "event_date": "event_date", "traffic_source_medium": "traffic_source.medium",
        "user_pseudo_id": "user_pseudo_id", "device_category": "device.category",
        "country": "geo.country", "transaction_id": "ecommerce.transaction_id",
    })


def array_param_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.events(spark, data_dir).select(
        "event_date", "event_timestamp", "user_pseudo_id", param_value().alias("ga_session_id"))


def array_item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.events(spark, data_dir).select(
        "event_date", "event_timestamp", "user_pseudo_id", item_total().alias("total_items"))


def agg_grouped_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped_sum_count(_facts(spark, data_dir), {
        "report_month": month_start("event_date"),
        "traffic_source_medium": or_default("traffic_source_medium"),
    })


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).agg(
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.count_distinct("traffic_source_medium").alias("distinct_mediums"))


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).agg(F.min("event_date").alias("earliest_date"),
                                       F.max("event_date").alias("latest_date"))


def agg_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _facts(spark, data_dir)
    return f.agg(
        F.count_if(F.col("event_value_in_usd").isNull()).cast("long").alias("null_value_count"),
        F.count_if(F.col("total_items") == 0).cast("long").alias("zero_item_count"))


def fn_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.events(spark, data_dir).select(
        F.col("event_date").alias("shard"), shard_date("event_date").alias("event_date"))


def fn_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("event_date", month_start("event_date").alias("report_month"))


def fn_coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select(
        "traffic_source_medium", or_default("traffic_source_medium").alias("medium_or_default"))


def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("event_value_in_usd",
                                          round2("event_value_in_usd").alias("rounded_value"))


def fn_safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    r = grouped_sum_count(_facts(spark, data_dir), {
        "report_month": month_start("event_date"),
        "traffic_source_medium": or_default("traffic_source_medium")})
    return r.select("report_month", "traffic_source_medium",
                    safe_ratio("purchased_value_usd", "total_purchases").alias("value_per_purchase"))


def assert_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_violations(_facts(spark, data_dir), schemas.FACT_REQUIRED)


def assert_row_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.violations(_facts(spark, data_dir), [quality.FACT_RULES[2]])


def refresh_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job as a full refresh: load, check, rebuild the report, check; return it."""
    wh = inputs.new_warehouse(spark, "refresh_pipeline")
    refresh(spark, _events(spark, data_dir), wh, full_refresh=True)
    return stored_report(spark, wh)
