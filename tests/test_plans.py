"""Physical plans: the fact extraction reads only what it needs and never shuffles."""

import os

import pytest

from shoplens import schemas
from shoplens.operators.facts import purchase_facts
from shoplens.operators.report import monthly_report
from shoplens.plans import analytics, inputs


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_fact_extraction_is_one_narrow_stage_with_pushed_filters(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = _plan(purchase_facts(inputs.events(spark, d)))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,purchase)" in plan
    assert "Python" not in plan


def test_fact_extraction_prunes_nested_fields(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = _plan(purchase_facts(inputs.events(spark, d)))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "items:array<struct<quantity:bigint>>" in read_schema
    assert "string_value" not in read_schema and "item_id" not in read_schema
    assert "device" not in read_schema and "geo" not in read_schema


def test_report_has_a_single_aggregation_exchange(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(monthly_report(purchase_facts(inputs.events(spark, d, schemas.FACT_SOURCE))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan


def test_shard_range_filter_reaches_the_scan(spark, data_root):
    from shoplens.plans.reporting import shard_range_scan

    plan = _plan(shard_range_scan(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(event_date,20231201)" in plan and "LessThanOrEqual(event_date,20231207)" in plan


@pytest.mark.parametrize("job, exchanges", [
    (analytics.inactivity_sessions, 2), (analytics.checkout_funnel_by_medium, 3), (analytics.duplicate_event_audit, 2)])
def test_sessions_funnel_and_duplicates_read_events_once(spark, data_root, job, exchanges):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") == exchanges
