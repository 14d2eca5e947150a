"""Audit, behaviour, catalog, snapshot, approximate, graph and model jobs over the exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import (
    activity, approx, audits, baskets, breakdowns, buyers, forecast, graph, items, lookback, modeling, persons, recommend,
    sessions, users as users_ops,
)
from shoplens.operators.facts import purchase_facts
from shoplens.plans import inputs
from shoplens.sinks import state

# Arrival instant that splits the first daily load from later ones in load audits.
FIRST_LOAD_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _events(spark, data_dir):
    return inputs.events(spark, data_dir)


def _facts(spark, data_dir):
    return purchase_facts(inputs.events(spark, data_dir, schemas.FACT_SOURCE))


# audits of the raw export
def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.shard_manifest(_events(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_event_audit(_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_report(_events(spark, data_dir))


def missed_late_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missed_late_facts(_events(spark, data_dir), FIRST_LOAD_CUTOFF)


def raw_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows on read: rows breaking a structural rule go to a quarantine table
    (one row per rule broken), rows breaking none go on to the fact load. Returns the
    quarantine as stored."""
    from shoplens.sinks import loads

    ws = inputs.new_workspace(spark, "raw_event_quarantine")
    ev = _events(spark, data_dir)
    audits.raw_event_quarantine(ev).write.parquet(f"{ws}/quarantine")
    loads.load_full_refresh(spark, audits.clean_events(ev), inputs.new_warehouse(spark, "raw_event_quarantine").facts)
    return spark.read.parquet(f"{ws}/quarantine")


def event_param_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.event_param_inventory(_events(spark, data_dir))


def item_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.item_total_audit(_events(spark, data_dir))


def medium_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.medium_label_audit(_events(spark, data_dir))


def deleted_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.deleted_data_audit(_events(spark, data_dir))


# sessions
def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.inactivity_sessions(_events(spark, data_dir))


def reported_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.reported_session_summary(_events(spark, data_dir))


def session_conversion_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_conversion_by_medium(_events(spark, data_dir))


def checkout_funnel_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.checkout_funnel_by_medium(_events(spark, data_dir))


# items
def item_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_revenue_by_category(_events(spark, data_dir), inputs.catalog(spark, data_dir))


def top_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.top_items_per_month(_events(spark, data_dir))


def unknown_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.unknown_item_audit(_events(spark, data_dir), inputs.catalog(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.heavy_hitter_items(_events(spark, data_dir))


# buyers
def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.user_purchase_summary(_facts(spark, data_dir))


def new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.new_vs_returning_buyers(_facts(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_cohort_retention(_facts(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the last campaign link that the device followed."""
    return lookback.campaign_attribution(_events(spark, data_dir))


def consented_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value per country, by consent to ad personalisation at the time of purchase."""
    return lookback.consented_value_by_country(_events(spark, data_dir), inputs.users(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_active_devices(_events(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.customer_profiles(_events(spark, data_dir), inputs.users(spark, data_dir))


# breakdowns
def purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.purchase_cube(_events(spark, data_dir))


def shareable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.shareable_purchases(_events(spark, data_dir))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.report_history(_events(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.items_bought_together(_events(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.landing_page_performance(_events(spark, data_dir))


# user snapshots
def user_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into a keyed state table (latest per device); return the state."""
    snapshots = users_ops.snapshot_rows(inputs.users(spark, data_dir))
    users = state.state_table(inputs.new_warehouse(spark, "user_snapshot_latest"), "users", snapshots.schema)
    state.upsert_latest(spark, snapshots, users)
    return state.read_state(spark, users)


def user_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.user_snapshot_history(inputs.users(spark, data_dir))


def ltv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.ltv_reconciliation(inputs.users(spark, data_dir), _facts(spark, data_dir))


def audience_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_ops.audience_membership_counts(inputs.users(spark, data_dir))


# approximate
def approx_buyers_by_medium_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_buyers_by_medium_month(_facts(spark, data_dir))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_devices(_events(spark, data_dir))


def approx_purchase_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_purchase_value_quantiles(_facts(spark, data_dir))


def weekly_medium_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report per medium rolled up from mergeable daily partials."""
    return approx.weekly_medium_report(_facts(spark, data_dir))


def sampled_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_monthly_report(_facts(spark, data_dir))


# graphs
def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.identity_components(_events(spark, data_dir))


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.page_rank(_events(spark, data_dir))


# models
def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.device_segments(_facts(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return modeling.purchase_propensity(ev, inputs.users(spark, data_dir), purchase_facts(ev))


def lifetime_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return modeling.lifetime_value_forecast(ev, inputs.users(spark, data_dir), purchase_facts(ev))


def medium_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value expected in February 2024, beside that of January."""
    return forecast.medium_value_forecast(_facts(spark, data_dir), dt.date(2024, 2, 1)).withColumnRenamed(
        "last_month_usd", "january_usd")


def item_recommendations(spark: SparkSession, data_dir: str, before: str = "20240201") -> DataFrame:
    """Ten items for each device, learned from the shards dated before a day."""
    inputs.ensure_checkpoint_dir(spark)
    touched = recommend.touched_items(_events(spark, data_dir).where(F.col("event_date") < before)).checkpoint()
    return recommend.recommend_items(touched, inputs.catalog(spark, data_dir))
