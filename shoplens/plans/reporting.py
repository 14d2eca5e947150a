"""Jobs over raw events that need no stored table: facts, reports, checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.operators import facts as facts_ops
from shoplens.operators import quality, report
from shoplens.plans import inputs
from shoplens.sources import preview


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_ops.purchase_facts(inputs.events(spark, data_dir, schemas.FACT_SOURCE))


def purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw nested events -> one fact row per purchase (silver layer rows)."""
    return _facts(spark, data_dir)


def monthly_medium_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchase value, items, purchases and items per purchase per medium."""
    return report.monthly_report(_facts(spark, data_dir))


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report newest month first, highest value first."""
    return report.ordered_report(monthly_medium_report(spark, data_dir))


def daily_medium_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_medium_purchases(_facts(spark, data_dir))


def medium_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.medium_share_by_month(_facts(spark, data_dir))


def top_mediums_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_mediums_per_month(_facts(spark, data_dir))


def medium_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.medium_month_over_month(_facts(spark, data_dir))


def refund_adjusted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.refund_adjusted_report(inputs.events(spark, data_dir))


def hourly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.hourly_purchase_profile(_facts(spark, data_dir))


def daily_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_value_anomalies(_facts(spark, data_dir))


def dedup_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_ops.dedup_purchase_facts(inputs.events(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_ops.purchase_transactions(inputs.events(spark, data_dir))


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(inputs.events(spark, data_dir))


def shard_range_scan(spark: SparkSession, data_dir: str, start: str = "20231201",
                     end: str = "20231207") -> DataFrame:
    """Rows of the shards whose date suffix lies in [start, end]; other shards are not read."""
    from pyspark.sql import functions as F

    df = inputs.events(spark, data_dir, start=start, end=end)
    return df.select("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                     "event_value_in_usd", F.col("traffic_source.medium").alias("medium"))


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_source(inputs.events(spark, data_dir))


def profile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_facts(_facts(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_report(monthly_medium_report(spark, data_dir))


def reconcile_facts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _facts(spark, data_dir)
    return quality.reconcile_facts_report(f, report.monthly_report(f))


def reconcile_source_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_source_facts(inputs.events(spark, data_dir), _facts(spark, data_dir))


def fact_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_assertions(_facts(spark, data_dir))


def report_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_assertions(monthly_medium_report(spark, data_dir))
