"""Raw events -> purchase facts (the silver layer).

The whole extraction is one narrow projection: filter, then one select whose array
lookups run per row without any exchange. Both filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import (
    DELETED_MARKER, SESSION_KEY, item_total, param_value, shard_date,
)

PURCHASE = "purchase"


def keep_events(df: DataFrame, name: str = PURCHASE) -> DataFrame:
    """Keep one event type by exact match (case and spaces matter)."""
    return df.where(F.col("event_name") == name)


def drop_marked(df: DataFrame, column: str = "traffic_source.medium",
                marker: str = DELETED_MARKER) -> DataFrame:
    """Drop rows whose label contains the marker (case-sensitive); NULL labels are kept."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.contains(marker))


def flatten(df: DataFrame, fields: dict) -> DataFrame:
    """Select top-level and nested fields under new names: {alias: path or Column}."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])


def kept_purchases(events: DataFrame, event_name: str = PURCHASE,
                   marker: str = DELETED_MARKER) -> DataFrame:
    """Raw rows that become purchase facts: exact event name, deleted-data rows dropped."""
    return drop_marked(keep_events(events, event_name), marker=marker)


def fact_columns(session_key: str = SESSION_KEY) -> dict:
    return {
        "event_date": shard_date("event_date"),
        "traffic_source_medium": F.col("traffic_source.medium"),
        "user_pseudo_id": F.col("user_pseudo_id"),
        "ga_session_id": param_value("event_params", session_key),
        "event_value_in_usd": F.col("event_value_in_usd"),
        "event_timestamp": F.col("event_timestamp"),
        "total_items": item_total("items"),
    }


def purchase_facts(events: DataFrame, event_name: str = PURCHASE,
                   marker: str = DELETED_MARKER, session_key: str = SESSION_KEY) -> DataFrame:
    """One fact per kept purchase row; repeated source rows give repeated facts.

    Fails the job on a malformed shard date or on a session key present twice in a row.
    """
    return flatten(kept_purchases(events, event_name, marker), fact_columns(session_key))


def event_key(events: DataFrame) -> Column:
    """A 256-bit key of all columns but the arrival time, nested values and nulls included: equal for copies only."""
    identity = [c for c in events.columns if c != "ingested_at"]
    return F.unhex(F.sha2(F.to_json(F.struct(*identity), {"ignoreNullFields": "false"}), 256))


def dedup_purchase_facts(events: DataFrame, event_name: str = PURCHASE,
                         marker: str = DELETED_MARKER) -> DataFrame:
    """Purchase facts with re-delivered copies of a source row counted once.

    Copies differ only in `ingested_at`; rows equal in every other column (nested values
    compared whole, NULLs equal) are one event. Distinct runs on the kept purchase rows
    only, after the filters, with map-side partial de-duplication before the shuffle.
    """
    kept = kept_purchases(events, event_name, marker)
    identity = [c for c in kept.columns if c != "ingested_at"]
    return flatten(kept.select(*identity).dropDuplicates(), fact_columns())


def purchase_transactions(events: DataFrame) -> DataFrame:
    """One row per purchase transaction id: its first-arrived event and its number of copies.

    A group-by with min over a struct ordered (ingested_at, event_timestamp, ...) picks the
    first arrival with partial aggregation, so a transaction with many copies never lands
    whole in one task before being reduced.
    """
    kept = kept_purchases(events).where(F.col("ecommerce.transaction_id").isNotNull())
    first = F.min(F.struct(
        F.col("ingested_at"), F.col("event_timestamp"), F.col("event_date"),
        F.col("user_pseudo_id"), F.col("event_value_in_usd"),
    ))
    agg = (kept.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id"))
           .agg(first.alias("f"), F.count(F.lit(1)).alias("copies")))
    return agg.select(
        "transaction_id",
        shard_date("f.event_date").alias("event_date"),
        F.col("f.user_pseudo_id").alias("user_pseudo_id"),
        F.col("f.event_value_in_usd").alias("event_value_in_usd"),
        F.col("f.ingested_at").alias("ingested_at"),
        "copies",
    )


def enforce_fact_schema(df: DataFrame) -> DataFrame:
    """Cast and order columns exactly as the declared fact table."""
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.FACT.fields])
