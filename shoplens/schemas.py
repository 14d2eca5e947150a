"""Declared schemas of the raw exports and of the tables the jobs write.

Reading with a declared schema (instead of inferring it) lets Parquet prune every nested
field a job does not name, and keeps jobs stable when the export gains fields.
"""

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


PARAM_VALUE = _struct(("string_value", S), ("int_value", L), ("float_value", D), ("double_value", D))
EVENT_PARAM = _struct(("key", S), ("value", PARAM_VALUE))
ITEM = _struct(
    ("item_id", S), ("item_name", S), ("price_in_usd", D), ("quantity", L),
    ("item_revenue_in_usd", D), ("coupon", S),
)

# Full raw event record of the daily export.
RAW_EVENT = _struct(
    ("event_date", S),
    ("event_timestamp", L),
    ("event_name", S),
    ("event_params", T.ArrayType(EVENT_PARAM, True)),
    ("event_value_in_usd", D),
    ("event_bundle_sequence_id", L),
    ("user_id", S),
    ("user_pseudo_id", S),
    ("user_first_touch_timestamp", L),
    ("device", _struct(("category", S), ("operating_system", S), ("browser", S), ("language", S))),
    ("geo", _struct(("continent", S), ("country", S), ("city", S))),
    ("traffic_source", _struct(("name", S), ("medium", S), ("source", S))),
    ("platform", S),
    ("ecommerce", _struct(("transaction_id", S), ("shipping_value_in_usd", D))),
    ("items", T.ArrayType(ITEM, True)),
    ("ingested_at", T.TimestampType()),
)

# The minimum the purchase fact job needs; everything else in the export is never read.
FACT_SOURCE = _struct(
    ("event_date", S),
    ("event_timestamp", L),
    ("event_name", S),
    ("event_params", T.ArrayType(_struct(("key", S), ("value", _struct(("int_value", L)))), True)),
    ("event_value_in_usd", D),
    ("user_pseudo_id", S),
    ("traffic_source", _struct(("medium", S))),
    ("items", T.ArrayType(_struct(("quantity", L)), True)),
)

# Purchase fact table (silver). event_date and user_pseudo_id are declared required; the
# quality rules enforce that, since Parquet itself does not.
FACT = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("traffic_source_medium", S, True),
    T.StructField("user_pseudo_id", S, True),
    T.StructField("ga_session_id", L, True),
    T.StructField("event_value_in_usd", D, True),
    T.StructField("event_timestamp", L, True),
    T.StructField("total_items", L, True),
])
FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_KEY = ["event_date", "user_pseudo_id", "ga_session_id", "event_timestamp"]
FACT_REQUIRED = ["event_date", "user_pseudo_id"]
FACT_COMMENTS = {
    "event_date": "Shard date of the purchase (property time zone)",
    "traffic_source_medium": "Medium of the user's first acquisition, as exported",
    "user_pseudo_id": "Device or browser id",
    "ga_session_id": "Reported session id, from the event parameters",
    "event_value_in_usd": "Purchase value in USD",
    "event_timestamp": "Event time, epoch microseconds (UTC)",
    "total_items": "Sum of item quantities, or the item count when no quantity is set",
}

# Monthly report (gold).
REPORT = T.StructType([
    T.StructField("report_month", T.DateType(), True),
    T.StructField("traffic_source_medium", S, True),
    T.StructField("purchased_value_usd", D, True),
    T.StructField("total_purchased_items", L, True),
    T.StructField("total_purchases", L, True),
    T.StructField("avg_items_per_purchase", D, True),
])
REPORT_COLUMNS = [f.name for f in REPORT.fields]
REPORT_KEY = ["report_month", "traffic_source_medium"]
REPORT_REQUIRED = ["report_month", "traffic_source_medium"]
REPORT_COMMENTS = {
    "report_month": "First day of the month",
    "traffic_source_medium": "Acquisition medium; missing values reported as (not set)",
    "purchased_value_usd": "Total purchase value in USD, rounded to cents",
    "total_purchased_items": "Total purchased items",
    "total_purchases": "Number of purchase events",
    "avg_items_per_purchase": "Items per purchase, rounded to 2 decimals",
}

USER_SNAPSHOT = _struct(
    ("user_pseudo_id", S),
    ("stream_id", S),
    ("user_info", _struct(("last_active_timestamp", L), ("user_first_touch_timestamp", L), ("first_purchase_date", S))),
    ("device", _struct(("category", S), ("operating_system", S))),
    ("geo", _struct(("country", S), ("city", S))),
    ("user_ltv", _struct(("revenue_in_usd", D), ("sessions", L), ("engagement_time_millis", L), ("purchases", L))),
    ("privacy_info", _struct(("is_limited_ad_tracking", S), ("is_ads_personalization_allowed", S))),
    ("audiences", T.ArrayType(_struct(("id", L), ("name", S), ("membership_start_timestamp_micros", L)), True)),
    ("occurrence_date", S),
    ("last_updated_date", S),
)

ITEM_CATALOG = _struct(
    ("item_id", S), ("item_name", S), ("item_brand", S), ("item_category", S),
    ("price_in_usd", D), ("is_active", T.BooleanType()), ("updated_at", T.TimestampType()),
)


def ddl(schema: T.StructType, comments: dict | None = None, required=()) -> str:
    """Column list for CREATE TABLE, with NOT NULL and COMMENT clauses."""
    parts = []
    for f in schema.fields:
        clause = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in required:
            clause += " NOT NULL"
        if comments and f.name in comments:
            clause += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        parts.append(clause)
    return ", ".join(parts)
