"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from shoplens.functions.columns import (
    DEFAULT_LABEL,
    DELETED_MARKER,
    MONEY,
    SESSION_KEY,
    date_of_micros,
    exact_money_sum,
    is_shard_date,
    item_total,
    local_date_of_micros,
    medium_group,
    month_start,
    normalized_label,
    or_default,
    param_value,
    rounded_ratio,
    round2,
    safe_ratio,
    shard_date,
)

__all__ = [
    "DEFAULT_LABEL",
    "DELETED_MARKER",
    "MONEY",
    "SESSION_KEY",
    "date_of_micros",
    "exact_money_sum",
    "is_shard_date",
    "item_total",
    "local_date_of_micros",
    "medium_group",
    "month_start",
    "normalized_label",
    "or_default",
    "param_value",
    "rounded_ratio",
    "round2",
    "safe_ratio",
    "shard_date",
]
