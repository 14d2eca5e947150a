"""Data-quality rules, profiles and reconciliation of the layers.

A rule is a SQL condition over one table. A row violates a rule when the condition is
false; an unknown (NULL) condition passes. All rules of a table are checked in one scan:
each row yields an array of the rules it breaks, which is exploded, so a clean table
produces no rows and no extra pass per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import DELETED_MARKER, exact_money_sum, shard_date

# Declared rules of the fact table: required columns, then row conditions.
FACT_RULES = [
    "event_date is not null",
    "user_pseudo_id is not null",
    "event_value_in_usd >= 0 or is null",
]
# Declared rules of the monthly report.
REPORT_RULES = [
    "report_month is not null",
    "traffic_source_medium is not null",
    "total_purchases > 0",
    "avg_items_per_purchase >= 0",
]


def rule_condition(rule: str) -> str:
    """SQL condition that is true when a row satisfies the rule text."""
    if not rule.endswith(" or is null"):
        return rule
    body = rule[: -len(" or is null")]
    column = body.split()[0]
    # NaN compares greater than every number in Spark; the rule treats it as not >= 0.
    return f"{column} IS NULL OR ({body} AND NOT isnan({column}))"


def violations(df: DataFrame, rules: list[str]) -> DataFrame:
    """One output row per input row and broken rule, with the rule text first.

    A condition evaluating to NULL counts as passed.
    """
    broken = F.array_compact(F.array(*[
        F.when(F.expr(f"NOT coalesce({rule_condition(r)}, true)"), F.lit(r)) for r in rules
    ]))
    return df.select(F.explode(broken).alias("rule"), *df.columns)


def rule_counts(df: DataFrame, rules: list[str]) -> DataFrame:
    """One row: the number of rows breaking each rule, in rule order (one scan, no shuffle
    beyond the final merge of per-task counts)."""
    return df.agg(*count_columns(rules))


def count_columns(rules: list[str]) -> list:
    """One aggregate per rule, counting the rows that break it."""
    return [F.expr(f"count_if(NOT coalesce({rule_condition(r)}, true)) AS r{i}") for i, r in enumerate(rules)]


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of the required columns, one row per column."""
    return violations(df, [f"{c} is not null" for c in columns])


def fact_assertions(facts: DataFrame) -> DataFrame:
    return violations(facts.select(*schemas.FACT_COLUMNS), FACT_RULES)


def report_assertions(report: DataFrame) -> DataFrame:
    return violations(report.select(*schemas.REPORT_COLUMNS), REPORT_RULES)


def rule_summary(layer_violations: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Pass or fail per rule: {layer: (violation rows, rules)} -> (layer, rule, violations, passed).

    Counts are one grouped aggregate per layer over the violation rows; every declared
    rule appears, with 0 when nothing broke it.
    """
    parts = []
    for layer, (viol, rules) in layer_violations.items():
        counts = viol.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
        spark = viol.sparkSession
        declared = spark.createDataFrame([(layer, r, i) for i, r in enumerate(rules)],
                                         "layer string, rule string, ord int")
        parts.append(F.broadcast(declared).join(counts, "rule", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("layer", "rule", n.alias("violations"), (n == 0).alias("passed"))


def profile_source(events: DataFrame, event_name: str = "purchase") -> DataFrame:
    """Raw purchases: count, distinct devices, first and last shard date (raw text)."""
    rows = events.where(F.col("event_name") == event_name)
    return rows.agg(
        F.count(F.lit(1)).alias("total_purchase_events"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
    )


def profile_facts(facts: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Fact table profile, with the count of deleted-data rows that leaked (must be 0)."""
    return facts.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
        F.count_if(F.col("event_value_in_usd").isNull()).cast("long").alias("null_value_count"),
        F.count_if(F.coalesce(F.col("traffic_source_medium").contains(marker), F.lit(False)))
        .cast("long").alias("deleted_rows_leaked"),
    )


def profile_report(report: DataFrame) -> DataFrame:
    """Report profile: rows, months, mediums, grand total value (of rounded values), purchases."""
    return report.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("report_month").alias("distinct_months"),
        F.count_distinct("traffic_source_medium").alias("distinct_mediums"),
        exact_money_sum("purchased_value_usd").alias("grand_total_usd"),
        F.sum("total_purchases").cast("long").alias("grand_total_purchases"),
    )


def reconcile_facts_report(facts: DataFrame, report: DataFrame) -> DataFrame:
    """Fact row count against the report's total purchases; NULL match on an empty report.

    Two one-row aggregates side by side (a join of single rows on a constant key).
    """
    s = facts.agg(F.count(F.lit(1)).alias("silver_row_count")).withColumn("k", F.lit(1))
    g = report.agg(F.sum("total_purchases").cast("long").alias("gold_total_purchases")).withColumn("k", F.lit(1))
    j = s.join(g, "k")
    return j.select("silver_row_count", "gold_total_purchases",
                    (F.col("silver_row_count") == F.col("gold_total_purchases")).alias("counts_match"))


def reconcile_source_facts(events: DataFrame, facts: DataFrame,
                           marker: str = DELETED_MARKER) -> DataFrame:
    """Kept raw purchases against the fact table: count and date range must agree."""
    kept = events.where(F.col("event_name") == "purchase").where(
        F.col("traffic_source.medium").isNull() | ~F.col("traffic_source.medium").contains(marker))
    src = kept.select(shard_date("event_date").alias("d")).agg(
        F.count(F.lit(1)).alias("source_kept"), F.min("d").alias("source_earliest"),
        F.max("d").alias("source_latest")).withColumn("k", F.lit(1))
    fct = facts.agg(F.count(F.lit(1)).alias("fact_rows"), F.min("event_date").alias("fact_earliest"),
                    F.max("event_date").alias("fact_latest")).withColumn("k", F.lit(1))
    j = src.join(fct, "k")
    dates = F.when(
        F.col("source_earliest").isNull() | F.col("fact_earliest").isNull(), F.lit(None).cast("boolean")
    ).otherwise((F.col("source_earliest") == F.col("fact_earliest"))
                & (F.col("source_latest") == F.col("fact_latest")))
    return j.select("source_kept", "source_earliest", "source_latest", "fact_rows", "fact_earliest",
                    "fact_latest", (F.col("source_kept") == F.col("fact_rows")).alias("counts_match"),
                    dates.alias("dates_match"))
