"""The stored tables of the pipeline: facts, report and rule violations, in described namespaces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.sinks import tables
from shoplens.sinks.tables import StoredTable

SHARD_LOG = "shard_log"  # note of the facts: the version of the log that was written with them
LAYERS = {
    "silver": "Purchase facts, checked on every load",
    "gold": "Reports built from the purchase facts",
    "assertions": "Rows that break a declared rule, kept apart from the data",
}


def _broken(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("rule", T.StringType()), *schema.fields])


@dataclass(frozen=True)
class Warehouse:
    """Tables under one folder; `prefix` goes before the names of the namespaces."""

    root: str
    prefix: str = ""

    def table(self, layer: str, name: str, schema: T.StructType, partition_by: str | None = None,
              sorted_by: tuple[str, ...] = (), **described) -> StoredTable:
        return StoredTable(f"{self.prefix}{layer}.{name}", f"{self.root}/{layer}/{name}", schema, partition_by, sorted_by, **described)

    @property
    def facts(self) -> StoredTable:
        return self.table(
            "silver", "purchase_traffic_source_medium", schemas.FACT, "event_date", ("traffic_source_medium",),
            comment="Purchase events with the traffic medium, one row per purchase event", column_comments=schemas.FACT_COMMENTS,
            properties={"layer": "silver", "grain": "purchase_event", "refresh": "daily", "required": ",".join(schemas.FACT_REQUIRED)},
            carried=(SHARD_LOG,))

    @property
    def report(self) -> StoredTable:
        return self.table(
            "gold", "top_traffic_source_medium", schemas.REPORT, sorted_by=("report_month",),
            comment="Monthly purchase KPIs per traffic medium", column_comments=schemas.REPORT_COMMENTS,
            properties={"layer": "gold", "grain": "month_medium", "refresh": "daily", "required": ",".join(schemas.REPORT_REQUIRED)})

    @property
    def shard_log(self) -> StoredTable:
        columns = "shard string, event_date date, shard_state string, facts_before long, facts_after long, source_rows long, latest_arrival timestamp"
        return self.table("silver", "shard_log", T.StructType.fromDDL(columns), comment="What each repair load found per shard")

    @property
    def fact_violations(self) -> StoredTable:
        return self.table("assertions", "fact_violations", _broken(schemas.FACT), comment="Facts that break a rule, once per rule")

    @property
    def report_violations(self) -> StoredTable:
        return self.table("assertions", "report_violations", _broken(schemas.REPORT), comment="Report rows that break a rule, once per rule")

    def create_namespaces(self, spark: SparkSession) -> None:
        for layer, comment in LAYERS.items():
            tables.create_namespace(spark, f"{self.prefix}{layer}", comment, f"{self.root}/{layer}")
