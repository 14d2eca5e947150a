"""Jobs that write the fact table, the report or an export, and return what they stored.

Each run writes under a fresh folder of the cluster's shared storage (spark.checkpoint.dir),
so the returned DataFrame stays readable after the job returns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import quality
from shoplens.operators.report import monthly_report, ordered_in_one_partition, ordered_report
from shoplens.plans import inputs
from shoplens.plans.refresh import check, rebuild_report, stored_report
from shoplens.sinks import export, loads, repair, tables
from shoplens.sinks.tables import StoredTable


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the declared, date-partitioned fact table from all shards; return it read back."""
    wh = inputs.new_warehouse(spark, "full_refresh_load")
    loads.load_full_refresh(spark, inputs.events(spark, data_dir, schemas.FACT_SOURCE), wh.facts)
    stored = loads.stored_facts(spark, wh.facts)
    broken = check(stored, quality.FACT_RULES[:2], wh.fact_violations)
    if any(broken.values()):
        # the table holds all facts either way; the broken rows are also stored with the assertions
        logging.getLogger(__name__).warning("facts lack required values: %s", broken)
    return stored


def report_from_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the facts, then rebuild the report from the stored table alone; the report's rules must hold."""
    wh = inputs.new_warehouse(spark, "report_from_stored_facts")
    loads.load_full_refresh(spark, inputs.events(spark, data_dir, schemas.FACT_SOURCE), wh.facts)
    rebuild_report(spark, wh, stop_on_bad_facts=False)
    return stored_report(spark, wh)


def _export(spark: SparkSession, data_dir: str, single_file: bool, job: str) -> DataFrame:
    path = inputs.new_workspace(spark, job) + "/export"
    facts = inputs.events(spark, data_dir, schemas.FACT_SOURCE)
    from shoplens.operators.facts import purchase_facts

    ordered = (ordered_in_one_partition if single_file else ordered_report)(monthly_report(purchase_facts(facts)))
    export.export_csv(export.report_as_text(ordered), path, single_file=single_file)
    return export.read_exported_lines(spark, path)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ordered report as CSV part files with headers; return the data lines."""
    return _export(spark, data_dir, False, "report_csv_export")


def report_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ordered report as exactly one CSV file; return its data lines."""
    return _export(spark, data_dir, True, "report_csv_single")


def assertion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three fact rules and the four report rules, store violating rows under the
    assertions folder (only when there are any), and report pass or fail per rule.

    Each layer is checked in one aggregate over its rows; the summary is built from those
    seven counts.
    """
    from shoplens.operators.facts import purchase_facts

    wh = inputs.new_warehouse(spark, "assertion_summary")
    facts = purchase_facts(inputs.events(spark, data_dir, schemas.FACT_SOURCE))
    counts = [("silver", rule, n) for rule, n in
              check(facts, quality.FACT_RULES, wh.fact_violations).items()]
    counts += [("gold", rule, n) for rule, n in
               check(monthly_report(facts), quality.REPORT_RULES, wh.report_violations).items()]
    return spark.createDataFrame([(layer, rule, n, n == 0) for layer, rule, n in counts],
                                 "layer string, rule string, violations bigint, passed boolean")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from nothing and describe its two tables as a SQL user finds them.

    Rows that break a rule stay in the tables; they are stored as assertion results too.
    """
    wh = inputs.new_warehouse(spark, "warehouse_build")
    repair.load_all(spark, inputs.events(spark, data_dir, schemas.FACT_SOURCE), wh, "build")
    check(loads.stored_facts(spark, wh.facts), quality.FACT_RULES, wh.fact_violations)
    check(stored_report(spark, wh), quality.REPORT_RULES, wh.report_violations)
    return described(spark, wh.facts).unionByName(described(spark, wh.report))


def described(spark: SparkSession, table: StoredTable) -> DataFrame:
    """One row per declared column of a stored table: its place, type, rows and filled values."""
    about = tables.notes(spark, table)
    required = about["required"].split(",")
    columns = [(i + 1, c.name, c.dataType) for i, c in enumerate(spark.catalog.listColumns(table.name))]
    counted = spark.table(table.name).agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"`{name}`").alias(f"n{i}") for i, name, _ in columns])
    each = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"),
                              F.lit(name in required).alias("required"), F.col("rows").alias("table_rows"),
                              F.col(f"n{i}").alias("filled_values")) for i, name, kind in columns])
    return counted.select(F.lit(about["layer"]).alias("layer"), F.inline(each))
