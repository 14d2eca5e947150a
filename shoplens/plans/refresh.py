"""The scheduled refresh: load facts, check them, rebuild the report only if they pass, check it.

    silver  load purchase facts (incremental by default, or full refresh)
    gold    rebuild the monthly report from all stored facts, one file clustered by month

The rules of both layers are counted while the report is written, in the one pass that reads the facts. The report
is published only if no rule is broken; otherwise the violations are stored, the job fails, and readers keep the
earlier report. Either layer can run alone. The whole stored fact table is checked, so a bad row loaded by an
earlier run keeps blocking the report until it is repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from shoplens.operators import quality
from shoplens.operators.report import monthly_report
from shoplens.sinks import loads, tables
from shoplens.sinks.tables import StoredTable
from shoplens.sinks.warehouse import Warehouse


class QualityError(RuntimeError):
    """A declared rule found violations; they are stored in the assertions namespace."""


def check(df: DataFrame, rules: list[str], violations: StoredTable) -> dict[str, int]:
    """Count violations per rule in one scan; store the violating rows when there are any.

    Only the per-rule counts (at most one row per rule) reach the driver.
    """
    row = quality.rule_counts(df, rules).collect()[0]
    return _kept(df, rules, [row[i] for i in range(len(rules))], violations)


def _kept(df: DataFrame, rules: list[str], counts: list[int], violations: StoredTable) -> dict[str, int]:
    if any(counts) or tables.exists(df.sparkSession, violations):
        tables.store(quality.violations(df, rules), violations)
    return {rule: int(n) for rule, n in zip(rules, counts)}


def stored_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return tables.read(spark, wh.report)


def rebuild_report(spark: SparkSession, wh: Warehouse, stop_on_bad_facts: bool = True) -> dict[str, dict[str, int]]:
    """Write the report from all stored facts, checking both; publish it if no rule is broken.

    Without stop_on_bad_facts, facts that break a rule are stored with the assertions and only the report's rules decide.
    """
    facts, seen, made = loads.stored_facts(spark, wh.facts), Observation(), Observation()
    report = monthly_report(facts.observe(seen, *quality.count_columns(quality.FACT_RULES)))
    version = tables.write_version(report.observe(made, *quality.count_columns(quality.REPORT_RULES)), wh.report)
    results = {"silver": _kept(facts, quality.FACT_RULES, list(seen.get.values()), wh.fact_violations)}
    if stop_on_bad_facts and any(results["silver"].values()):
        raise QualityError(f"fact checks failed, report left unchanged: {results['silver']}")
    results["gold"] = _kept(tables.read_version(spark, wh.report, version), quality.REPORT_RULES,
                            list(made.get.values()), wh.report_violations)
    if any(results["gold"].values()):
        raise QualityError(f"report checks failed, report left unchanged: {results['gold']}")
    tables.publish(spark, wh.report, version)
    return results


def refresh(spark: SparkSession, events: DataFrame, wh: Warehouse,
            layers=("silver", "gold"), full_refresh: bool = False) -> dict[str, dict[str, int]]:
    """Run the daily job; raises QualityError (after storing violations) when a check fails."""
    if not tables.exists(spark, wh.report):
        wh.create_namespaces(spark)
    if "silver" in layers:
        (loads.load_full_refresh if full_refresh else loads.load_incremental)(spark, events, wh.facts)
    if "gold" in layers:
        results = rebuild_report(spark, wh)
        return {layer: results[layer] for layer in layers}
    results = {"silver": check(loads.stored_facts(spark, wh.facts), quality.FACT_RULES, wh.fact_violations)}
    if any(results["silver"].values()):
        raise QualityError(f"fact checks failed: {results['silver']}")
    return results
