"""Reference SQL (DuckDB dialect) stating what a job returns, over views named after the
exports (ga_events, ga_users, item_catalog). Used to test the Spark jobs."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("shoplens.plans.sql").iterdir()
                  if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files("shoplens.plans.sql").joinpath(f"{name}.sql").read_text()


# Jobs that return exactly what another job returns, by construction.
SAME_RESULT = {
    "scan_shard_range": "shard_range_scan",
    "scan_table": "purchase_facts",
    "write_declared_table": "purchase_facts",
    "write_partitioned_clustered": "purchase_facts",
    "load_full_refresh": "purchase_facts",
    "write_rebuild_clustered": "monthly_medium_report",
    "refresh_pipeline": "monthly_medium_report",
    "sort_report": "sorted_report",
    "export_csv_sharded": "report_csv_export",
    "export_csv_single": "report_csv_single",
    "assert_results_table": "assertion_summary",
    "scan_sharded_events": None,
}


def all_sql() -> dict[str, str]:
    """Reference SQL per job name, including jobs sharing another job's result."""
    out = {name: sql(name) for name in names()}
    for alias, target in SAME_RESULT.items():
        if target is not None:
            out[alias] = out[target]
    return out
