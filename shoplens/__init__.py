"""shoplens: purchase analytics over nested, date-sharded web-shop event exports, on Spark.

Layers:
  raw events (one Parquet shard per day, nested records)
    -> purchase facts (one row per purchase event, partitioned by date, loaded incrementally)
    -> monthly report per traffic medium (rebuilt from the facts)
plus data-quality rules, reconciliation, CSV export, audits, behaviour analytics and
streaming variants of the loads. Every job is a DataFrame plan; nothing is collected to
the driver except single-row control values (a high-water mark, a convergence delta).
"""

__version__ = "0.1.0"
