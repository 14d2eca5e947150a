"""Keyed state tables maintained by upsert (latest row per key).

The table is partitioned by a hash bucket of the key. A merge reads only the buckets its
updates touch, keeps the newest row per key across stored and incoming rows, and
replaces those buckets whole in one step. The number of buckets is noted with the table when it is
first written; a table that has outgrown it can be rebuilt with more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.users import latest_per_device
from shoplens.sinks import tables
from shoplens.sinks.tables import StoredTable
from shoplens.sinks.warehouse import Warehouse

BUCKET = "key_bucket"


def state_table(wh: Warehouse, name: str, columns: T.StructType, key: str = "user_pseudo_id") -> StoredTable:
    return wh.table("silver", name, T.StructType([*columns.fields, T.StructField(BUCKET, T.IntegerType())]), BUCKET, (key,),
                    comment=f"Latest row per {key}")


def upsert_latest(spark: SparkSession, updates: DataFrame, table: StoredTable, key: str = "user_pseudo_id",
                  buckets: int = 64) -> None:
    """Merge updates into the table; `buckets` counts only for a table that doesn't exist yet."""
    buckets = int(tables.notes(spark, table).get("buckets", buckets))
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    merged = latest_per_device(updates, keys=(key,))
    if tables.exists(spark, table):
        touched = merged.select(bucket.alias(BUCKET)).distinct()  # at most one row per bucket
        stored = tables.read(spark, table).join(F.broadcast(touched), BUCKET, "left_semi").select(*merged.columns)
        merged = latest_per_device(stored.unionByName(merged), keys=(key,))
    tables.store(merged.withColumn(BUCKET, bucket), table, buckets=str(buckets))


def read_state(spark: SparkSession, table: StoredTable) -> DataFrame:
    return tables.read(spark, table).drop(BUCKET)
