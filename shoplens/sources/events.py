"""Raw export readers.

The export comes either as one table holding the union of the daily shards (with an
`event_date` text column) or as one `events_YYYYMMDD/` folder per day. Both are read with a
declared schema, so only the fields a job names are decoded, and a date range becomes
either a pushed-down Parquet filter or a list of shard folders: data of other days is
never read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas

SHARD_PREFIX = "events_"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shard_paths(spark: SparkSession, root: str, prefix: str = SHARD_PREFIX,
                start: str | None = None, end: str | None = None) -> list[str]:
    """Folders `<root>/<prefix>YYYYMMDD` whose suffix lies in [start, end] (both optional).

    Only a directory listing: the file system is asked for names, no data is opened.
    """
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    pattern = re.compile(re.escape(prefix) + r"(\d{8})$")
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = pattern.match(name)
        if not m:
            continue
        suffix = m.group(1)
        if (start is None or suffix >= start) and (end is None or suffix <= end):
            out.append(status.getPath().toString())
    return sorted(out)


def read_shards(spark: SparkSession, root: str, schema: T.StructType = schemas.RAW_EVENT,
                prefix: str = SHARD_PREFIX, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Read every daily shard folder under `root` (or those in [start, end]) as one relation."""
    paths = shard_paths(spark, root, prefix, start, end)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_events(spark: SparkSession, source: str, schema: T.StructType = schemas.RAW_EVENT,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Read raw events from a union table or a folder of daily shards.

    `start`/`end` are inclusive yyyyMMdd shard suffixes. On a union table they become a
    filter on the raw `event_date` text, which Parquet receives as a pushed filter and uses
    to skip row groups; on a shard folder, shards outside the range are not listed at all.
    """
    if shard_paths(spark, source):
        return read_shards(spark, source, schema, start=start, end=end)
    df = spark.read.schema(schema).parquet(source)
    if start is not None:
        df = df.where(F.col("event_date") >= start)
    if end is not None:
        df = df.where(F.col("event_date") <= end)
    return df


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Daily user-snapshot export."""
    return spark.read.schema(schemas.USER_SNAPSHOT).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Product feed."""
    return spark.read.schema(schemas.ITEM_CATALOG).parquet(path)


def preview(events: DataFrame, n: int = 5,
            columns=("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                     "event_value_in_usd")) -> DataFrame:
    """Any `n` source rows, proving the shards are readable. The limit is the feature."""
    return events.select(*columns).limit(n)
