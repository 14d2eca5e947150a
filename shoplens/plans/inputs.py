"""Locating the exports inside a data folder, and scratch space for jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.sinks.warehouse import Warehouse
from shoplens.sources import read_catalog, read_events, read_users, shard_paths

EVENTS = "ga_events"
USERS = "ga_users"
CATALOG = "item_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def events_source(spark: SparkSession, data_dir: str) -> str:
    """The union table if present, else the folder of daily shards."""
    if shard_paths(spark, data_dir):
        return data_dir
    return table_path(data_dir, EVENTS)


def events(spark: SparkSession, data_dir: str, schema: T.StructType = schemas.RAW_EVENT,
           start: str | None = None, end: str | None = None) -> DataFrame:
    return read_events(spark, events_source(spark, data_dir), schema, start=start, end=end)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, USERS))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, CATALOG))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write need a shared folder")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared folder."""
    return f"{shared_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """An empty warehouse for one run of a job, in namespaces of its own."""
    root = new_workspace(spark, job)
    wh = Warehouse(root, f"{job}_{root.rsplit('/', 1)[1][:12]}_")
    wh.create_namespaces(spark)
    return wh


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write to the shared folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/shoplens/lineage")
