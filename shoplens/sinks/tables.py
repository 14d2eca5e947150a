"""Stored tables in Spark's catalog, whose loads appear all at once.

A table is read by the name of a view. Behind the view stands one version, an ordinary partitioned Parquet table:

1. write: the rows of a load go to a new version, under partitions of their own (`load_id`), and the partitions that
   stay are declared in it too, so no stored file is copied or touched;
2. publish: one CREATE OR REPLACE VIEW points the name to the new version.

So readers, by SQL or DataFrame, see all of a load or none of it, and a load that dies leaves the table as it was.
Earlier versions stay, for readers that still use them and to take a load back. One load at a time may write to a
table; a second one fails when it publishes. Tables outlive a session if its catalog does (a Hive metastore).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD = "load_id"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how partition names show a null


@dataclass(frozen=True)
class StoredTable:
    """Where a table lies and how it is declared; `name` is namespace.table."""

    name: str
    location: str
    schema: T.StructType
    partition_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    comment: str = ""
    column_comments: dict = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    carried: tuple[str, ...] = ()  # notes that later loads keep unless they set them anew


class Version(NamedTuple):
    """A written version and the one it was made from."""

    id: str
    previous: str


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties(values: dict) -> str:
    return ", ".join(f"{_text(k)} = {_text(str(v))}" for k, v in values.items())


def create_namespace(spark: SparkSession, name: str, comment: str, location: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} COMMENT {_text(comment)} LOCATION {_text(location)}")


def notes(spark: SparkSession, table: StoredTable) -> dict[str, str]:
    """What the last load noted with the table; empty if the table doesn't exist."""
    if not spark.catalog.tableExists(table.name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}


def exists(spark: SparkSession, table: StoredTable) -> bool:
    return spark.catalog.tableExists(table.name)


def read(spark: SparkSession, table: StoredTable) -> DataFrame:
    """The rows published last; none if the table doesn't exist. The DataFrame keeps reading its version."""
    return spark.table(table.name) if exists(spark, table) else spark.createDataFrame([], table.schema)


def _name(table: StoredTable, version: str) -> str:
    return f"{table.name}__{version}"


def read_version(spark: SparkSession, table: StoredTable, version: Version) -> DataFrame:
    """The rows of one version, published or not."""
    return spark.table(_name(table, version.id)).select(*table.schema.names)


def with_files(spark: SparkSession, table: StoredTable) -> DataFrame:
    """Partition value, file_path and file_size of every stored row."""
    stored = spark.table(_name(table, notes(spark, table)["version"]))
    return stored.select(table.partition_by, "_metadata.file_path", "_metadata.file_size")


def _previous(spark: SparkSession, table: StoredTable, version: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {_name(table, version)} ('previous')").first()["value"]


def _parts(spark: SparkSession, table: StoredTable, version: str | None) -> list[tuple[str, str | None]]:
    """(load, partition value) of a version's partitions, from the catalog alone."""
    if not version:
        return []
    specs = [r[0].split("/") for r in spark.sql(f"SHOW PARTITIONS {_name(table, version)}").collect()]
    return [(s[0].split("=", 1)[1], s[1].split("=", 1)[1] if len(s) > 1 else None) for s in specs]


def partition_values(spark: SparkSession, table: StoredTable) -> list[str]:
    """Stored partition values, NO_VALUE for null; no file is opened or listed."""
    return sorted({value for _, value in _parts(spark, table, notes(spark, table).get("version"))})


def loads_per_value(spark: SparkSession, table: StoredTable) -> dict[str, list[str]]:
    """The loads whose files make up each partition value."""
    out: dict[str, list[str]] = {}
    for load, value in _parts(spark, table, notes(spark, table).get("version")):
        out.setdefault(value, []).append(load)
    return out


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of a schema, in its order and with its types."""
    return rows.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def _laid_out(rows: DataFrame, table: StoredTable, rebalance: bool) -> DataFrame:
    """Rows with the declared types, dealt so that a hot partition is written by several tasks."""
    out = typed(rows, table.schema)
    if rebalance:
        out = out.hint("rebalance", table.partition_by) if table.partition_by else out.repartition(1)
    order = ([table.partition_by] if table.partition_by else []) + list(table.sorted_by)
    return out.sortWithinPartitions(*order) if order else out


def write_version(rows: DataFrame, table: StoredTable, append: bool = False,
                  retire: Callable[[str], bool] | None = None, rebalance: bool = True) -> Version:
    """Write rows to a new version (step 1) and return it; readers see nothing of it yet.

    The new rows take the place of the stored partitions with the same value, or join them (`append`). `retire(value)`
    names others that go. An unpartitioned table is replaced whole. `rebalance=False` keeps the rows' own partitions.
    """
    spark = rows.sparkSession
    before = notes(spark, table).get("version", "")
    version = uuid.uuid4().hex[:16]  # also names the load's partitions
    name = _name(table, version)
    columns = [f for f in table.schema.fields if f.name != table.partition_by]
    by = [table.partition_by] if table.partition_by else []
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*columns, *[table.schema[c] for c in by]])
    spark.sql(f"CREATE TABLE {name} ({types}, {LOAD} string) USING parquet PARTITIONED BY ({', '.join([LOAD, *by])}) "
              f"LOCATION {_text(table.location)} TBLPROPERTIES ({_properties({'previous': before})})")
    names = ", ".join(f"`{c}`" for c in [*[f.name for f in columns], *by])
    spark.sql(f"INSERT INTO {name} PARTITION ({', '.join([f'{LOAD} = {_text(version)}', *by])}) SELECT {names} FROM {{rows}}",
              rows=_laid_out(rows, table, rebalance))
    written = {value for _, value in _parts(spark, table, version)}
    stay = [(i, v) for i, v in _parts(spark, table, before)
            if (append or (by and v not in written)) and not (retire and retire(v))]
    if stay:
        value = lambda v: "null" if v == NO_VALUE else _text(v)
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
            f"PARTITION ({LOAD} = {_text(i)}" + (f", `{by[0]}` = {value(v)})" if by else ")") for i, v in stay))
    return Version(version, before)


def publish(spark: SparkSession, table: StoredTable, version: Version, **noted: str) -> None:
    """Point the table's name to a written version (step 2), with notes that are published in the same instant."""
    before = notes(spark, table)
    if before.get("version", "") != version.previous:
        raise RuntimeError(f"another load changed {table.name} at the same time")
    _point(spark, table, version.id, {k: before[k] for k in table.carried if k in before} | noted)


def _point(spark: SparkSession, table: StoredTable, version: str, noted: dict) -> None:
    columns = ", ".join(f"`{c}`" + (f" COMMENT {_text(table.column_comments[c])}" if c in table.column_comments else "")
                        for c in table.schema.names)
    spark.sql(f"CREATE OR REPLACE VIEW {table.name} ({columns}) COMMENT {_text(table.comment)} "
              f"TBLPROPERTIES ({_properties(table.properties | noted | {'version': version})}) "
              f"AS SELECT {', '.join(f'`{c}`' for c in table.schema.names)} FROM {_name(table, version)}")


def store(rows: DataFrame, table: StoredTable, append: bool = False, retire: Callable[[str], bool] | None = None,
          **noted: str) -> None:
    """Write rows and publish them."""
    publish(rows.sparkSession, table, write_version(rows, table, append, retire), **noted)


def take_back(spark: SparkSession, table: StoredTable, **noted: str) -> bool:
    """Return to the version before the current one if the current one was published with these notes.

    No row is read or written. Repeating the call changes nothing, as the notes no longer match. Returns whether
    the table changed; a table whose first load is taken back becomes empty.
    """
    now = notes(spark, table)
    if not now or any(now.get(k) != v for k, v in noted.items()):
        return False
    previous = _previous(spark, table, now["version"])
    if previous:
        _point(spark, table, previous, {k: now[k] for k in table.carried if k in now})
    else:
        store(spark.createDataFrame([], table.schema), table, retire=lambda value: True)
    return True
