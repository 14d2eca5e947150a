"""Upkeep of the stored facts: reload changed shards, pack small files, take a load back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import shard_date
from shoplens.operators.report import monthly_report
from shoplens.sinks import loads, tables
from shoplens.sinks.tables import NO_VALUE, StoredTable
from shoplens.sinks.warehouse import SHARD_LOG, Warehouse

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"
TARGET_BYTES = 128 << 20


# reloading shards that received rows --------------------------------------------------------

def shard_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """What the last repair load found and did, one row per shard; none before the first one."""
    version = tables.notes(spark, wh.facts).get(SHARD_LOG)
    if version is None:
        return spark.createDataFrame([], wh.shard_log.schema)
    return tables.read_version(spark, wh.shard_log, tables.Version(version, ""))


def shard_states(events: DataFrame, log: DataFrame) -> DataFrame:
    """Rows and latest arrival of each shard now, and whether that differs from the log.

    Only the date and the arrival time of the events are read.
    """
    now = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("source_rows"), F.max("ingested_at").alias("latest_arrival"))
    seen = log.select("shard", F.struct("source_rows", "latest_arrival").alias("seen"))
    state = (F.when(F.col("seen").isNull(), NEW)
             .when(F.struct("source_rows", "latest_arrival").eqNullSafe(F.col("seen")), UNCHANGED).otherwise(CHANGED))
    return (now.join(seen, now["event_date"].eqNullSafe(seen["shard"]), "left")
            .select(now["event_date"].alias("shard"), state.alias("shard_state"), "source_rows", "latest_arrival"))


def load_changed_shards(spark: SparkSession, events: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the stored facts of the shards that received rows since the last repair load; returns its log.

    Facts of other shards are neither read nor rewritten. The log is written first, and the facts are published with
    its version as a note, so readers see both or neither. Dates that other loads brought since count as new or changed
    and are loaded again, which leaves the same rows. The driver holds one row per shard.
    """
    states = shard_states(events, shard_log(spark, wh)).collect()
    wanted = [r["shard"] for r in states if r["shard_state"] != UNCHANGED]
    if not wanted:
        # nothing arrived: the log says so, the facts stay as they are
        batch = spark.createDataFrame([], wh.facts.schema)
    else:
        dated = F.col("event_date").isin([s for s in wanted if s is not None])
        batch = loads.facts_of(events.where(dated | F.col("event_date").isNull() if None in wanted else dated))
    gone = {NO_VALUE if s is None else f"{s[:4]}-{s[4:6]}-{s[6:]}" for s in wanted}
    facts = tables.write_version(batch, wh.facts, retire=lambda value: value in gone)
    count = lambda df, name: df.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    before = count(loads.stored_facts(spark, wh.facts), "facts_before")
    after = count(tables.read_version(spark, wh.facts, facts), "facts_after")
    log = (spark.createDataFrame(states, "shard string, shard_state string, source_rows long, latest_arrival timestamp")
           .withColumn("event_date", shard_date("shard")).join(before, "event_date", "left").join(after, "event_date", "left")
           .fillna(0, ["facts_before", "facts_after"]))
    written = tables.write_version(log, wh.shard_log)
    tables.publish(spark, wh.facts, facts, **{SHARD_LOG: written.id})
    return shard_log(spark, wh)


# packing small files ------------------------------------------------------------------------

def scattered_dates(spark: SparkSession, table: StoredTable, target_bytes: int) -> DataFrame:
    """Partition values that lie in at least twice as many files as they need, with the number they need."""
    files = tables.with_files(spark, table).distinct()
    need = F.greatest(F.lit(1), F.ceil(F.sum("file_size") / F.lit(target_bytes)))
    return (files.groupBy(table.partition_by).agg(F.count(F.lit(1)).alias("files"), need.cast("int").alias("need"))
            .where(F.col("files") >= 2 * F.col("need")).drop("files"))


def compact(spark: SparkSession, table: StoredTable, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite partitions that lie in many small files into files of about `target_bytes`; returns how many.

    A partition that fits in one file becomes one. Readers see the old files or the new ones, as with any load,
    and a run that finds nothing to pack writes nothing. The driver holds one row per partition.
    """
    found = scattered_dates(spark, table, target_bytes).collect()
    if not found:
        return 0
    plan = F.broadcast(spark.createDataFrame(found, T.StructType([table.schema[table.partition_by], T.StructField("need", T.IntegerType())])))
    rows = tables.read(spark, table)
    same = rows[table.partition_by].eqNullSafe(plan[table.partition_by])
    part = F.pmod(F.xxhash64(*[rows[c] for c in rows.columns]), F.col("need"))
    picked = rows.join(plan, same).select(*[rows[c] for c in rows.columns], part.alias("part")).repartition(table.partition_by, "part")
    tables.publish(spark, table, tables.write_version(picked, table, rebalance=False))
    return len(found)


# taking a load back -------------------------------------------------------------------------

def load_all(spark: SparkSession, events: DataFrame, wh: Warehouse, load: str) -> None:
    """Replace facts and report by those of the events, under a name by which the load can be taken back."""
    tables.store(loads.facts_of(events), wh.facts, retire=lambda value: True, load=load)
    tables.store(monthly_report(loads.stored_facts(spark, wh.facts)), wh.report, load=load)


def undo_load(spark: SparkSession, wh: Warehouse, load: str) -> list[str]:
    """Take a load back from facts and report, if it is still the last one there; returns the tables it changed.

    The names are pointed back to the versions from before, so no event and no fact is read. A run that stopped half
    way can be repeated.
    """
    return [t.name for t in (wh.report, wh.facts) if tables.take_back(spark, t, load=load)]
