"""Loading purchase facts into the partitioned fact table.

* full refresh: rebuild every date partition from all shards, retiring dates that vanished;
* incremental append: only dates after the stored high-water mark (strict, so late rows of
  a loaded date wait for a full refresh, a look-back merge, a backfill or a repair load);
* arrival append: add facts to dates that may be stored already;
* merge upsert: re-read the last `lookback_days` before the mark as well and merge on the
  four-column key with NULL-safe equality, rewriting only the touched dates;
* backfill: replace exactly the partitions of a date range, reading only its shards.

The mark is read from the published table, so it is never ahead of a date that was not fully written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.facts import enforce_fact_schema, purchase_facts
from shoplens.sinks import tables
from shoplens.sinks.tables import StoredTable
from shoplens.sources.events import read_events

DATE_COL = "event_date"
EPOCH = dt.date(1970, 1, 1)


def high_water_mark(spark: SparkSession, facts: StoredTable) -> dt.date | None:
    """Greatest stored event_date, from the catalog (no data file is opened).

    Facts without a date are stored too, for the checks to report; they have no say in the mark.
    """
    dates = [dt.date.fromisoformat(v) for v in tables.partition_values(spark, facts) if v != tables.NO_VALUE]
    return max(dates, default=None)


def newer_than(events: DataFrame, mark: dt.date, lookback_days: int = 0) -> DataFrame:
    """Raw rows dated strictly after `mark - lookback_days`.

    The test is on the raw yyyyMMdd text, so it reaches the Parquet scan (or the shard
    listing) and old shards are skipped.
    """
    since = (mark - dt.timedelta(days=lookback_days)).strftime("%Y%m%d")
    return events.where(F.col("event_date") > since)


def facts_of(events: DataFrame) -> DataFrame:
    return enforce_fact_schema(purchase_facts(events))


def load_full_refresh(spark: SparkSession, events: DataFrame, facts: StoredTable) -> None:
    """Rebuild the whole fact table; dates absent from the new rows disappear."""
    tables.store(facts_of(events), facts, retire=lambda value: True)


def load_incremental(spark: SparkSession, events: DataFrame, facts: StoredTable) -> None:
    """Append the facts of dates after the stored mark (1970-01-01 for an empty table)."""
    mark = high_water_mark(spark, facts) or EPOCH
    batch = facts_of(newer_than(events, mark)).where(F.col(DATE_COL) > F.lit(mark))
    tables.store(batch, facts)


def load_arrived(spark: SparkSession, events: DataFrame, facts: StoredTable) -> None:
    """Add the facts of newly arrived events, whatever their dates; nothing stored is read or replaced."""
    tables.store(facts_of(events), facts, append=True)


def load_new_shards(spark: SparkSession, source: str, facts: StoredTable) -> None:
    """Append the facts of the shards after the stored mark; no file of an older shard is opened."""
    mark = high_water_mark(spark, facts)
    start = (mark + dt.timedelta(days=1)).strftime("%Y%m%d") if mark else None
    load_incremental(spark, read_events(spark, source, start=start), facts)


def load_merge(spark: SparkSession, events: DataFrame, facts: StoredTable,
               lookback_days: int = 3) -> None:
    """Merge facts dated after (mark - lookback) on the four-column key.

    Stored rows whose key (NULL equal to NULL) matches any incoming row are replaced by
    the incoming rows; repeats inside the batch all stay. Only dates the batch touches are
    read (partition filter) and rewritten; a missing table gets a full build.
    """
    mark = high_water_mark(spark, facts)
    if mark is None:
        return load_full_refresh(spark, events, facts)
    since = mark - dt.timedelta(days=lookback_days)
    # the batch feeds three branches (touched dates, keys, new rows): keep it once
    batch = facts_of(newer_than(events, since)).where(F.col(DATE_COL) > F.lit(since)).persist()
    try:
        stored = tables.read(spark, facts).where(F.col(DATE_COL) > F.lit(since))
        touched = batch.select(DATE_COL).distinct()  # at most look-back plus new days
        stored_touched = stored.join(F.broadcast(touched), DATE_COL, "left_semi")
        keys = batch.select(*schemas.FACT_KEY).distinct()
        cond = [stored_touched[k].eqNullSafe(keys[k]) for k in schemas.FACT_KEY]
        kept = stored_touched.join(keys, cond, "left_anti")
        tables.store(kept.unionByName(batch), facts)
    finally:
        batch.unpersist()


def load_range(spark: SparkSession, events: DataFrame, facts: StoredTable, start: dt.date,
               end: dt.date) -> None:
    """Replace exactly the partitions dated in [start, end] with the facts of those dates.

    `events` should already be restricted to the range's shards (see read_events); the date
    test here keeps the result exact either way.
    """
    batch = facts_of(events).where(F.col(DATE_COL).between(F.lit(start), F.lit(end)))
    tables.store(batch, facts, retire=lambda v: v != tables.NO_VALUE and start <= dt.date.fromisoformat(v) <= end)


def stored_facts(spark: SparkSession, facts: StoredTable) -> DataFrame:
    """The stored fact table with its declared schema and column order."""
    return tables.read(spark, facts)
