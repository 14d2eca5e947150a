"""Streaming jobs over arriving raw events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.functions import MONEY
from shoplens.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, PROPERTY_UTC_OFFSET_HOURS
from shoplens.operators.facts import PURCHASE, enforce_fact_schema, event_key, kept_purchases, purchase_facts
from shoplens.operators.report import monthly_report
from shoplens.operators.sequence import HOUR_MICROS, number_flags, with_reach
from shoplens.sinks import tables
from shoplens.sinks.tables import StoredTable
from shoplens.sinks.warehouse import Warehouse


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving export files as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(schemas.RAW_EVENT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


# purchase facts ---------------------------------------------------------------------------

def start_fact_stream(events: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append purchase facts to a Parquet sink partitioned by event_date.

    The file sink records each batch's files in its metadata log only after they are
    complete, and the checkpoint records source progress: a restart re-runs exactly the
    unfinished batch, and readers of the sink never see files of an uncommitted batch.
    Late rows are just rows of an older date: they land in that date's partition.
    """
    facts = enforce_fact_schema(purchase_facts(events))
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("event_date"))
    return _trigger(writer, available_now).start(sink)


def read_fact_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed facts of the sink (through its metadata log), in declared column order."""
    return spark.read.schema(schemas.FACT).parquet(sink).select(*schemas.FACT_COLUMNS)


# monthly report -----------------------------------------------------------------------------

def start_report_stream(events: DataFrame, report_table: StoredTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the stored monthly report current as events arrive (late rows included).

    The aggregation state holds one row per (month, medium) with exact decimal sums;
    each batch replaces the small stored report with the complete current result through
    one step, so a replayed batch rewrites the same report.
    """
    report = monthly_report(purchase_facts(events))

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.store(batch, report_table)

    writer = (report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now).start()


# hourly purchases with a lateness limit ---------------------------------------------------

PART = "part"
OPEN = "open"
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("purchases", T.LongType()),
    T.StructField("value_exact", T.DecimalType(38, 12)), T.StructField(PART, T.StringType())])


def hourly_sums(events: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """Purchases and their exact value per UTC hour, of rows that arrived in time.

    A row counts if it arrived at most `allowed_hours` after the end of its hour.
    """
    hour = F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_HOUR))
    last_arrival = (hour + 1 + allowed_hours) * F.lit(MICROS_PER_HOUR)
    return (kept_purchases(events).where(F.unix_micros("ingested_at") <= last_arrival)
            .groupBy(F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.col("event_value_in_usd").cast(MONEY)).alias("value_exact")))


def hourly_table(wh: Warehouse) -> StoredTable:
    return wh.table("gold", "hourly_purchases", HOURLY, PART, ("window_start",), comment="Purchases per UTC hour, open and closed")


def start_hourly_stream(events: DataFrame, table: StoredTable, checkpoint: str, allowed_hours: int = 48,
                        available_now: bool = True) -> StreamingQuery:
    """Sum purchases per hour and close each hour once no row that counts can still arrive.

    Arrival times alone close hours, never event times, so a device whose clock runs ahead closes
    nothing early. The sums of open hours (some days of them) are replaced with every batch; closed hours
    are written once. Both are published together with the number of the batch, so a replayed batch is skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.notes(spark, table).get("batch") == str(batch_id):
            return
        latest = batch.agg(F.max(F.unix_micros("ingested_at"))).collect()[0][0]  # one number per batch
        if latest is None:
            return  # rows without an arrival time never count
        sums = hourly_sums(batch, allowed_hours)
        sums = sums.unionByName(tables.read(spark, table).where(F.col(PART) == OPEN).drop(PART))
        end = F.unix_micros("window_start") + F.lit((1 + allowed_hours) * MICROS_PER_HOUR)
        out = _added_up(sums).withColumn(PART, F.when(end < latest, f"closed-{batch_id}").otherwise(OPEN))
        tables.store(out, table, retire=lambda part: part == OPEN, batch=str(batch_id))

    used = events.select("event_name", F.struct("traffic_source.medium").alias("traffic_source"), "event_timestamp",
                         "event_value_in_usd", "ingested_at")
    writer = used.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("window_start").agg(F.sum("purchases").alias("purchases"),
                                            F.sum("value_exact").alias("value_exact"))


def read_closed_hours(spark: SparkSession, table: StoredTable) -> DataFrame:
    """Purchases and value of every closed hour.

    If a file was delivered so late that its hour had been closed, its rows are added here.
    """
    closed = tables.read(spark, table).where(F.col(PART) != OPEN)
    return _added_up(closed).select("window_start", "purchases",
                                    F.round("value_exact", 2).cast("double").alias("value_usd"))


# de-duplication of re-delivered events ---------------------------------------------------

DEDUP_OUTPUT = ["event_date", "event_timestamp", "event_name", "user_pseudo_id",
                "event_bundle_sequence_id", "ingested_at"]
EVENT_KEY = "event_key"
NO_ARRIVAL = "0000-00-00"  # stands for the day of rows without an arrival time
FIRST_ARRIVAL = T.StructType(
    [schemas.RAW_EVENT[c] for c in DEDUP_OUTPUT]
    + [T.StructField(EVENT_KEY, T.BinaryType()), T.StructField(PART, T.StringType())])


def with_event_key(events: DataFrame) -> DataFrame:
    """The output columns and the key that copies of an event share."""
    return events.select(event_key(events).alias(EVENT_KEY), *DEDUP_OUTPUT)


def first_arrivals(keyed: DataFrame) -> DataFrame:
    """One row per event key, with its smallest arrival time."""
    return keyed.groupBy(EVENT_KEY).agg(*[F.any_value(c).alias(c) for c in DEDUP_OUTPUT if c != "ingested_at"],
                                        F.min("ingested_at").alias("ingested_at"))


def first_arrival_table(wh: Warehouse) -> StoredTable:
    return wh.table("silver", "first_arrivals", FIRST_ARRIVAL, PART, comment="Each event once, as it first arrived")


def start_dedup_stream(events: DataFrame, table: StoredTable, checkpoint: str, horizon_days: int = 3,
                       available_now: bool = True) -> StreamingQuery:
    """Append each event's first arrival; copies differ only in ingested_at.

    Inside a batch the smallest arrival time wins, in whatever order rows are read. Against earlier
    batches only keys that arrived in the `horizon_days` before the batch are compared, so the work follows
    the arrival rate, not history. A replayed batch is skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.notes(spark, table).get("batch") == str(batch_id):
            return
        batch = batch.persist()  # read for its earliest arrival and for its events
        try:
            new = first_arrivals(batch)
            earliest = batch.agg(F.min(F.unix_micros("ingested_at"))).collect()[0][0]  # one number per batch
            known = tables.read(spark, table)
            if earliest is not None:
                since = dt.date(1970, 1, 1) + dt.timedelta(microseconds=earliest, days=-horizon_days)
                known = known.where((F.col(PART) >= str(since)) | F.col(PART).startswith(NO_ARRIVAL))
            new = new.join(known.select(EVENT_KEY), EVENT_KEY, "left_anti")
            day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(MICROS_PER_DAY)).cast("int"))
            part = F.concat(F.coalesce(day.cast("string"), F.lit(NO_ARRIVAL)), F.lit(f".{batch_id}"))
            tables.store(new.withColumn(PART, part), table, batch=str(batch_id))
        finally:
            batch.unpersist()

    writer = with_event_key(events).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_first_arrivals(spark: SparkSession, table: StoredTable) -> DataFrame:
    return tables.read(spark, table).select(*DEDUP_OUTPUT)


# lateness routing ---------------------------------------------------------------------------

def hours_after_close(late_hours: int = 72):
    """(hours_late, is_late): the shard date closes at the next local midnight (UTC-8)."""
    close = (F.unix_date(F.to_date("event_date", "yyyyMMdd")).cast("long") + 1) * F.lit(24 * MICROS_PER_HOUR) \
        - F.lit(PROPERTY_UTC_OFFSET_HOURS * MICROS_PER_HOUR)
    delta = F.unix_micros("ingested_at") - close
    return F.floor(delta / F.lit(MICROS_PER_HOUR)).cast("long"), delta > late_hours * MICROS_PER_HOUR


def late_rows(events: DataFrame, late_hours: int = 72) -> DataFrame:
    hours, late = hours_after_close(late_hours)
    return events.where(late).select("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                                     "ingested_at", hours.alias("hours_late"))


def on_time_rows(events: DataFrame, late_hours: int = 72) -> DataFrame:
    _, late = hours_after_close(late_hours)
    return events.where(~F.coalesce(late, F.lit(False)))


def start_late_routing(events: DataFrame, quarantine: str, facts_sink: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Late rows to the quarantine sink, the rest on to the purchase fact sink.

    Two file-sink queries over the same source, each exactly-once with its own progress.
    """
    q1 = _trigger(late_rows(events).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/quarantine"), available_now).start(quarantine)
    q2 = start_fact_stream(on_time_rows(events), facts_sink, f"{checkpoint}/facts", available_now)
    return [q1, q2]


# sessions with late rows ------------------------------------------------------------------

END_DAY = "end_day"
STORED_SESSION = T.StructType(
    [T.StructField("user_pseudo_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("session_start", "session_end", "events", "purchases")]
    + [T.StructField(END_DAY, T.StringType())])


def merge_sessions(intervals: DataFrame, gap_micros: int,
                   bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Merge per-device intervals (start, end, events, purchases) closer than the gap.

    Sessions are maximal runs with gaps <= gap_micros, so adding events can only extend
    or join sessions; merging intervals by the same rule is exact. An interval starts a new
    session when it begins more than the gap after the furthest end of all earlier
    intervals; that running maximum and the session numbering use the two-level ordering
    of `sequence`, so a device with a large share of a batch is spread over time buckets.
    """
    order = ["session_start", "session_end"]
    keys = ["user_pseudo_id"]
    bucket = F.floor(F.col("session_start") / F.lit(bucket_micros))
    reached = with_reach(intervals, keys, order, "session_end", bucket)
    flagged = reached.withColumn("_new", F.when(
        F.col("_reach").isNull() | (F.col("session_start") - F.col("_reach") > gap_micros), 1).otherwise(0))
    numbered = number_flags(flagged, keys, order, "_new")
    return numbered.groupBy("user_pseudo_id", "_n").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("_n")


def _end_day(col: str = "session_end"):
    return F.date_from_unix_date(F.floor(F.col(col) / F.lit(86_400_000_000)).cast("int")).cast("string")


def session_table(wh: Warehouse) -> StoredTable:
    return wh.table("silver", "sessions", STORED_SESSION, END_DAY, ("user_pseudo_id", "session_start"),
                    comment="Inactivity sessions per device")


def start_session_stream(events: DataFrame, table: StoredTable, checkpoint: str,
                         gap_micros: int = 1_800_000_000, available_now: bool = True) -> StreamingQuery:
    """Maintain final inactivity sessions per device, late rows included.

    The session table is partitioned by the UTC day a session ends. An event at time t
    can only join sessions ending at or after t - gap, and sessions ending earlier can
    never touch the merged result, so a batch reads and replaces only the partitions from
    the day of (earliest event - gap) onward: the last day or two in normal operation, more
    only for a late row. Merging is exact (see merge_sessions). The batch's number
    is published with its result, so a batch replayed after a restart is skipped.
    """
    rows = (events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("user_pseudo_id", F.col("event_timestamp").alias("session_start"),
                    F.col("event_timestamp").alias("session_end"), F.lit(1).cast("long").alias("events"),
                    (F.col("event_name") == PURCHASE).cast("long").alias("purchases")))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.notes(spark, table).get("batch") == str(batch_id):
            return  # this batch was applied before a restart
        earliest = batch.agg(F.min("session_start")).collect()[0][0]  # one scalar per batch
        if earliest is None:
            return
        first_day = str(dt.date(1970, 1, 1) + dt.timedelta(microseconds=earliest - gap_micros))
        stored = tables.read(spark, table).where(F.col(END_DAY) >= first_day).select(*batch.columns)
        merged = batch.unionByName(stored)
        out = merge_sessions(merged, gap_micros).withColumn(END_DAY, _end_day())
        tables.store(out, table, retire=lambda day: day >= first_day, batch=str(batch_id))

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_sessions(spark: SparkSession, table: StoredTable) -> DataFrame:
    """Stored sessions with their index per device (1, 2, ... in time order)."""
    s = tables.read(spark, table)
    w = Window.partitionBy("user_pseudo_id").orderBy("session_start")
    return s.select("user_pseudo_id", F.row_number().over(w).cast("long").alias("session_index"),
                    "session_start", "session_end", "events", "purchases")
