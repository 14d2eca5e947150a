"""Streaming jobs over small arrival files the tests write, against the batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.facts import purchase_facts
from shoplens.operators.report import monthly_report
from shoplens.operators.sessions import inactivity_sessions
from shoplens.sinks import tables
from shoplens.streaming import jobs
from tests.fixtures import HAND, event_row

T0 = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)


def _arrivals(spark, folder, batches):
    """Write each batch of event rows as its own arrival file, in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RAW_EVENT).coalesce(1).write.parquet(f"{folder}/arrival-{i:04d}")
    return f"{folder}/arrival-*/*.parquet"


def _hand_batches():
    rows = [event_row(*r, ingested_at=T0 + dt.timedelta(hours=i)) for i, r in enumerate(HAND)]
    late_copy = dict(rows[0], ingested_at=T0 + dt.timedelta(days=2))  # re-delivered later
    return [rows[:4], rows[4:8], rows[8:] + [late_copy]]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_stream_equals_batch_facts_and_survives_restart(spark, workdir):
    glob = _arrivals(spark, f"{workdir}/in", _hand_batches())
    sink, ckpt = f"{workdir}/facts", f"{workdir}/ckpt"
    jobs.start_fact_stream(jobs.read_event_stream(spark, glob, 1), sink, ckpt).awaitTermination()
    # a restart with nothing new adds nothing
    jobs.start_fact_stream(jobs.read_event_stream(spark, glob, 1), sink, ckpt).awaitTermination()
    batch = purchase_facts(spark.read.schema(schemas.RAW_EVENT).parquet(glob))
    assert _sorted(jobs.read_fact_sink(spark, sink)) == _sorted(batch)


def test_report_stream_equals_batch_report(spark, workdir, warehouse):
    glob = _arrivals(spark, f"{workdir}/in", _hand_batches())
    jobs.start_report_stream(jobs.read_event_stream(spark, glob, 1), warehouse.report,
                             f"{workdir}/ckpt").awaitTermination()
    batch = monthly_report(purchase_facts(spark.read.schema(schemas.RAW_EVENT).parquet(glob)))
    assert _sorted(tables.read(spark, warehouse.report)) == _sorted(batch)


def test_dedup_stream_keeps_first_arrival(spark, workdir, warehouse):
    batches = _hand_batches()
    # made-up copies inside one batch, the first arrival in the middle
    batches[1] += [dict(batches[1][0], ingested_at=T0 + dt.timedelta(hours=h)) for h in (9, 1, 5)]
    glob = _arrivals(spark, f"{workdir}/in", batches)
    jobs.start_dedup_stream(jobs.read_event_stream(spark, glob, 1), jobs.first_arrival_table(warehouse),
                            f"{workdir}/ckpt").awaitTermination()
    out = jobs.read_first_arrivals(spark, jobs.first_arrival_table(warehouse))
    assert out.count() == len(HAND)
    first = {r.event_timestamp: r.ingested_at for r in out.collect()}
    assert first[1] == T0.replace(tzinfo=None)
    assert first[5] == (T0 + dt.timedelta(hours=1)).replace(tzinfo=None)


def test_hourly_stream_counts_purchases_despite_a_fast_clock(spark, workdir, warehouse):
    def purchase(event_hours, arrival_hours, value=1.0):
        at = T0 + dt.timedelta(hours=event_hours)
        return event_row(int(at.timestamp()) * 1_000_000, "20201201", "purchase", "d", None, None, value, [1],
                         ingested_at=T0 + dt.timedelta(hours=arrival_hours))

    # made-up purchases; the clock of the second one's device runs 100 hours ahead
    batches = [[purchase(0, 0), purchase(100, 0)], [purchase(0, 1), purchase(1, 2)], [purchase(0, 49, None)],
               [purchase(1, 51), purchase(49, 50)], [purchase(400, 500)]]
    glob = _arrivals(spark, f"{workdir}/in", batches)
    for _ in range(2):  # a restart with nothing new adds nothing
        jobs.start_hourly_stream(jobs.read_event_stream(spark, glob, 1), jobs.hourly_table(warehouse),
                                 f"{workdir}/ckpt").awaitTermination()
    rows = {(r.window_start - T0.replace(tzinfo=None)) // dt.timedelta(hours=1): (r.purchases, r.value_usd)
            for r in jobs.read_closed_hours(spark, jobs.hourly_table(warehouse)).collect()}
    assert rows == {0: (3, 2.0), 1: (1, 1.0), 49: (1, 1.0), 100: (1, 1.0)}


def test_session_stream_with_late_rows_equals_batch(spark, workdir, warehouse):
    gap = 1_800_000_000
    base = 10**15
    # made-up device activity; the third batch fills the gap between two earlier sessions
    b1 = [event_row(base + k * gap // 2, "20240101", "page_view", "d1", None, None, None, None) for k in range(3)]
    b2 = [event_row(base + 10 * gap, "20240101", "purchase", "d1", None, None, 1.0, [1]),
          event_row(base, "20240101", "page_view", "d2", None, None, None, None)]
    b3 = [event_row(base + k * gap, "20240101", "page_view", "d1", None, None, None, None) for k in range(2, 10)]
    glob = _arrivals(spark, f"{workdir}/in", [b1, b2, b3])
    jobs.start_session_stream(jobs.read_event_stream(spark, glob, 1), jobs.session_table(warehouse),
                              f"{workdir}/ckpt").awaitTermination()
    got = _sorted(jobs.read_sessions(spark, jobs.session_table(warehouse)))
    expected = _sorted(inactivity_sessions(spark.read.schema(schemas.RAW_EVENT).parquet(glob)))
    assert got == expected and len(got) == 2


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_late_routing(spark, workdir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _route_late_rows(spark, workdir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _route_late_rows(spark, workdir):
    close = dt.datetime(2024, 1, 2, 8, tzinfo=dt.timezone.utc)  # 20240101 closes at local midnight
    rows = [event_row(1, "20240101", "purchase", "a", None, None, 1.0, [1],
                      ingested_at=close + dt.timedelta(hours=72)),
            event_row(2, "20240101", "purchase", "a", None, None, 1.0, [1],
                      ingested_at=close + dt.timedelta(hours=72, seconds=1)),
            event_row(3, "20240101", "purchase", "a", None, None, 1.0, [1],
                      ingested_at=close + dt.timedelta(hours=100, minutes=59))]
    glob = _arrivals(spark, f"{workdir}/in", [rows])
    for q in jobs.start_late_routing(jobs.read_event_stream(spark, glob), f"{workdir}/q", f"{workdir}/f",
                                     f"{workdir}/ckpt"):
        q.awaitTermination()
    late = {r.event_timestamp: r.hours_late for r in spark.read.parquet(f"{workdir}/q").collect()}
    assert late == {2: 72, 3: 100}
    assert [r.event_timestamp for r in jobs.read_fact_sink(spark, f"{workdir}/f").collect()] == [1]
