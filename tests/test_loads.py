import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sinks import loads, tables
from shoplens.sinks.fs import FileSystem
from tests.fixtures import EXPECTED_TOTAL_ITEMS, HAND, event_row, events_df


def _rows(spark, facts):
    return sorted((r.event_timestamp, r.event_value_in_usd) for r in loads.stored_facts(spark, facts).collect())


def _files(spark, facts, date):
    return tables.loads_per_value(spark, facts)[date]


def test_missing_or_empty_target_loads_everything(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark), facts)
    assert len(_rows(spark, facts)) == 7


def test_incremental_appends_only_new_dates_and_leaves_old_files(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark, HAND[:7]), facts)
    assert len(_rows(spark, facts)) == 4
    before = _files(spark, facts, "2020-11-30")
    loads.load_incremental(spark, events_df(spark), facts)
    assert len(_rows(spark, facts)) == 7
    assert _files(spark, facts, "2020-11-30") == before
    loads.load_incremental(spark, events_df(spark), facts)  # no new input: nothing changes
    assert len(_rows(spark, facts)) == 7


def test_strict_mark_skips_late_rows_until_a_full_refresh(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark), facts)
    late = list(HAND) + [(11, "20201202", "purchase", "u9", "cpc", 200, 1.0, [1])]
    loads.load_incremental(spark, events_df(spark, late), facts)
    assert len(_rows(spark, facts)) == 7
    loads.load_full_refresh(spark, events_df(spark, late), facts)
    assert len(_rows(spark, facts)) == 8


def test_merge_replaces_rows_with_a_null_session_key(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark), facts)
    changed = [r if r[0] != 2 else (2, "20201130", "purchase", "u2", "organic", None, 4.0, [2, None])
               for r in HAND]
    loads.load_merge(spark, events_df(spark, changed), facts, lookback_days=5)
    rows = _rows(spark, facts)
    assert len(rows) == 7 and (2, 4.0) in rows
    loads.load_merge(spark, events_df(spark, changed), facts, lookback_days=5)  # re-run: same rows
    assert _rows(spark, facts) == rows


def test_merge_touches_only_partitions_of_the_batch(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark), facts)
    before = _files(spark, facts, "2020-11-30")
    loads.load_merge(spark, events_df(spark), facts, lookback_days=1)
    assert _files(spark, facts, "2020-11-30") == before
    assert len(_rows(spark, facts)) == 7


def test_duplicates_in_one_batch_all_load(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark, [HAND[0]] + list(HAND)), facts)
    assert len(_rows(spark, facts)) == 8


def test_full_refresh_removes_vanished_dates(spark, warehouse):
    facts = warehouse.facts
    loads.load_full_refresh(spark, events_df(spark), facts)
    loads.load_full_refresh(spark, events_df(spark, [r for r in HAND if r[1] != "20201130"]), facts)
    rows = loads.stored_facts(spark, facts)
    assert rows.count() == 5
    assert rows.where(F.col("event_date") == dt.date(2020, 11, 30)).count() == 0


def test_range_backfill_replaces_exactly_the_range(spark, warehouse):
    facts = warehouse.facts
    loads.load_full_refresh(spark, events_df(spark), facts)
    edited = [r for r in HAND if r[0] != 5] + [(12, "20201201", "purchase", "u8", "cpc", 300, 2.0, [1])]
    before_other = _files(spark, facts, "2020-11-30")
    loads.load_range(spark, events_df(spark, edited), facts, dt.date(2020, 12, 1), dt.date(2020, 12, 1))
    ts = [t for t, _ in _rows(spark, facts)]
    assert 5 not in ts and 12 in ts and len(ts) == 7
    assert _files(spark, facts, "2020-11-30") == before_other


def test_a_load_that_dies_before_publishing_changes_nothing(spark, warehouse):
    facts = warehouse.facts
    loads.load_incremental(spark, events_df(spark, HAND[:7]), facts)
    before = _rows(spark, facts)
    tables.write_version(loads.facts_of(events_df(spark)), facts)
    assert _rows(spark, facts) == before
    assert loads.high_water_mark(spark, facts) == dt.date(2020, 12, 1)
    loads.load_incremental(spark, events_df(spark), facts)
    assert len(_rows(spark, facts)) == 7


def test_readers_keep_their_version_and_sql_never_misses_the_table(spark, warehouse):
    facts = warehouse.facts
    in_sql = lambda: spark.sql(f"SELECT count(*) FROM {facts.name}").first()[0]
    loads.load_full_refresh(spark, events_df(spark), facts)
    early = loads.stored_facts(spark, facts)
    version = tables.write_version(loads.facts_of(events_df(spark, HAND[:3])), facts, retire=lambda v: True)
    assert len(_rows(spark, facts)) == in_sql() == 7  # between writing and publishing
    tables.publish(spark, facts, version)
    assert len(_rows(spark, facts)) == in_sql() == 2 and early.count() == 7


def test_a_second_load_at_the_same_time_fails(spark, warehouse):
    facts = warehouse.facts
    version = tables.write_version(loads.facts_of(events_df(spark, HAND[:3])), facts)
    loads.load_full_refresh(spark, events_df(spark), facts)
    with pytest.raises(RuntimeError, match="at the same time"):
        tables.publish(spark, facts, version)
    assert len(_rows(spark, facts)) == 7


def test_arrived_events_join_their_dates(spark, warehouse):
    facts = warehouse.facts
    for rows in (HAND[:2], HAND[2:], HAND[:1]):
        loads.load_arrived(spark, events_df(spark, rows), facts)
    assert len(_rows(spark, facts)) == 8 and len(_files(spark, facts, "2020-11-30")) == 2


def test_a_load_is_taken_back_once(spark, warehouse):
    facts = warehouse.facts
    tables.store(loads.facts_of(events_df(spark, HAND[:3])), facts, load="first")
    before = _rows(spark, facts)
    tables.store(loads.facts_of(events_df(spark)), facts, load="second")
    assert tables.take_back(spark, facts, load="second") and _rows(spark, facts) == before
    assert not tables.take_back(spark, facts, load="second") and _rows(spark, facts) == before


def test_facts_without_a_date_do_not_stop_later_loads(spark, warehouse):
    facts = warehouse.facts
    undated = loads.facts_of(events_df(spark, HAND[:3])).withColumn("event_date", F.lit(None).cast("date"))
    tables.store(undated, facts)
    assert loads.high_water_mark(spark, facts) is None
    loads.load_incremental(spark, events_df(spark), facts)
    assert len(_rows(spark, facts)) == 9


def test_declared_schema_and_order_survive_the_round_trip(spark, warehouse):
    from shoplens import schemas

    facts = warehouse.facts
    loads.load_full_refresh(spark, events_df(spark), facts)
    stored = loads.stored_facts(spark, facts)
    assert stored.schema.simpleString() == schemas.FACT.simpleString()
    assert spark.catalog.tableExists(facts.name)


def test_odd_rows_null_session_and_value_load(spark, warehouse):
    facts = warehouse.facts
    rows = [event_row(1, "20240101", "purchase", "a", None, None, None, None),
            event_row(1, "20240101", "purchase", "a", None, None, None, None)]
    from shoplens import schemas

    loads.load_incremental(spark, spark.createDataFrame(rows, schemas.RAW_EVENT), facts)
    assert len(_rows(spark, facts)) == 2


def test_new_shards_are_loaded_without_opening_old_ones(spark, workdir, warehouse):
    def deliver(date):
        rows = [event_row(*r) for r in HAND if r[1] == date]
        spark.createDataFrame(rows, schemas.RAW_EVENT).write.parquet(f"{workdir}/export/events_{date}")

    deliver("20201130")
    deliver("20201201")
    loads.load_new_shards(spark, f"{workdir}/export", warehouse.facts)
    # made up for the test: a file in an old shard that can't be read
    spark.createDataFrame([("no Parquet file",)], "value string").write.text(f"{workdir}/broken")
    fs = FileSystem(spark, workdir)
    text = next(n for n in fs.list_names(f"{workdir}/broken") if n.endswith(".txt"))
    fs.rename(f"{workdir}/broken/{text}", f"{workdir}/export/events_20201130/part-broken.parquet")
    deliver("20201202")
    loads.load_new_shards(spark, f"{workdir}/export", warehouse.facts)
    loaded = sorted(r.event_timestamp for r in loads.stored_facts(spark, warehouse.facts).collect())
    assert loaded == sorted(EXPECTED_TOTAL_ITEMS)
