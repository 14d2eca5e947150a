"""Repair loads, compaction and undo on small hand-built events."""

import datetime as dt

from shoplens import schemas
from shoplens.plans.refresh import stored_report
from shoplens.sinks import loads, repair, tables
from tests.fixtures import HAND, event_row

T0 = dt.datetime(2020, 12, 5, tzinfo=dt.timezone.utc)


def arrived(spark, rows, hours=0):
    return spark.createDataFrame([event_row(*r, ingested_at=T0 + dt.timedelta(hours=hours)) for r in rows], schemas.RAW_EVENT)


def stored(spark, wh):
    return sorted(r.event_timestamp for r in loads.stored_facts(spark, wh.facts).collect())


def states(log):
    return {str(r.event_date): (r.shard_state, r.facts_before, r.facts_after) for r in log.collect()}


def test_only_shards_with_new_rows_are_loaded_again(spark, warehouse):
    first = arrived(spark, HAND[:7])
    assert states(repair.load_changed_shards(spark, first, warehouse)) == {"2020-11-30": ("new", 0, 2), "2020-12-01": ("new", 0, 2)}
    before = tables.loads_per_value(spark, warehouse.facts)
    # made up for the test: a late purchase for the second shard, and a new shard
    late = arrived(spark, [(11, "20201201", "purchase", "u9", "cpc", 9, 1.0, [1]), *HAND[7:]], 24)
    expected = {"2020-11-30": ("unchanged", 2, 2), "2020-12-01": ("changed", 2, 3), "2020-12-02": ("new", 0, 3)}
    assert states(repair.load_changed_shards(spark, first.unionByName(late), warehouse)) == expected
    after = tables.loads_per_value(spark, warehouse.facts)
    assert after["2020-11-30"] == before["2020-11-30"] and after["2020-12-01"] != before["2020-12-01"]
    assert stored(spark, warehouse) == [1, 2, 5, 6, 8, 9, 10, 11]
    again = states(repair.load_changed_shards(spark, first.unionByName(late), warehouse))
    assert {s for s, _, _ in again.values()} == {"unchanged"} and tables.loads_per_value(spark, warehouse.facts) == after


def test_the_log_survives_other_loads_and_is_published_with_the_facts(spark, warehouse):
    events = arrived(spark, HAND)
    repair.load_changed_shards(spark, events, warehouse)
    loads.load_range(spark, events, warehouse.facts, dt.date(2020, 12, 1), dt.date(2020, 12, 1))
    assert repair.shard_log(spark, warehouse).count() == 3
    tables.write_version(repair.shard_log(spark, warehouse).limit(0), warehouse.shard_log)  # a run that died half way
    assert repair.shard_log(spark, warehouse).count() == 3


def test_a_shard_without_purchases_left_is_emptied(spark, warehouse):
    repair.load_changed_shards(spark, arrived(spark, HAND), warehouse)
    # made up for the test: the shard was delivered anew without its purchases
    rest = arrived(spark, [r for r in HAND if r[1] != "20201202"] + [(12, "20201202", "page_view", "u1", "cpc", 1, None, [])], 5)
    repair.load_changed_shards(spark, rest, warehouse)
    assert stored(spark, warehouse) == [1, 2, 5, 6]


def test_small_files_are_packed_once(spark, warehouse):
    for rows in (HAND[:2], HAND[2:6], HAND[:1], HAND[7:]):
        loads.load_arrived(spark, arrived(spark, rows), warehouse.facts)
    rows, before = stored(spark, warehouse), tables.loads_per_value(spark, warehouse.facts)
    assert repair.compact(spark, warehouse.facts) == 1
    after = tables.loads_per_value(spark, warehouse.facts)
    assert stored(spark, warehouse) == rows and len(after["2020-11-30"]) == 1 and after["2020-12-02"] == before["2020-12-02"]
    assert tables.with_files(spark, warehouse.facts).select("event_date", "file_path").distinct().count() == 3
    assert repair.compact(spark, warehouse.facts) == 0


def test_undo_returns_both_tables_and_can_be_repeated(spark, warehouse):
    repair.load_all(spark, arrived(spark, HAND[:7]), warehouse, "good")
    facts, report = stored(spark, warehouse), sorted(map(str, stored_report(spark, warehouse).collect()))
    repair.load_all(spark, arrived(spark, HAND), warehouse, "bad")
    tables.take_back(spark, warehouse.report, load="bad")  # an undo that stopped after the report
    assert repair.undo_load(spark, warehouse, "bad") == [warehouse.facts.name]
    assert (stored(spark, warehouse), sorted(map(str, stored_report(spark, warehouse).collect()))) == (facts, report)
    assert repair.undo_load(spark, warehouse, "bad") == []
