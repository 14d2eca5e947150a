"""Reading a folder of daily shards, whole or by date range."""

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sources import preview, read_events, shard_paths
from shoplens.sinks import tables
from tests.fixtures import HAND, events_df


def _write_shards(spark, root):
    ev = events_df(spark)
    for d in sorted({r[1] for r in HAND}):
        ev.where(F.col("event_date") == d).coalesce(1).write.parquet(f"{root}/events_{d}")
    ev.limit(1).write.parquet(f"{root}/not_a_shard")  # ignored: wrong folder name


def test_all_shards_read_as_one_relation(spark, workdir):
    root = f"{workdir}/export"
    _write_shards(spark, root)
    assert read_events(spark, root).count() == len(HAND)


def test_range_lists_only_the_shards_inside_it(spark, workdir):
    root = f"{workdir}/export"
    _write_shards(spark, root)
    paths = shard_paths(spark, root, start="20201201", end="20201201")
    assert [p.rsplit("/", 1)[1] for p in paths] == ["events_20201201"]
    df = read_events(spark, root, start="20201201", end="20201202")
    assert sorted({r.event_date for r in df.collect()}) == ["20201201", "20201202"]
    files = df.inputFiles()
    assert files and all("events_20201130" not in f for f in files)


def test_extra_fields_are_ignored_and_missing_table_reads_empty(spark, workdir, warehouse):
    root = f"{workdir}/wide"
    events_df(spark).withColumn("extra", F.lit(1)).write.parquet(root)
    df = read_events(spark, root, schemas.FACT_SOURCE)
    assert df.columns == schemas.FACT_SOURCE.names and df.count() == len(HAND)
    absent = tables.read(spark, warehouse.facts)
    assert absent.count() == 0 and absent.columns == schemas.FACT.names


def test_preview_returns_five_source_rows(spark):
    rows = preview(events_df(spark)).collect()
    assert len(rows) == 5
