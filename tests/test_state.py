"""Keyed state upserts: merging in batches equals taking the latest row over everything."""

import os

from pyspark.sql import functions as F

from shoplens.operators.users import snapshot_rows, user_snapshot_latest
from shoplens.plans import inputs
from shoplens.sinks import state


def test_two_batch_upsert_equals_latest_over_all_snapshots(spark, data_root, warehouse):
    d = os.path.join(data_root, "odd")  # repeated rows and same-day duplicates included
    users = inputs.users(spark, d)
    rows = snapshot_rows(users)
    root = state.state_table(warehouse, "users", rows.schema)
    state.upsert_latest(spark, rows.where(F.col("occurrence_date") < "20231215"), root)
    state.upsert_latest(spark, rows.where(F.col("occurrence_date") >= "20231215"), root)
    state.upsert_latest(spark, rows.where(F.col("occurrence_date") >= "20231215"), root)  # replay
    cols = user_snapshot_latest(users).columns
    got = sorted((tuple(r) for r in state.read_state(spark, root).collect()), key=repr)
    expected = sorted((tuple(r) for r in user_snapshot_latest(users).collect()), key=repr)
    assert got == expected
