"""Abandoned carts between the batches of a stream; the shoppers are made up for the test."""

import datetime as dt

from shoplens import schemas
from shoplens.streaming import carts, jobs
from tests.fixtures import event_row

HOUR = 3_600_000_000
START = 1_700_000_000_000_000


def _event(name, device, session, hours, arrives=None, items=None):
    at = START + int(hours * HOUR)
    row = event_row(at, "20231114", name, device, "organic", session, None, items,
                    ingested_at=dt.datetime.fromtimestamp((START + int((arrives or hours) * HOUR)) / 1e6, dt.timezone.utc))
    return row


def test_carts_fall_due_and_are_withdrawn(spark, workdir, warehouse):
    batches = [
        [_event("add_to_cart", "a", 1, 0, items=[1, 1]), _event("add_to_cart", "b", 1, 1, items=[1]),
         _event("add_to_cart", "c", 1, 2), _event("add_to_cart", None, 1, 2, items=[1]),
         _event("add_to_cart", "d", None, 2, items=[1]), _event("purchase", "a", 1, -1)],
        [_event("purchase", "b", None, 25), _event("page_view", "e", 1, 30)],  # exactly 24 hours later is in time
        [_event("purchase", "c", 9, 3, arrives=40), _event("add_to_cart", "a", 1, 35, arrives=41, items=[1])],
        [_event("page_view", "e", 1, 90), _event("purchase", "a", 2, 59.01, arrives=89)],  # a moment too late
    ]
    table, seen = carts.activity_table(warehouse), []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RAW_EVENT).write.parquet(f"{workdir}/in/arrival-{i}")
        stream = jobs.read_event_stream(spark, f"{workdir}/in/arrival-*/*.parquet")
        carts.start_cart_stream(stream, table, f"{workdir}/progress").awaitTermination()
        seen.append({r.user_pseudo_id: ((r.cart_time - START) // HOUR, r.item_ids)
                     for r in carts.read_abandoned_carts(spark, table).collect()})
    assert seen == [{}, {"a": (0, ["SKU-0", "SKU-1"]), "c": (2, [])}, {}, {"a": (35, ["SKU-0", "SKU-1"])}]
