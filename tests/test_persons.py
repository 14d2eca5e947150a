"""Customer profiles of a few made-up shoppers."""

import datetime as dt

from shoplens import schemas
from shoplens.operators.persons import customer_profiles
from tests.fixtures import event_row


def _snapshot(device, day, allowed):
    row = {f.name: None for f in schemas.USER_SNAPSHOT.fields}
    return row | {"user_pseudo_id": device, "occurrence_date": day,
                  "privacy_info": {"is_limited_ad_tracking": None, "is_ads_personalization_allowed": allowed}}


def test_profiles_join_devices_and_respect_a_refusal(spark):
    buy = event_row(1, "20240105", "purchase", "phone", "organic", 1, 10.0, [1])
    again = dict(buy, ingested_at=dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc))  # the same event, delivered twice
    rows = [buy, again, dict(event_row(2, "20240107", "purchase", "laptop", "organic", 2, 2.5, [1]), user_id="c2"),
            dict(event_row(3, "20240108", "page_view", "phone", None, 3, None, None), user_id="c2"),
            dict(event_row(4, "20240108", "page_view", "phone", None, 3, None, None), user_id="c1"),
            event_row(5, "20240108", "page_view", "guest", None, 3, None, None),
            event_row(6, "20240108", "purchase", None, None, 3, 7.0, None)]
    users = [_snapshot("phone", "20240101", "No"), _snapshot("phone", "20240109", "Yes"),
             _snapshot("laptop", "20240109", "Yes"), _snapshot("laptop", "20240109", "No"), _snapshot("laptop", "20240109", None),
             _snapshot("tablet", "20240109", "Yes"), _snapshot("tablet", "20240108", "No"), _snapshot("watch", "20240109", "yes")]
    got = {tuple(r) for r in customer_profiles(spark.createDataFrame(rows, schemas.RAW_EVENT),
                                               spark.createDataFrame(users, schemas.USER_SNAPSHOT)).collect()}
    assert got == {("laptop", 2, "c1", 2, 12.5, dt.date(2024, 1, 7), "denied"),
                   ("guest", 1, None, 0, None, None, "unknown"),
                   ("tablet", 1, None, 0, None, None, "allowed"), ("watch", 1, None, 0, None, None, "unknown")}
