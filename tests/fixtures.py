"""Small hand-built raw events covering the semantic corner cases of the pipeline.

`#` is also the event timestamp. The rows are made up for the tests.
"""

from shoplens import schemas

# (#, shard date, event name, device, medium, session id or None (absent), value, quantities or None)
HAND = [
    (1, "20201130", "purchase", "u1", "organic", 100, 10.25, [2, 3]),
    (2, "20201130", "purchase", "u2", "organic", None, None, [2, None]),
    (3, "20201130", "page_view", "u1", "organic", 100, None, []),
    (4, "20201130", "purchase", "u3", "(data deleted)", 101, 99.00, [1]),
    (5, "20201201", "purchase", "u4", None, 102, 5.00, [None, None]),
    (6, "20201201", "purchase", "u5", "(not set)", 103, 7.50, []),
    (7, "20201201", "purchase", "u6", "x (data deleted) y", 104, 1.00, [1]),
    (8, "20201202", "purchase", "u1", "cpc", 105, None, None),
    (9, "20201202", "purchase", "u7", "(Data Deleted)", 106, 3.00, [0]),
    (10, "20201202", "purchase", "u4", None, 107, 0.00, [3]),
]

EXPECTED_TOTAL_ITEMS = {1: 5, 2: 2, 5: 2, 6: 0, 8: 0, 9: 0, 10: 3}


def event_row(n, date, name, device, medium, session, value, quantities, params=None,
              ingested_at=None):
    if params is None:
        params = [{"key": "page_location", "value": {"string_value": "https://shop.test/p", "int_value": None,
                                                      "float_value": None, "double_value": None}}]
        if session is not None:
            params.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": session,
                                                              "float_value": None, "double_value": None}})
    items = None if quantities is None else [
        {"item_id": f"SKU-{i}", "item_name": None, "price_in_usd": 1.0, "quantity": q,
         "item_revenue_in_usd": 1.0, "coupon": None} for i, q in enumerate(quantities)]
    return {
        "event_date": date, "event_timestamp": n, "event_name": name, "event_params": params,
        "event_value_in_usd": value, "event_bundle_sequence_id": 1, "user_id": None,
        "user_pseudo_id": device, "user_first_touch_timestamp": None,
        "device": {"category": "desktop", "operating_system": None, "browser": None, "language": None},
        "geo": {"continent": None, "country": None, "city": None},
        "traffic_source": {"name": None, "medium": medium, "source": None}, "platform": "WEB",
        "ecommerce": None, "items": items, "ingested_at": ingested_at,
    }


def events_df(spark, rows=None):
    rows = HAND if rows is None else rows
    return spark.createDataFrame([event_row(*r) for r in rows], schemas.RAW_EVENT)
