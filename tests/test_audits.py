"""Structural quarantine: every broken rule reported, and clean rows are exactly the rest."""

from shoplens import schemas
from shoplens.operators.audits import clean_events, raw_event_quarantine
from tests.fixtures import event_row

# 2024-01-01 12:00 UTC is 04:00 on 2024-01-01 in the property's UTC-8 zone
NOON = 1_704_110_400_000_000


def _rows():
    twice = [{"key": "ga_session_id", "value": {"string_value": None, "int_value": v,
                                                "float_value": None, "double_value": None}} for v in (1, 2)]
    # made-up raw rows, each breaking the rules named in its comment
    return [
        event_row(NOON, "20240101", "purchase", "a", None, 1, 1.0, [1]),             # clean
        event_row(NOON, "20240230", "page_view", "a", None, 1, None, None),          # bad_event_date
        event_row(NOON, "20240102", "page_view", "a", None, 1, None, None),          # date_mismatch
        event_row(NOON, "20240101", "purchase", None, None, 1, 1.0, [1]),            # purchase_without_user
        event_row(NOON, "20240101", "page_view", "a", None, None, None, None, params=twice),  # repeated key
        event_row(NOON, "2024011", "purchase", None, None, 1, 1.0, [1]),             # bad date, no user
    ]


def test_quarantine_rules_and_clean_rows_partition_the_input(spark):
    rows = _rows()
    rows.append(dict(rows[0], event_timestamp=None))  # no_timestamp (date not compared)
    df = spark.createDataFrame(rows, schemas.RAW_EVENT)
    got = sorted((r.rule, r.event_date) for r in raw_event_quarantine(df).collect())
    assert got == sorted([
        ("bad_event_date", "20240230"), ("date_mismatch", "20240102"),
        ("purchase_without_user", "20240101"), ("repeated_session_key", "20240101"),
        ("bad_event_date", "2024011"), ("purchase_without_user", "2024011"),
        ("no_timestamp", "20240101"),
    ])
    clean = clean_events(df).collect()
    assert len(clean) == 1 and clean[0].user_pseudo_id == "a" and clean[0].event_date == "20240101"
