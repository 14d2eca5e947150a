import datetime as dt

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import quality
from shoplens.operators.facts import purchase_facts
from shoplens.operators.report import monthly_report, ordered_report
from tests.fixtures import events_df


def test_purchase_facts_on_the_hand_fixture(spark):
    facts = purchase_facts(events_df(spark))
    assert facts.columns == schemas.FACT_COLUMNS
    rows = {r.event_timestamp: r for r in facts.collect()}
    assert sorted(rows) == [1, 2, 5, 6, 8, 9, 10]  # page view and case-sensitive deleted rows dropped
    assert rows[2].ga_session_id is None and rows[1].ga_session_id == 100
    assert rows[5].traffic_source_medium is None
    assert rows[1].event_date == dt.date(2020, 11, 30)


def test_repeated_source_rows_give_repeated_facts(spark):
    ev = events_df(spark)
    assert purchase_facts(ev.unionByName(ev)).count() == 14


def test_monthly_report_on_the_hand_fixture(spark):
    report = ordered_report(monthly_report(purchase_facts(events_df(spark))))
    got = [tuple(r) for r in report.collect()]
    assert got == [
        (dt.date(2020, 12, 1), "(not set)", 12.5, 5, 3, 1.67),
        (dt.date(2020, 12, 1), "(Data Deleted)", 3.0, 0, 1, 0.0),
        (dt.date(2020, 12, 1), "cpc", None, 0, 1, 0.0),
        (dt.date(2020, 11, 1), "organic", 10.25, 7, 2, 3.5),
    ]


def test_null_and_literal_not_set_form_one_group_but_empty_string_does_not(spark):
    facts = spark.createDataFrame(
        [(dt.date(2024, 1, 5), None, 1.0, 1), (dt.date(2024, 1, 6), "(not set)", 2.0, 1),
         (dt.date(2024, 1, 7), "", 4.0, 1), (dt.date(2024, 1, 7), " cpc ", 8.0, 1)],
        "event_date date, traffic_source_medium string, event_value_in_usd double, total_items long")
    got = {r.traffic_source_medium: r.total_purchases for r in monthly_report(facts).collect()}
    assert got == {"(not set)": 2, "": 1, " cpc ": 1}


def test_validation_rows_on_the_hand_fixture(spark):
    ev = events_df(spark)
    facts = purchase_facts(ev)
    report = monthly_report(facts)
    assert tuple(quality.profile_source(ev).first()) == (9, 7, "20201130", "20201202")
    assert tuple(quality.profile_facts(facts).first()) == (
        7, 5, dt.date(2020, 11, 30), dt.date(2020, 12, 2), 2, 0)
    assert tuple(quality.profile_report(report).first()) == (4, 2, 4, 25.75, 7)
    assert tuple(quality.reconcile_facts_report(facts, report).first()) == (7, 7, True)


def test_reconcile_on_empty_tables_gives_null_match(spark):
    empty = spark.createDataFrame([], schemas.FACT)
    row = quality.reconcile_facts_report(empty, monthly_report(empty)).first()
    assert tuple(row) == (0, None, None)


def test_profiles_on_empty_input(spark):
    ev = events_df(spark).where(F.lit(False))
    assert tuple(quality.profile_source(ev).first()) == (0, 0, None, None)
    assert tuple(quality.profile_facts(purchase_facts(ev)).first()) == (0, 0, None, None, 0, 0)


def test_forty_purchases_with_forty_one_items_average_1_03(spark):
    rows = [(dt.date(2024, 1, 1), "cpc", 1.0, 2 if i == 0 else 1) for i in range(40)]
    facts = spark.createDataFrame(
        rows, "event_date date, traffic_source_medium string, event_value_in_usd double, total_items long")
    assert monthly_report(facts).first().avg_items_per_purchase == 1.03
