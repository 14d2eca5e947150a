import datetime as dt

import pytest

from shoplens import schemas
from shoplens.operators import quality
from shoplens.operators.facts import purchase_facts
from shoplens.operators.report import monthly_report
from shoplens.plans.refresh import QualityError, refresh, stored_report
from shoplens.sinks import tables
from tests.fixtures import HAND, events_df


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.FACT)


def test_clean_facts_have_no_violations(spark):
    assert quality.fact_assertions(purchase_facts(events_df(spark))).count() == 0


def test_each_planted_fact_violation_is_found_once_per_rule(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (d, "cpc", None, 1, 5.0, 1, 1),          # no device
        (None, "cpc", "a", 1, -1.0, 2, 1),       # no date and negative value: two rules
        (d, "cpc", "b", 1, float("nan"), 3, 1),  # NaN is not >= 0
        (d, "cpc", "c", 1, None, 4, 1),          # NULL value passes
    ]
    v = quality.fact_assertions(_facts(spark, rows))
    got = sorted((r.rule, r.event_timestamp) for r in v.collect())
    assert got == [("event_date is not null", 2), ("event_value_in_usd >= 0 or is null", 2),
                   ("event_value_in_usd >= 0 or is null", 3), ("user_pseudo_id is not null", 1)]


def test_report_violations(spark):
    rows = [(dt.date(2024, 1, 1), "cpc", 1.0, 1, 0, None), (None, None, 1.0, 1, 1, -0.5)]
    v = quality.report_assertions(spark.createDataFrame(rows, schemas.REPORT))
    assert sorted(r.rule for r in v.collect()) == [
        "avg_items_per_purchase >= 0", "report_month is not null", "total_purchases > 0",
        "traffic_source_medium is not null"]


def test_summary_lists_every_rule(spark):
    facts = _facts(spark, [(dt.date(2024, 1, 1), "cpc", None, 1, 5.0, 1, 1)])
    s = quality.rule_summary({
        "silver": (quality.fact_assertions(facts), quality.FACT_RULES),
        "gold": (quality.report_assertions(monthly_report(facts)), quality.REPORT_RULES)})
    got = {(r.layer, r.rule): (r.violations, r.passed) for r in s.collect()}
    assert len(got) == 7
    assert got[("silver", "user_pseudo_id is not null")] == (1, False)
    assert got[("gold", "total_purchases > 0")] == (0, True)


def test_failed_fact_check_stores_rows_and_leaves_the_report(spark, warehouse):
    wh = warehouse
    refresh(spark, events_df(spark, HAND[:3]), wh)
    before = sorted(tuple(r) for r in stored_report(spark, wh).collect())
    bad = list(HAND[:3]) + [(11, "20201203", "purchase", None, "cpc", 9, -1.0, [1])]
    with pytest.raises(QualityError):
        refresh(spark, events_df(spark, bad), wh)
    assert sorted(tuple(r) for r in stored_report(spark, wh).collect()) == before
    assert tables.read(spark, wh.fact_violations).count() == 2
    # the bad rows are stored, so a re-run without new input still fails
    with pytest.raises(QualityError):
        refresh(spark, events_df(spark, bad), wh)


def test_either_layer_can_run_alone(spark, warehouse):
    from shoplens.sinks import loads

    wh = warehouse
    result = refresh(spark, events_df(spark), wh, layers=("silver",))
    assert set(result) == {"silver"} and stored_report(spark, wh).count() == 0
    assert loads.stored_facts(spark, wh.facts).count() == 7
    result = refresh(spark, events_df(spark), wh, layers=("gold",))
    assert set(result) == {"gold"} and all(v == 0 for v in result["gold"].values())
    assert stored_report(spark, wh).count() == 4
