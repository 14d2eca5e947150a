"""Approximate jobs within their stated error; models deterministic and better than chance."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import approx
from shoplens.operators.facts import purchase_facts
from shoplens.operators.items import heavy_hitter_items
from shoplens.plans import analytics, inputs, reporting
from tests.fixtures import events_df


def test_distinct_estimates_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ev = inputs.events(spark, d)
    est = {r.event_date: r.approx_devices for r in approx.approx_daily_active_devices(ev).collect()}
    exact = {r.event_date: r.n for r in ev.groupBy("event_date").agg(
        F.count_distinct("user_pseudo_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) == (n == 0)
        assert abs(est[k] - n) <= 0.05 * n
    facts = purchase_facts(ev)
    buyers = approx.approx_buyers_by_medium_month(facts).collect()
    assert buyers == approx.approx_buyers_by_medium_month(facts).collect()  # deterministic


def test_quantiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    facts = purchase_facts(inputs.events(spark, d))
    q = {r.traffic_source_medium: r for r in approx.approx_purchase_value_quantiles(facts).collect()}
    values = {}
    for r in facts.where(F.col("event_value_in_usd").isNotNull()).select(
            F.coalesce("traffic_source_medium", F.lit("(not set)")).alias("m"), "event_value_in_usd").collect():
        values.setdefault(r.m, []).append(r.event_value_in_usd)
    for m, vs in values.items():
        vs.sort()
        assert q[m]["values"] == len(vs)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[m][col]
            assert v in vs
            frac = sum(x <= v for x in vs) / len(vs)
            lo = sum(x < v for x in vs) / len(vs)
            assert lo - 0.01 <= p <= frac + 0.01


def test_heavy_hitters_hold_more_than_one_percent(spark):
    # 1010 pieces in all, made up for the test: the second item holds less than one percent
    rows = [(1, "20201201", "purchase", "a", None, None, 1.0, [500, 4, 11]),
            (2, "20201202", "purchase", "b", None, None, 1.0, [490, 5, None]),
            (3, "20201202", "view_item", "b", None, None, None, [0, 9000])]
    found = {r.item_id: r.approx_quantity for r in heavy_hitter_items(events_df(spark, rows)).collect()}
    assert found == {"SKU-0": 990, "SKU-2": 11}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sampled_report_estimates_the_exact_one(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    estimate = sorted(tuple(r) for r in analytics.sampled_monthly_report(spark, d).collect())
    assert estimate == sorted(tuple(r) for r in analytics.sampled_monthly_report(spark, d).collect())
    exact = reporting.monthly_medium_report(spark, d).agg(
        F.sum("total_purchases").alias("n"), F.sum("purchased_value_usd").alias("v")).first()
    error = 2 / (exact.n * 0.1) ** 0.5  # twice the largest standard error
    assert sum(r[4] for r in estimate) == pytest.approx(exact.n, rel=error)
    assert sum(r[5] or 0 for r in estimate) == pytest.approx(exact.v, rel=2 * error)  # values vary as well
    assert sum(r[2] for r in estimate) < exact.n


def test_segments_cover_every_buyer(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    seg = analytics.device_segments(spark, d)
    buyers = purchase_facts(inputs.events(spark, d)).where(F.col("user_pseudo_id").isNotNull()) \
        .select("user_pseudo_id").distinct().count()
    assert seg.count() == buyers
    assert seg.select("segment").distinct().count() >= 2


def test_value_forecast_is_non_negative_and_one_row_per_device(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    f = analytics.lifetime_value_forecast(spark, d)
    assert f.where(F.col("predicted_value_usd_90d") < 0).count() == 0
    assert f.count() == f.select("user_pseudo_id").distinct().count()


def test_weekly_rollup_matches_exact_weekly_figures(spark, data_root):
    import datetime as dt

    d = os.path.join(data_root, "sf0.01")
    facts = purchase_facts(inputs.events(spark, d))
    got = {(r.week_start, r.traffic_source_medium): r for r in approx.weekly_medium_report(facts).collect()}
    exact = {}
    for r in facts.collect():
        week = r.event_date - dt.timedelta(days=r.event_date.weekday())
        key = (week, r.traffic_source_medium if r.traffic_source_medium is not None else "(not set)")
        e = exact.setdefault(key, [0, 0, set()])
        e[0] += 1
        e[1] += r.total_items
        if r.user_pseudo_id is not None:
            e[2].add(r.user_pseudo_id)
    assert set(got) == set(exact)
    for key, (n, items, buyers) in exact.items():
        row = got[key]
        assert key[0].weekday() == 0
        assert (row.total_purchases, row.total_purchased_items) == (n, items)
        assert abs(row.approx_buyers - len(buyers)) <= 0.05 * len(buyers)
