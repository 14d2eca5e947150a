"""Recommendations on a small catalog: what is offered, in which order, and what never is."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import recommend
from shoplens.plans.inputs import ensure_checkpoint_dir

EVENTS = "user_pseudo_id string, event_timestamp long, event_name string, items array<struct<item_id: string>>"


def event(device, time, name, *items):
    return device, time, name, [(i,) for i in items]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(f"i{n:02}", n != 3) for n in range(20)] + [(None, True), ("i00", True)]
    return spark.createDataFrame(rows, "item_id string, is_active boolean")


def ranked(df):
    out = {}
    for r in df.orderBy("user_pseudo_id", "item_rank").collect():
        out.setdefault(r.user_pseudo_id, []).append(r.item_id)
        assert r.item_rank == len(out[r.user_pseudo_id])
    return out


def test_touched_items_count_purchases_once(spark):
    rows = [event("a", 1, "view_item", "x"), event("a", 5, "purchase", "x", "x", None), event("b", 2, "view_item", None),
            event(None, 3, "purchase", "x"), event("c", 4, "page_view"), event("a", 3, None, "y")]
    got = recommend.touched_items(spark.createDataFrame(rows, EVENTS)).collect()
    assert {tuple(r) for r in got} == {("a", "x", 5, 1), ("a", None, 5, 1), ("b", None, 2, 0), ("a", "y", 3, 0)}


def test_every_device_gets_active_items_that_it_has_not_bought(spark, catalog):
    rows = [event(f"d{n}", n, "purchase", *[f"i{m:02}" for m in range(n)]) for n in range(1, 20)] + [event("none", 1, "view_item", None)]
    got = ranked(recommend.recommend_items(recommend.touched_items(spark.createDataFrame(rows, EVENTS)), catalog))
    active = [f"i{m:02}" for m in range(20) if m != 3]
    assert got["none"] == active[:10]  # i00 was bought most often
    for n in range(1, 20):
        left = [i for i in active if int(i[1:]) >= n]
        assert len(got[f"d{n}"]) == min(10, len(left)) and set(got[f"d{n}"]) <= set(left)


def test_what_follows_a_device_s_items_moves_up(spark, catalog):
    # buyers of i15 looked at i14 before; everybody else buys i01
    rows = [e for n in range(300) for e in (event(f"p{n}", 1, "view_item", "i14"), event(f"p{n}", 2, "purchase", "i15"))]
    rows += [event(f"q{n}", 1, "purchase", "i01") for n in range(330)]
    rows += [event("like p", 9, "view_item", "i14"), event("other", 9, "view_item", "i09")]
    touched = recommend.touched_items(spark.createDataFrame(rows, EVENTS))
    got = recommend.recommend_items(touched, catalog, 3)
    best = {r.user_pseudo_id: r.item_id for r in got.where("item_rank = 1 AND user_pseudo_id IN ('like p', 'other')").collect()}
    assert best == {"like p": "i15", "other": "i01"}
    later = recommend.touched_items(spark.createDataFrame(
        [event("like p", 20, "purchase", "i15"), event("other", 20, "purchase", "i19"), event("p1", 20, "purchase", "i15")], EVENTS))
    assert tuple(recommend.hits(got, touched, later, catalog).first()) == (2, 1)


def test_no_events_give_no_recommendations(spark, catalog):
    none = recommend.touched_items(spark.createDataFrame([], EVENTS))
    assert recommend.recommend_items(none, catalog).count() == 0
    assert recommend.best_sellers(none, catalog).agg(F.max("share")).first()[0] == 0.0


def looked_and_bought(spark):
    ensure_checkpoint_dir(spark)
    rows = [event(f"d{n}", m, "purchase" if (n + m) % 4 == 0 else "view_item", f"i{n * m % 20:02}") for n in range(1, 60) for m in range(1, 9)]
    return recommend.touched_items(spark.createDataFrame(rows, EVENTS))


def test_what_a_device_could_be_offered_is_not_sent_between_tasks(spark, catalog, capsys, monkeypatch):
    monkeypatch.setattr(recommend, "TASK_ROWS", 50)  # several tasks
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recommend.recommend_items(looked_and_bought(spark).checkpoint(), catalog).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    sent = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(user_pseudo_id" in line]
    assert sent and all("REPARTITION_BY_NUM" in line for line in sent)  # only the touched items, not the candidates


def test_large_catalogs_give_the_same_recommendations(spark, catalog, monkeypatch):
    touched = looked_and_bought(spark)
    small = ranked(recommend.recommend_items(touched, catalog))
    monkeypatch.setattr(recommend, "SENT_ITEMS", 0)
    assert ranked(recommend.recommend_items(touched, catalog)) == small and len(small) == 59
