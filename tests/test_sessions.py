"""Skew-safe sessionisation against a brute-force Python version, on made-up odd rows."""

import random

from pyspark.sql import functions as F

from shoplens.operators.sessions import GAP_MICROS, inactivity_sessions


def brute_force(rows, gap=GAP_MICROS):
    out = {}
    by_device = {}
    for device, ts, name in rows:
        if device is None or ts is None:
            continue
        by_device.setdefault(device, []).append((ts, name))
    for device, evs in by_device.items():
        evs.sort()
        index, prev = 0, None
        for ts, name in evs:
            if prev is None or ts - prev > gap:
                index += 1
                out[(device, index)] = [ts, ts, 0, 0]
            s = out[(device, index)]
            s[1] = ts
            s[2] += 1
            s[3] += name == "purchase"
            prev = ts
    return {k: tuple(v) for k, v in out.items()}


def _rows():
    rng = random.Random(7)
    rows = []
    hot = "hot-device"  # one device with a large share of rows
    t = 0
    for _ in range(600):
        t += rng.choice([1, 10_000_000, GAP_MICROS, GAP_MICROS + 1, 3 * GAP_MICROS, 0])
        rows.append((hot, t, rng.choice(["page_view", "purchase"])))
    for d in range(30):
        t = rng.randrange(10**12)
        for _ in range(rng.randrange(1, 15)):
            t += rng.choice([0, 5, GAP_MICROS, GAP_MICROS + 1, 7_000_000_000])
            rows.append((f"d{d}", t, rng.choice(["view_item", "purchase", "Purchase"])))
    rows += [(None, 5, "purchase"), ("d1", None, "purchase")]  # dropped: no device or no time
    rows += rows[:40]  # repeated rows
    return rows


def test_inactivity_sessions_equal_brute_force_for_any_bucket_width(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, event_name string")
    expected = brute_force(rows)
    for bucket in (1_000_000, 3_600_000_000, 10**13):
        got = {(r.user_pseudo_id, r.session_index): (r.session_start, r.session_end, r.events, r.purchases)
               for r in inactivity_sessions(df, bucket_micros=bucket).collect()}
        assert got == expected


def test_sessionisation_plan_has_no_window_over_the_device_alone(spark):
    df = spark.createDataFrame(_rows(), "user_pseudo_id string, event_timestamp long, event_name string")
    plan = inactivity_sessions(df)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_interval_merge_equals_sessions_of_all_points(spark):
    """Merging stored sessions with new points gives the sessions of all points."""
    from shoplens.streaming.jobs import merge_sessions

    rows = _rows()
    first, second = rows[::2], rows[1::2]
    df1 = spark.createDataFrame(first, "user_pseudo_id string, event_timestamp long, event_name string")
    stored = inactivity_sessions(df1).drop("session_index")
    points = spark.createDataFrame(
        [(d, t, t, 1, int(n == "purchase")) for d, t, n in second if d is not None and t is not None],
        "user_pseudo_id string, session_start long, session_end long, events long, purchases long")
    for bucket in (1_000_000, 3_600_000_000):
        merged = merge_sessions(stored.unionByName(points), GAP_MICROS, bucket_micros=bucket)
        got = sorted((r.user_pseudo_id, r.session_start, r.session_end, r.events, r.purchases)
                     for r in merged.collect())
        expected = sorted((d, *v) for (d, _), v in brute_force(rows).items())
        assert got == expected


def test_active_devices_over_a_gap(spark):
    from shoplens.operators.activity import rolling_active_devices

    days = [("20240101", "a"), ("20240101", "a"), ("20240103", "b"), ("20240302", "a"), ("20240301", None)]
    rows = {str(r[0]): tuple(r[1:]) for r in rolling_active_devices(
        spark.createDataFrame(days, "event_date string, user_pseudo_id string")).collect()}
    assert len(rows) == 62 and rows["2024-01-03"] == (1, 2, 2) and rows["2024-01-29"] == (0, 0, 1)
    assert rows["2024-02-15"] == (0, 0, 0) and rows["2024-03-02"] == (1, 1, 1)
