"""Identity components against union-find, PageRank against a dense power iteration."""

import numpy as np

from shoplens.operators.graph import identity_components, page_rank
from tests.fixtures import event_row


def _id_events(spark, pairs):
    from shoplens import schemas

    rows = []
    for i, (device, customer) in enumerate(pairs):
        r = event_row(i, "20240101", "page_view", device, None, None, None, None)
        r["user_id"] = customer
        rows.append(r)
    return spark.createDataFrame(rows, schemas.RAW_EVENT)


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, c in pairs:
        if d is not None:
            find(("d", d))
        if d is not None and c is not None:
            parent[find(("d", d))] = find(("c", c))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        devices = sorted(m[1] for m in members if m[0] == "d")
        customers = [m for m in members if m[0] == "c"]
        for d in devices:
            out[d] = (devices[0], len(devices), len(customers))
    return out


def test_identity_components_match_union_find(spark):
    # made-up ids: a chain d5-c1-d3-c2-d9, a hub customer, a lone device, NULL ids
    pairs = [("d5", "c1"), ("d3", "c1"), ("d3", "c2"), ("d9", "c2"), ("d5", "c1"),
             ("a1", "hub"), ("a2", "hub"), ("a3", "hub"), ("lone", None), (None, "c9"),
             ("x2", "cx"), ("x1", "cy"), ("x2", "cy")]
    got = {r.user_pseudo_id: (r.person_key, r.devices, r.customer_ids)
           for r in identity_components(_id_events(spark, pairs)).collect()}
    assert got == union_find(pairs)


def _page_events(spark, sessions):
    from shoplens import schemas

    rows = []
    n = 0
    for sid, pages in sessions.items():
        for k, page in enumerate(pages):
            n += 1
            r = event_row(1000 + k, "20240101", "page_view", "dev", None, sid, None, None, params=[
                {"key": "page_location", "value": {"string_value": page, "int_value": None,
                                                    "float_value": None, "double_value": None}},
                {"key": "ga_session_id", "value": {"string_value": None, "int_value": sid,
                                                    "float_value": None, "double_value": None}}])
            rows.append(r)
    return spark.createDataFrame(rows, schemas.RAW_EVENT)


def dense_rank(sessions, d=0.85):
    pages = sorted({p for s in sessions.values() for p in s})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for s in sessions.values():
        for a, b in zip(s, s[1:]):
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (p.T @ r + r[out == 0].sum() / n)
    return dict(zip(pages, r))


def test_page_rank_matches_dense_power_iteration(spark):
    sessions = {1: ["a", "b", "c", "a"], 2: ["b", "b", "c"], 3: ["d"], 4: ["c", "e"]}
    got = {r.page: r.page_rank for r in page_rank(_page_events(spark, sessions)).collect()}
    expected = dense_rank(sessions)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in expected:
        assert abs(got[p] - expected[p]) < 1e-9


def test_identity_components_on_a_long_chain(spark):
    # made-up ids: one chain d000-c000-d001-c001-... of 120 devices, plus its reverse order
    pairs = []
    for i in range(120):
        pairs.append((f"d{i:03d}", f"c{i:03d}"))
        pairs.append((f"d{i + 1:03d}", f"c{i:03d}"))
    pairs += [(f"e{119 - i:03d}", f"f{i:03d}") for i in range(60)] + [(f"e{118 - i:03d}", f"f{i:03d}") for i in range(60)]
    got = {r.user_pseudo_id: (r.person_key, r.devices, r.customer_ids)
           for r in identity_components(_id_events(spark, pairs)).collect()}
    assert got == union_find(pairs)


def test_identity_components_on_the_export_match_union_find(spark, data_root):
    import os

    import duckdb

    from shoplens.plans import analytics

    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    pairs = con.sql(f"SELECT user_pseudo_id, user_id FROM read_parquet('{d}/ga_events.parquet') "
                    "WHERE user_pseudo_id IS NOT NULL").fetchall()
    got = {r.user_pseudo_id: (r.person_key, r.devices, r.customer_ids)
           for r in analytics.identity_stitching(spark, d).collect()}
    assert got == union_find(pairs)


def test_page_rank_on_the_export_matches_dense_iteration(spark, data_root):
    import os

    import duckdb

    from shoplens.plans import analytics

    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
               event_timestamp AS ts,
               list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page
        FROM read_parquet('{d}/ga_events.parquet') WHERE event_name = 'page_view'""").fetchall()
    sessions = {}
    for device, sid, ts, page in rows:
        if device is None or sid is None or ts is None or page is None:
            continue
        sessions.setdefault((device, sid), []).append((ts, page))
    ordered = {k: [p for _, p in sorted(v)] for k, v in sessions.items()}
    expected = dense_rank(ordered)
    got = {r.page: r.page_rank for r in analytics.page_transition_rank(spark, d).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[p] - expected[p]) for p in expected) < 1e-9
