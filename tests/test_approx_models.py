"""Approximate summaries within their stated error, the sample against a
brute-force recount, and the models on held-out data."""

from __future__ import annotations

import numpy as np

from activity_metrics.plans import approx as AP
from tests.oracle import duck, sql_rows


def test_distinct_users_within_error(spark, sf_medium):
    got = {(r.month.isoformat(), r.page_type): r.users
           for r in AP.approx_distinct_users_by_month(spark, sf_medium).collect()}
    _, exact = sql_rows(sf_medium, AP.DISTINCT_USERS_BY_MONTH_SQL)
    want = {(m, t): u for m, t, u in exact}
    assert set(got) == set(want)
    errors = [abs(got[k] - want[k]) / max(want[k], 1) for k in want]
    assert max(errors) <= 0.10
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_recency_quantiles_within_rank_error(spark, sf_medium):
    rows = AP.approx_recency_quantiles(spark, sf_medium).collect()
    con = duck(sf_medium)
    per_user = con.execute("WITH " + AP.RECENCY_PER_USER_SQL.split("WITH ", 1)[1]).fetchall()
    by_type = {}
    for _, t, dur in per_user:
        by_type.setdefault(t, []).append(dur)
    assert {r.page_type for r in rows} == set(by_type)
    for r in rows:
        values = np.sort(np.array(by_type[r.page_type]))
        n = len(values)
        assert r.n_users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.page_type, q, v)


def test_heavy_pages_within_error(spark, sf_medium):
    got = {r.web_pageid: r.views_est for r in AP.approx_top_pages(spark, sf_medium).collect()}
    _, exact = sql_rows(sf_medium, AP.TOP_PAGES_SQL)
    total = sum(v for _, v, _ in exact)
    for page, views, share in exact:
        if share >= 0.011:
            assert page in got
        if share < 0.009:
            assert page not in got
        if page in got:
            assert abs(got[page] - views) <= 0.001 * total


def test_sample_is_reproducible_and_whole(spark, sf_medium):
    first = AP.sample_users_by_type(spark, sf_medium)
    second = AP.sample_users_by_type(spark, sf_medium)
    a = sorted(map(tuple, first.collect()), key=str)
    assert a == sorted(map(tuple, second.collect()), key=str)
    pairs = {(t, u) for t, u, _, _ in a}
    con = duck(sf_medium)
    from activity_metrics.plans import sql as S
    full = con.execute("WITH " + S.TYPED_VIEWS + " SELECT page_type, user_id, count(*) "
                       "FROM typed_views WHERE page_type IS NOT NULL GROUP BY 1, 2").fetchall()
    counts = {(t, u): n for t, u, n in full}
    sampled = {}
    for t, u, _, _ in a:
        sampled[(t, u)] = sampled.get((t, u), 0) + 1
    for key in pairs:
        assert sampled[key] == counts[key]
    users = len(counts)
    assert 0.002 * users <= len(pairs) <= 0.03 * users
