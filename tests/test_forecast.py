"""Expected visits against the plain likelihood, known limits and later visits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from activity_metrics.operators.forecast import expected_visits, fit_visit_rates


def _log_likelihood(returns, days, users, shape, scale):
    return sum(n * (math.lgamma(shape + x) - math.lgamma(shape) - math.lgamma(x + 1) + shape * math.log(scale / (scale + t))
                    + x * math.log(t / (scale + t))) for x, t, n in zip(returns, days, users))


def test_fit_is_the_likeliest():
    rng = np.random.default_rng(3)
    days = rng.integers(1, 900, 4000)
    returns = rng.poisson(rng.gamma(0.6, 1 / 80, 4000) * days)
    users = np.ones(4000, int)
    spread, rate = fit_visit_rates(returns, days, users)
    shape, scale = 1 / spread, 1 / spread / rate
    assert shape == pytest.approx(0.6, rel=0.15) and scale == pytest.approx(80, rel=0.2)
    best = _log_likelihood(returns, days, users, shape, scale)
    for a in (0.99, 1, 1.01):
        for b in (0.99, 1, 1.01):
            assert _log_likelihood(returns, days, users, shape * a, scale * b) <= best + 1e-8


def test_limits():
    even = fit_visit_rates(np.array([1, 2]), np.array([10, 20]), np.array([50, 50]))
    assert even == (0.0, pytest.approx(0.1))
    assert fit_visit_rates(np.array([0]), np.array([10]), np.array([3])) == (0.0, 0.0)


def test_repeated_views_change_nothing(spark):
    day = dt.date(2020, 1, 1)
    rows = [(u, day + dt.timedelta(days=d), "news") for u, last in ((1, 1), (2, 9), (3, 2), (None, 5)) for d in range(last)]
    schema = "user_id long, event_day date, page_type string"
    result = lambda r: sorted(map(tuple, expected_visits(spark.createDataFrame(r, schema), dt.date(2020, 2, 1)).collect()))
    found = result(rows)
    assert [r[:3] for r in found] == [(1, "news", 1), (2, "news", 9), (3, "news", 2)]
    assert found == result(rows * 3) and result([]) == []
