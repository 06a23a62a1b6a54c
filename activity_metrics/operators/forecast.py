"""Forecast of return visits: users differ in how often they come, at rates that follow a gamma distribution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rate(returns: np.ndarray, days: np.ndarray, users: np.ndarray, spread: float) -> float:
    """The likeliest mean rate for a given spread: where a falling function of it is zero."""
    low, high = 0.0, float((returns / days).max())
    while True:
        rate = (low + high) / 2
        if not low < rate < high:
            return rate
        if (users * (returns - rate * days) / (1 + spread * rate * days)).sum() > 0:
            low = rate
        else:
            high = rate


def _likelihood(returns: np.ndarray, days: np.ndarray, users: np.ndarray, spread: float) -> tuple[float, float]:
    """The best log likelihood for a spread, without constants, and its slope."""
    # a user with x returns adds a term for each whole number below x
    steps = np.arange(int(returns.max()))
    reached = users.sum() - np.cumsum(np.bincount(returns, users))[:-1]
    expected = _rate(returns, days, users, spread) * days
    u = spread * expected
    small = u < 1e-4
    v = np.where(small, 1, u)
    # log(1 + u) / u, and (log(1 + u) - u / (1 + u)) / u^2, by their series near zero
    first = np.where(small, 1 - u / 2 + u * u / 3, np.log1p(v) / v)
    second = np.where(small, 1 / 2 - 2 * u / 3 + 3 * u * u / 4, (np.log1p(v) - v / (1 + v)) / v ** 2)
    value = (reached * np.log1p(spread * steps)).sum() + (users * (returns * np.log(expected / (1 + u)) - expected * first)).sum()
    slope = (reached * steps / (1 + spread * steps)).sum() + (users * (expected ** 2 * second - returns * expected / (1 + u))).sum()
    return value, slope


def fit_visit_rates(returns: np.ndarray, days: np.ndarray, users: np.ndarray) -> tuple[float, float]:
    """``spread`` and mean ``rate`` of the daily rates under which the returns are likeliest.

    ``users`` of them came back on ``returns`` days in ``days``.  The gamma
    distribution has the shape ``1 / spread``.  A spread of 0 is the limit in which
    all users share one rate; without any return the rate is 0.
    """
    if not returns.any():
        return 0.0, 0.0
    grid = np.concatenate([[0.0], np.geomspace(1e-6, 1e6, 49)])
    best = int(np.argmax([_likelihood(returns, days, users, spread)[0] for spread in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    if best <= 1 and _likelihood(returns, days, users, 0.0)[1] <= 0:
        high = 0.0
    while low < (spread := (low + high) / 2) < high and high - low > 1e-14 * high:
        if _likelihood(returns, days, users, spread)[1] > 0:
            low = spread
        else:
            high = spread
    return high, _rate(returns, days, users, high)


def expected_visits(typed: DataFrame, reference_date: dt.date, horizon_days: int = 365) -> DataFrame:
    """``user_id, page_type, visit_days, expected_<horizon>``: days on which each user will come.

    ``typed`` has views before the reference date.  Every type has its own model.
    It is fitted to the number of users with the same returns and days since their
    first visit, so its input is bounded by the days of the log, not by its users.
    """
    visits = (typed.where(F.col("user_id").isNotNull()).select("user_id", "page_type", "event_day").distinct()
              .groupBy("user_id", "page_type").agg(
                  F.count("*").alias("visit_days"), F.datediff(F.lit(reference_date), F.min("event_day")).alias("days")))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        spread, rate = fit_visit_rates(*(rows[c].to_numpy() for c in ("returns", "days", "users")))
        return pd.DataFrame({"page_type": [key[0]], "spread": [spread], "rate": [rate]})

    models = (visits.groupBy("page_type", (F.col("visit_days") - 1).alias("returns"), "days").agg(F.count("*").alias("users"))
              .groupBy("page_type").applyInPandas(fit, "page_type string, spread double, rate double"))
    own = F.col("rate") * (1 + F.col("spread") * (F.col("visit_days") - 1)) / (1 + F.col("spread") * F.col("rate") * F.col("days"))
    return visits.join(models, "page_type").select("user_id", "page_type", "visit_days", (horizon_days * own).alias(f"expected_{horizon_days}"))
