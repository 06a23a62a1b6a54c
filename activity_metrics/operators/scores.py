"""Rank-based recency and frequency scores (1 to 5) and the RF grid.

A user's score depends on how many users have a strictly smaller value.
Instead of ranking all users in one global window (one task for every user),
the values are first counted into a histogram — one row per distinct value —
whose running sum gives, for each value, the number of users below it.  The
histogram is small: distinct recencies are bounded by the days of history,
and ``k`` distinct positive view counts need at least ``k(k+1)/2`` views, so
there are at most ``sqrt(2 * views)`` of them.

The users and both histograms are written tables.  The view log is thus read
once, and Spark knows the histograms' true sizes when it plans their joins: it
broadcasts them and leaves the users where they are, so that the many users
with the same small count never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_metrics.workspace import written


def users_below(users: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """``value_col, out_col, n_users``: for each value, the number of users
    with a strictly smaller one, and of all users."""
    hist = users.groupBy(value_col).agg(F.count(F.lit(1)).alias("_k"))
    running = F.sum("_k").over(Window.orderBy(value_col)
                               .rowsBetween(Window.unboundedPreceding, 0))
    return hist.select(value_col, (running - F.col("_k")).alias(out_col),
                       F.sum("_k").over(Window.partitionBy()).alias("n_users"))


def rf_scores(users: DataFrame, recency_col: str = "dur", frequency_col: str = "fre_365"
              ) -> DataFrame:
    """Add r_score = 5 - floor(5 L / N), with L users of strictly smaller
    recency, and f_score = 1 + floor(5 S / N), with S users of strictly
    smaller frequency.  Ties share a score."""
    users = written(users, "score-users")
    by_recency = written(users_below(users, recency_col, "_l"), "score-recencies")
    by_frequency = written(users_below(users, frequency_col, "_s").drop("n_users"), "score-frequencies")
    ranked = users.join(by_recency, recency_col).join(by_frequency, frequency_col)
    n = F.col("n_users")
    r = (F.lit(5) - F.floor(F.col("_l") * 5 / n)).cast("int")
    f = (F.lit(1) + F.floor(F.col("_s") * 5 / n)).cast("int")
    return ranked.withColumns({"r_score": r, "f_score": f}).drop("_l", "_s", "n_users")


def segment_matrix(scored: DataFrame) -> DataFrame:
    """Users per (r_score, f_score) cell."""
    return scored.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("users"))
