"""Cheap summaries for exploration: approximate audiences and recency
quantiles, heavy-hitter pages, and a reproducible user sample.

Approximate aggregates keep a fixed-size sketch per group (HyperLogLog++
for distinct users, a quantile summary for percentiles), merged map-side
like any partial aggregate, so their cost does not grow with group size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.operators import activity as A
from activity_metrics.operators import metrics as M
from activity_metrics.operators import sketches as K
from activity_metrics.operators import views as V
from activity_metrics.operators.requests import parse_requests
from activity_metrics.plans import sql as S
from activity_metrics.plans.features import MAIN_REFERENCE, MAIN_TYPES
from activity_metrics.sources import tables as T
from activity_metrics.workspace import written

# Relative standard deviation of the distinct-user sketch: three standard
# deviations stay within 3% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _typed_all(spark, data_dir, page_types=None, reference_date=None, extra=()):
    return V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                           page_types, reference_date, extra=extra)


def approx_distinct_users_by_month(spark: SparkSession, data_dir: str,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct users per (month, page type) over all history."""
    typed = _typed_all(spark, data_dir)
    return typed.groupBy(A.month_start("event_day").alias("month"), "page_type").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


DISTINCT_USERS_BY_MONTH_SQL = "WITH " + S.TYPED_VIEWS + """
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, page_type,
       count(DISTINCT user_id) AS users
FROM typed_views WHERE page_type IS NOT NULL GROUP BY 1, 2"""


def approx_recency_quantiles(spark: SparkSession, data_dir: str,
                             page_types: Sequence[str] = MAIN_TYPES,
                             reference_date: dt.date = MAIN_REFERENCE,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per type: users with a recency, and approximate p50, p90 and p99 of it."""
    typed = _typed_all(spark, data_dir, page_types, reference_date)
    long = M.rf_long(typed, reference_date, (), page_types)
    q = F.percentile_approx("dur", [0.5, 0.9, 0.99], accuracy)
    out = long.groupBy("page_type").agg(F.count(F.lit(1)).alias("n_users"), q.alias("q"))
    return out.select("page_type", "n_users",
                      *[F.col("q")[i].cast("long").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


RECENCY_PER_USER_SQL = "WITH " + S.TYPED_VIEWS + f"""
SELECT user_id, page_type, min({S.age_sql(MAIN_REFERENCE)}) AS dur FROM typed_views
WHERE page_type IN ('news', 'movies') AND event_day < {S.date_literal(MAIN_REFERENCE)}
GROUP BY user_id, page_type"""


def approx_top_pages(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pages taking at least ``share`` of all counted views, with their views.

    Pages are bounded by the lookup, so an exact count per page is as cheap
    as a sketch: the partial aggregate shuffles at most one row per page per
    task.  The reported counts are exact.
    """
    dated = V.dated_views(T.page_views(spark, data_dir), keep=("web_pageid",))
    dated = dated.withColumn("page", F.col("web_pageid"))
    typed = V.join_page_lookup(dated, V.filter_page_types(T.page_lookup(spark, data_dir), None))
    per_page = typed.groupBy(F.col("page").alias("web_pageid")).agg(
        F.count(F.lit(1)).alias("views_est"))
    shares = A.share_of_total(per_page, "views_est", "_share")
    return shares.where(F.col("_share") >= share).drop("_share")


TOP_PAGES_SQL = "WITH " + S.VALID_VIEWS + """,
per_page AS (
  SELECT v.web_pageid, count(*) AS views FROM valid_views v
  JOIN page_lookup l ON v.web_pageid = l.web_pageid WHERE l.webpage_type IS NOT NULL
  GROUP BY v.web_pageid)
SELECT web_pageid, views AS views_est, views / sum(views) OVER () AS share FROM per_page"""


def sample_users_by_type(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 20240601) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the users of each page
    type, with all their views of that type.

    Membership is a hash of (type, user, seed), so it needs no shuffle, is
    the same on every run and for every partitioning, and is independent
    across types.
    """
    dated = V.dated_views(T.page_views(spark, data_dir), keep=("user_id", "web_pageid"))
    dated = dated.withColumn("page", F.col("web_pageid"))
    typed = V.join_page_lookup(dated, V.filter_page_types(T.page_lookup(spark, data_dir), None))
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("page_type"), F.col("user_id"), F.lit(seed)), F.lit(buckets))
    return (typed.where(h < F.lit(int(round(fraction * buckets))))
            .select("page_type", "user_id", "event_day", F.col("page").alias("web_pageid")))


def audience_ranges(requests: DataFrame, earliest: F.Column) -> DataFrame:
    """The days that each window of the valid requests holds, per page type; none before ``earliest``."""
    windows = (parse_requests(requests).where("valid")
               .select("request_id", F.explode("page_types").alias("page_type"), "ref_date", "windows")
               .select("request_id", "page_type", "ref_date", F.explode(F.col("windows").cast("array<long>")).alias("window_days")))
    reference = F.unix_date("ref_date")
    first = F.greatest(reference - F.col("window_days") + 1, F.coalesce(earliest, reference))
    return windows.select("request_id", "page_type", "window_days", F.least(first, reference).cast("int").alias("first"),
                          (reference - 1).alias("last"))


def rf_request_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users each request's windows hold, from stored daily summaries."""
    summaries = written(K.user_summaries(_typed_all(spark, data_dir)), "user-summaries")
    ranges = audience_ranges(T.read_table(spark, data_dir, "rf_requests"), summaries.agg(F.min("start")).scalar())
    return K.users_in_ranges(summaries, ranges, ["request_id", "page_type", "window_days"])
