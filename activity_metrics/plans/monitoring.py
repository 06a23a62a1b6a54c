"""Jobs that watch feature runs, audiences, feeds and traffic over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.operators import history as H
from activity_metrics.operators import monitoring as M
from activity_metrics.operators import views as V
from activity_metrics.plans import sql as S
from activity_metrics.plans.features import MAIN_TYPES, MAIN_WINDOWS
from activity_metrics.plans.history import BACKFILL_FIRST, BACKFILL_LAST, month_starts
from activity_metrics.sources import tables as T


def _typed(spark: SparkSession, data_dir: str, page_types: Sequence[str] | None = None) -> DataFrame:
    return V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir), page_types)


def audience_growth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page type's monthly audience: new, staying, returning and lost users."""
    return M.audience_changes(_typed(spark, data_dir))


AUDIENCE_GROWTH_SQL = "WITH " + S.TYPED_VIEWS + """,
months AS (SELECT DISTINCT page_type, user_id, CAST(date_trunc('month', event_day) AS DATE) AS month
           FROM typed_views WHERE user_id IS NOT NULL AND page_type IS NOT NULL),
arrivals AS (
  SELECT m.month, m.page_type, 'active' AS kind,
    CASE WHEN NOT EXISTS (SELECT 1 FROM months b WHERE b.page_type = m.page_type AND b.user_id = m.user_id AND b.month < m.month)
         THEN 'new'
         WHEN EXISTS (SELECT 1 FROM months b WHERE b.page_type = m.page_type AND b.user_id = m.user_id
                      AND b.month = m.month - INTERVAL 1 MONTH) THEN 'stayed' ELSE 'came_back' END AS state
  FROM months m),
losses AS (
  SELECT CAST(m.month + INTERVAL 1 MONTH AS DATE) AS month, m.page_type, 'lost' AS kind, 'lost' AS state
  FROM months m WHERE NOT EXISTS (SELECT 1 FROM months b WHERE b.page_type = m.page_type AND b.user_id = m.user_id
                                  AND b.month = m.month + INTERVAL 1 MONTH))
SELECT month, page_type, count(*) FILTER (WHERE kind = 'active') AS active, count(*) FILTER (WHERE state = 'new') AS new,
  count(*) FILTER (WHERE state = 'stayed') AS stayed, count(*) FILTER (WHERE state = 'came_back') AS came_back,
  count(*) FILTER (WHERE state = 'lost') AS lost
FROM (FROM arrivals UNION ALL FROM losses) WHERE month <= (SELECT max(month) FROM months) GROUP BY month, page_type"""


def rf_feature_drift(spark: SparkSession, data_dir: str, first: dt.date = BACKFILL_FIRST, last: dt.date = BACKFILL_LAST,
                     page_types: Sequence[str] = MAIN_TYPES) -> DataFrame:
    """How far each feature's distribution over users moved from month to month."""
    features = H.point_in_time_long(_typed(spark, data_dir, page_types), month_starts(first, last), (30, 365))
    return M.distribution_shift(features, ("dur", "fre_30", "fre_365"))


_MONTHLY = "WITH " + S.TYPED_VIEWS + """,
refs AS (SELECT CAST(r AS DATE) AS ref_date FROM range(DATE '2016-02-01', DATE 'END', INTERVAL 1 MONTH) t(r)),
features AS (
  SELECT ref_date, user_id, page_type, min(date_diff('day', event_day, ref_date)) AS dur,
    count(*) FILTER (WHERE date_diff('day', event_day, ref_date) < 30) AS fre_30,
    count(*) FILTER (WHERE date_diff('day', event_day, ref_date) < 365) AS fre_365
  FROM typed_views JOIN refs ON event_day < ref_date WHERE page_type IN ('news', 'movies') GROUP BY 1, 2, 3)"""

FEATURE_DRIFT_SQL = _MONTHLY.replace("END'", "2024-07-02'") + """,
counts AS (SELECT ref_date, page_type, metric, value, count(*) AS n
           FROM (UNPIVOT features ON dur, fre_30, fre_365 INTO NAME metric VALUE value) GROUP BY 1, 2, 3, 4),
sizes AS (SELECT ref_date, page_type, metric, sum(n) AS users FROM counts GROUP BY 1, 2, 3),
points AS (
  SELECT c.ref_date, c.page_type, c.metric, c.users, p.users AS previous_users, v.value
  FROM sizes c JOIN sizes p ON p.page_type = c.page_type AND p.metric = c.metric AND p.ref_date = c.ref_date - INTERVAL 1 MONTH
  JOIN (SELECT DISTINCT page_type, metric, value FROM counts) v ON v.page_type = c.page_type AND v.metric = c.metric)
SELECT ref_date, page_type, metric, CAST(users AS BIGINT) AS users, CAST(previous_users AS BIGINT) AS previous_users,
       max(abs(upto / users - earlier / previous_users)) AS drift
FROM (SELECT p.*,
        coalesce((SELECT sum(n) FROM counts c WHERE c.ref_date = p.ref_date AND c.page_type = p.page_type
                  AND c.metric = p.metric AND c.value <= p.value), 0) AS upto,
        coalesce((SELECT sum(n) FROM counts c WHERE c.ref_date = p.ref_date - INTERVAL 1 MONTH AND c.page_type = p.page_type
                  AND c.metric = p.metric AND c.value <= p.value), 0) AS earlier
      FROM points p) GROUP BY ALL"""

RETURNS_LAST = dt.date(2024, 6, 1)


def rf_return_rates(spark: SparkSession, data_dir: str, first: dt.date = BACKFILL_FIRST, last: dt.date = RETURNS_LAST,
                    page_types: Sequence[str] = MAIN_TYPES) -> DataFrame:
    """How likely users of each recency and yearly frequency are to return within thirty days."""
    typed = _typed(spark, data_dir, page_types).where(F.col("user_id").isNotNull())
    return M.return_rates(H.point_in_time_long(typed, month_starts(first, last), (365,), return_days=30))


RETURN_RATES_SQL = _MONTHLY.replace("END'", "2024-06-02'") + """,
cases AS (
  SELECT f.*, EXISTS (SELECT 1 FROM typed_views v WHERE v.user_id = f.user_id AND v.page_type = f.page_type
                      AND v.event_day >= f.ref_date AND v.event_day < f.ref_date + INTERVAL 30 DAY) AS returned
  FROM features f WHERE user_id IS NOT NULL)
SELECT page_type, CAST(dur // 30 AS INTEGER) AS recency_step, fre_365, count(*) AS cases,
       count(*) FILTER (WHERE returned) AS returned, count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM cases GROUP BY ALL"""


def landing_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a web server's landing file did not come."""
    return M.feed_gaps(T.page_views(spark, data_dir))


LANDING_FILE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT regexp_extract(source_file, '[^/]*$') AS feed, CAST(ingest_ts AS DATE) AS day FROM page_views),
nexts AS (SELECT feed, day, coalesce(lead(day) OVER (PARTITION BY feed ORDER BY day),
                                     (SELECT CAST(max(ingest_ts) AS DATE) + 1 FROM page_views)) AS following FROM days)
SELECT feed, day + 1 AS first_missing, following - 1 AS last_missing, CAST(following - day - 1 AS BIGINT) AS missing_days
FROM nexts WHERE following > day + 1"""


def page_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a page drew at least five times its usual readers."""
    return M.traffic_spikes(V.dated_views(T.page_views(spark, data_dir)))


PAGE_TRAFFIC_SPIKES_SQL = "WITH " + S.VALID_VIEWS + """,
daily AS (SELECT event_day, web_pageid, count(DISTINCT user_id) AS readers FROM valid_views
          WHERE user_id IS NOT NULL AND web_pageid IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT d.event_day, d.web_pageid, d.readers, coalesce(sum(b.readers), 0) AS earlier
          FROM daily d LEFT JOIN daily b ON b.web_pageid = d.web_pageid AND b.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
          GROUP BY 1, 2, 3)
SELECT event_day, web_pageid, readers, earlier / 28 AS usual_readers FROM usual
WHERE readers >= 5 AND readers * 28 >= earlier * 5 AND event_day >= (SELECT min(event_day) + 28 FROM daily)"""


def rf_before_each_visit(spark: SparkSession, data_dir: str, page_types: Sequence[str] = MAIN_TYPES,
                         windows: Sequence[int] = MAIN_WINDOWS) -> DataFrame:
    """For every day a user came, their features as of that day and the page types they then viewed."""
    return M.features_before_visits(_typed(spark, data_dir, page_types), page_types, windows)


BEFORE_EACH_VISIT_SQL = "WITH " + S.TYPED_VIEWS + """,
counted AS (SELECT * FROM typed_views WHERE user_id IS NOT NULL AND page_type IN ('news', 'movies')),
visits AS (SELECT user_id, event_day AS ref_date, bool_or(page_type = 'news') AS viewed_news,
                  bool_or(page_type = 'movies') AS viewed_movies FROM counted GROUP BY 1, 2)
SELECT r.user_id, ref_date, """ + ", ".join(
    f"min(ref_date - event_day) FILTER (WHERE page_type = '{t}') AS pageview_{t}_dur, " + ", ".join(
        f"count(*) FILTER (WHERE page_type = '{t}' AND ref_date - event_day < {w}) AS pageview_{t}_fre_{w}"
        for w in MAIN_WINDOWS) for t in MAIN_TYPES) + """, viewed_news, viewed_movies
FROM visits r LEFT JOIN counted v ON v.user_id = r.user_id AND v.event_day < r.ref_date
GROUP BY r.user_id, ref_date, viewed_news, viewed_movies"""
