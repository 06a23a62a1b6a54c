"""Reports over the view log and the lookup: audiences, retention, sessions,
rankings, scores and data-quality checks.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; next to it
is a DuckDB statement of the same result, used by the tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_metrics.operators import activity as A
from activity_metrics.operators import metrics as M
from activity_metrics.operators import quality as Q
from activity_metrics.operators import scores as SC
from activity_metrics.operators import views as V
from activity_metrics.plans import sql as S
from activity_metrics.plans.features import MAIN_REFERENCE, MAIN_TYPES, MAIN_WINDOWS, feature_table
from activity_metrics.sources import tables as T


def _dated(spark, data_dir, keep=("user_id", "web_pageid")):
    return V.dated_views(T.page_views(spark, data_dir), keep=keep)


def _typed_all(spark, data_dir):
    """Valid views once per lookup row of their page, every non-NULL type."""
    return V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir))


# --- audiences over time -----------------------------------------------------

def daily_active_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and views per event day and page type."""
    typed = _typed_all(spark, data_dir)
    return A.active_users_by(typed, [F.col("event_day"), F.col("page_type")])


DAILY_ACTIVE_USERS_SQL = "WITH " + S.TYPED_VIEWS + """
SELECT event_day, page_type, count(DISTINCT user_id) AS users, count(*) AS views
FROM typed_views WHERE page_type IS NOT NULL GROUP BY event_day, page_type"""


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and views per calendar month, all pages known or not."""
    dated = _dated(spark, data_dir)
    return A.active_users_by(dated, [A.month_start("event_day").alias("month")])


MONTHLY_ACTIVE_USERS_SQL = "WITH " + S.VALID_VIEWS + """
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, count(DISTINCT user_id) AS users,
       count(*) AS views
FROM valid_views GROUP BY 1"""


def views_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per calendar year and page type."""
    typed = _typed_all(spark, data_dir)
    out = A.active_users_by(typed, [F.year("event_day").alias("year"), F.col("page_type")])
    return out.select("year", "page_type", "views", "users")


VIEWS_BY_YEAR_TYPE_SQL = "WITH " + S.TYPED_VIEWS + """
SELECT CAST(year(event_day) AS INTEGER) AS year, page_type, count(*) AS views,
       count(DISTINCT user_id) AS users
FROM typed_views WHERE page_type IS NOT NULL GROUP BY 1, 2"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-activity month active again k months later."""
    return A.retention_cohorts(_dated(spark, data_dir))


RETENTION_COHORTS_SQL = "WITH " + S.VALID_VIEWS + """,
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_day) AS DATE) AS month
           FROM valid_views WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS users
FROM months m JOIN cohorts c USING (user_id) GROUP BY 1, 2"""


def inter_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per returning user: visit days, mean and longest gap between them."""
    return A.inter_visit_gaps(_dated(spark, data_dir))


INTER_VISIT_GAPS_SQL = "WITH " + S.VALID_VIEWS + """,
days AS (SELECT DISTINCT user_id, event_day FROM valid_views WHERE user_id IS NOT NULL),
gaps AS (SELECT user_id, event_day,
                date_diff('day', lag(event_day) OVER (PARTITION BY user_id ORDER BY event_day),
                          event_day) AS gap FROM days)
SELECT user_id, count(*) AS n_visit_days,
       CAST(date_diff('day', min(event_day), max(event_day)) AS DOUBLE) / (count(*) - 1)
         AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY user_id HAVING count(*) >= 2"""


def sessionize_page_views(spark: SparkSession, data_dir: str, gap_minutes: int = 30
                          ) -> DataFrame:
    """Visits: runs of a user's views with no gap of more than 30 minutes."""
    pv = T.page_views(spark, data_dir).select("user_id", "event_date")
    timed = V.with_event_time(pv).where(F.col("event_ts").isNotNull())
    return A.sessionize(timed.select("user_id", "event_ts"), gap_minutes, V.partitions_for(pv)).select(
        "user_id", "session_start", "session_end", "views")


SESSIONIZE_SQL = "WITH " + S.VALID_VIEWS + """,
ordered AS (SELECT user_id, event_ts,
                   lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev
            FROM valid_views WHERE user_id IS NOT NULL),
flagged AS (SELECT *, CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS start FROM ordered),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY event_ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM flagged)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS views
FROM numbered GROUP BY user_id, session"""


# --- distributions and rankings ---------------------------------------------

def _views_per_user(spark, data_dir):
    pv = T.page_views(spark, data_dir).where(F.col("user_id").isNotNull())
    return pv.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have exactly n views, over all rows."""
    per_user = _views_per_user(spark, data_dir)
    return per_user.groupBy(F.col("views").alias("n_views")).agg(
        F.count(F.lit(1)).alias("users"))


USER_ACTIVITY_HISTOGRAM_SQL = """
SELECT n_views, count(*) AS users FROM (
  SELECT user_id, count(*) AS n_views FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY n_views"""


def top_users_by_views(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The users with the most rows (ties to the smaller id)."""
    per_user = _views_per_user(spark, data_dir)
    return A.top_k(per_user, k, [F.desc("views"), F.asc("user_id")], ["user_id", "views"])


TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, user_id) AS INTEGER) AS rank, user_id, views
FROM (SELECT user_id, count(*) AS views FROM page_views WHERE user_id IS NOT NULL
      GROUP BY user_id)
ORDER BY views DESC, user_id LIMIT 20"""


def top_pages_per_type(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most viewed pages of each page type."""
    dated = _dated(spark, data_dir, keep=("web_pageid",)).withColumn("page", F.col("web_pageid"))
    typed = V.join_page_lookup(dated, V.filter_page_types(T.page_lookup(spark, data_dir), None))
    counts = typed.groupBy("page_type", F.col("page").alias("web_pageid")).agg(
        F.count(F.lit(1)).alias("views"))
    return A.top_k_per_group(counts, "page_type", k, [F.desc("views"), F.asc("web_pageid")],
                             ["web_pageid", "views"])


TOP_PAGES_PER_TYPE_SQL = "WITH " + S.VALID_VIEWS + """,
counts AS (
  SELECT l.webpage_type AS page_type, v.web_pageid, count(*) AS views
  FROM valid_views v JOIN page_lookup l ON v.web_pageid = l.web_pageid
  WHERE l.webpage_type IS NOT NULL GROUP BY 1, 2)
SELECT page_type, rank, web_pageid, views FROM (
  SELECT page_type, CAST(row_number() OVER (PARTITION BY page_type
           ORDER BY views DESC, web_pageid) AS INTEGER) AS rank, web_pageid, views
  FROM counts) WHERE rank <= 10"""


def user_type_overlap(spark: SparkSession, data_dir: str,
                      page_types: Sequence[str] = ("news", "movies", "sport")) -> DataFrame:
    """Users viewing both types, for each pair of the given types."""
    return A.pair_overlap(_typed_all(spark, data_dir), page_types)


USER_TYPE_OVERLAP_SQL = "WITH " + S.TYPED_VIEWS + """,
ut AS (SELECT DISTINCT user_id, page_type FROM typed_views
       WHERE user_id IS NOT NULL AND page_type IN ('news', 'movies', 'sport')),
pairs AS (SELECT * FROM (VALUES ('movies', 'news'), ('movies', 'sport'), ('news', 'sport'))
          p(type_a, type_b))
SELECT p.type_a, p.type_b,
  (SELECT count(*) FROM ut a JOIN ut b ON a.user_id = b.user_id
   WHERE a.page_type = p.type_a AND b.page_type = p.type_b) AS users
FROM pairs p"""


def page_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's views and share of all counted views."""
    counts = _typed_all(spark, data_dir).groupBy("page_type").agg(
        F.count(F.lit(1)).alias("views"))
    return A.share_of_total(counts, "views")


PAGE_TYPE_SHARE_SQL = "WITH " + S.TYPED_VIEWS + """
SELECT page_type, count(*) AS views, count(*) / sum(count(*)) OVER () AS share
FROM typed_views WHERE page_type IS NOT NULL GROUP BY page_type"""


def type_recency_summary(spark: SparkSession, data_dir: str,
                         reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """Per type: qualifying users, users active in the last month, recency spread."""
    typed = V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                            reference_date=reference_date, drop_invalid=False)
    long = M.rf_long(typed, reference_date, (30,))
    return long.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("fre_30") > 0).alias("active_30"),
        F.avg("dur").cast("double").alias("mean_dur"),
        F.max("dur").cast("long").alias("max_dur"),
    )


TYPE_RECENCY_SUMMARY_SQL = "WITH " + S.TYPED_VIEWS + f""",
long AS ({S.rf_long_select(MAIN_REFERENCE, (30,))})
SELECT page_type, count(*) AS users, count(*) FILTER (WHERE fre_30 > 0) AS active_30,
       avg(dur) AS mean_dur, max(dur) AS max_dur
FROM long GROUP BY page_type"""


def late_rows_by_arrival_day(spark: SparkSession, data_dir: str, late_days: int = 4
                             ) -> DataFrame:
    """Per arrival day: rows arriving ``late_days`` or more days after their event day."""
    dated = _dated(spark, data_dir, keep=("ingest_ts",))
    lag = F.datediff(F.to_date("ingest_ts"), F.col("event_day"))
    late = dated.select(F.to_date("ingest_ts").alias("ingest_day"), lag.alias("lag")) \
        .where(F.col("lag") >= late_days)
    return late.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag").cast("int").alias("max_lag_days"))


LATE_ROWS_SQL = "WITH " + S.VALID_VIEWS + """
SELECT CAST(ingest_ts AS DATE) AS ingest_day, count(*) AS late_rows,
       CAST(max(date_diff('day', event_day, CAST(ingest_ts AS DATE))) AS INTEGER) AS max_lag_days
FROM valid_views WHERE date_diff('day', event_day, CAST(ingest_ts AS DATE)) >= 4
GROUP BY 1"""


# --- data quality ------------------------------------------------------------

def page_views_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report of the view log."""
    return Q.quality_report(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir))


QUALITY_REPORT_SQL = """
WITH flags AS (
  SELECT *, regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            AND try_strptime(event_date, '%d/%m/%Y %H:%M') IS NOT NULL AS good_date
  FROM page_views),
top AS (SELECT user_id, count(*) AS n FROM page_views WHERE user_id IS NOT NULL
        GROUP BY user_id ORDER BY n DESC, user_id LIMIT 1)
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
  count(*) FILTER (WHERE web_pageid IS NULL) AS null_page_rows,
  count(*) FILTER (WHERE good_date IS NOT TRUE) AS bad_date_rows,
  count(*) FILTER (WHERE web_pageid IS NOT NULL
                   AND web_pageid NOT IN (SELECT web_pageid FROM page_lookup)) AS unknown_page_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_views)) AS duplicate_rows,
  (SELECT user_id FROM top) AS top_user_id,
  (SELECT n FROM top) AS top_user_rows
FROM flags"""


def page_views_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once with identical content, with copy counts."""
    return Q.exact_copies(T.page_views(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT user_id, event_date, web_pageid, source_file, ingest_ts, count(*) AS copies
FROM page_views GROUP BY ALL HAVING count(*) >= 2"""


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views delivered by more than one landing file."""
    return Q.redeliveries(T.page_views(spark, data_dir))


REDELIVERED_SQL = """
SELECT user_id, event_date, web_pageid, count(DISTINCT source_file) AS n_files,
       count(*) AS n_rows, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM page_views GROUP BY user_id, event_date, web_pageid
HAVING count(DISTINCT source_file) >= 2"""


def unknown_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed page ids missing from the lookup, with their traffic."""
    return Q.unknown_pages(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir))


UNKNOWN_PAGES_SQL = """
SELECT web_pageid, count(*) AS views, count(DISTINCT user_id) AS users FROM page_views
WHERE web_pageid IS NOT NULL AND web_pageid NOT IN (SELECT web_pageid FROM page_lookup)
GROUP BY web_pageid"""


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages listed more than once in the lookup."""
    return Q.lookup_conflicts(T.page_lookup(spark, data_dir))


LOOKUP_CONFLICTS_SQL = """
SELECT web_pageid, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(webpage_type)
         FILTER (WHERE webpage_type IS NOT NULL))), []) AS types,
       bool_or(webpage_type IS NULL) AS has_null_type
FROM page_lookup GROUP BY web_pageid HAVING count(*) >= 2"""


def lookup_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type spellings that differ from their trimmed, lower-cased form."""
    return Q.type_variants(T.page_lookup(spark, data_dir))


LOOKUP_TYPE_VARIANTS_SQL = """
SELECT webpage_type, clean, pages FROM (
  SELECT webpage_type, lower(regexp_replace(webpage_type, '^[ \t]+|[ \t]+$', '', 'g')) AS clean,
         count(DISTINCT web_pageid) AS pages
  FROM page_lookup WHERE webpage_type IS NOT NULL GROUP BY webpage_type)
WHERE clean <> webpage_type OR clean = ''"""


# --- recency / frequency scores ---------------------------------------------

def news_readers(spark: SparkSession, data_dir: str,
                 reference_date: dt.date = MAIN_REFERENCE, page_type: str = "news"
                 ) -> DataFrame:
    """Per reader of one type: recency (dur) and views in the last year (fre_365)."""
    typed = V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                            [page_type], reference_date, drop_invalid=False)
    return M.rf_long(typed, reference_date, (365,), [page_type]).select(
        "user_id", "dur", "fre_365")


NEWS_READERS = S.TYPED_VIEWS + f""",
readers AS (
  SELECT user_id, min({S.age_sql(MAIN_REFERENCE)}) AS dur,
         count(*) FILTER (WHERE {S.age_sql(MAIN_REFERENCE)} < 365) AS fre_365
  FROM typed_views WHERE page_type = 'news' AND event_day < {S.date_literal(MAIN_REFERENCE)}
  GROUP BY user_id),
scored AS (
  SELECT user_id, dur, fre_365,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY dur) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY fre_365) - 1) / count(*) OVER ()) AS INTEGER)
      AS f_score
  FROM readers)"""


def rf_score_quintiles(spark: SparkSession, data_dir: str,
                       reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """Each news reader's recency and frequency scores, 1 to 5, by rank."""
    scored = SC.rf_scores(news_readers(spark, data_dir, reference_date))
    return scored.select("user_id", "dur", "fre_365", "r_score", "f_score")


SCORE_QUINTILES_SQL = "WITH " + NEWS_READERS + """
SELECT user_id, dur, fre_365, r_score, f_score FROM scored"""


def rf_segment_matrix(spark: SparkSession, data_dir: str,
                      reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """News readers per recency-score by frequency-score cell."""
    return SC.segment_matrix(SC.rf_scores(news_readers(spark, data_dir, reference_date)))


SEGMENT_MATRIX_SQL = "WITH " + NEWS_READERS + """
SELECT r_score, f_score, count(*) AS users FROM scored GROUP BY 1, 2"""


def rf_top_frequent_users(spark: SparkSession, data_dir: str,
                          reference_date: dt.date = MAIN_REFERENCE, k: int = 100
                          ) -> DataFrame:
    """The most frequent news readers of the last year (non-NULL users)."""
    readers = news_readers(spark, data_dir, reference_date).where(F.col("user_id").isNotNull())
    return A.top_k(readers, k, [F.desc("fre_365"), F.asc("dur"), F.asc("user_id")],
                   ["user_id", "fre_365", "dur"])


TOP_FREQUENT_USERS_SQL = "WITH " + NEWS_READERS + """
SELECT CAST(row_number() OVER (ORDER BY fre_365 DESC, dur, user_id) AS INTEGER) AS rank,
       user_id, fre_365, dur
FROM readers WHERE user_id IS NOT NULL ORDER BY fre_365 DESC, dur, user_id LIMIT 100"""


# --- feature monitoring -------------------------------------------------------

def feature_profile(wide: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Per metric column of a wide feature table: users with a value, users
    without one, zeros, mean, min and max.

    One global aggregate computes every statistic of every column at once
    (map-side partial aggregates, a single-row result), which is then
    unpivoted to one row per metric; the user rows are never multiplied.
    """
    columns = [c for c in wide.columns if c != user_col]
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v.isNull()).alias(f"m{i}"),
                 F.count_if(v == 0).alias(f"z{i}"), F.avg(v).alias(f"a{i}"),
                 F.min(v).cast("long").alias(f"lo{i}"), F.max(v).cast("long").alias(f"hi{i}")]
    one = wide.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"n{i}").alias("users"),
                              F.col(f"m{i}").alias("missing"), F.col(f"z{i}").alias("zeros"),
                              F.col(f"a{i}").cast("double").alias("mean"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(columns)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def rf_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the main feature table: coverage and spread of every column."""
    return feature_profile(feature_table(spark, data_dir))


def _profile_sql() -> str:
    names = M.metric_columns(MAIN_TYPES, M.METRIC_KINDS, MAIN_WINDOWS)
    parts = [f"""SELECT '{n}' AS metric, count("{n}") AS users,
  count(*) FILTER (WHERE "{n}" IS NULL) AS missing, count(*) FILTER (WHERE "{n}" = 0) AS zeros,
  avg("{n}") AS mean, min("{n}") AS min, max("{n}") AS max FROM wide""" for n in names]
    wide = S.rf_wide_select(MAIN_TYPES, MAIN_REFERENCE, MAIN_WINDOWS)
    return "WITH " + S.TYPED_VIEWS + f",\nwide AS ({wide})\n" + "\nUNION ALL\n".join(parts)


FEATURE_PROFILE_SQL = _profile_sql()


# Recency bands in days, as (label, lowest age, highest age); the last is open.
RECENCY_BANDS = (("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365),
                 ("366+", 366, None))


def recency_band(dur: F.Column) -> F.Column:
    expr = None
    for label, lo, hi in RECENCY_BANDS:
        cond = (dur >= lo) if hi is None else (dur >= lo) & (dur <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rf_recency_bands(spark: SparkSession, data_dir: str,
                     page_types: Sequence[str] = MAIN_TYPES,
                     reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """Users per page type and recency band as of the reference date, with
    their views in the last year: how fresh each type's audience is."""
    typed = V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                            page_types, reference_date, drop_invalid=False)
    long = M.rf_long(typed, reference_date, (365,), page_types)
    return long.groupBy("page_type", recency_band(F.col("dur")).alias("band")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("fre_365").cast("long").alias("views_365"))


RECENCY_BANDS_SQL = "WITH " + S.TYPED_VIEWS + f""",
long AS ({S.rf_long_select(MAIN_REFERENCE, (365,), where="page_type IN ('news', 'movies')")})
SELECT page_type,
  CASE WHEN dur <= 7 THEN '1-7' WHEN dur <= 30 THEN '8-30' WHEN dur <= 90 THEN '31-90'
       WHEN dur <= 365 THEN '91-365' ELSE '366+' END AS band,
  count(*) AS users, CAST(sum(fre_365) AS BIGINT) AS views_365
FROM long GROUP BY 1, 2"""


def rf_weekly_active_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct users per page type (weeks start on Monday) and the
    change from the type's previous active week, for trend monitoring.

    The window runs over one row per (type, week), so its partitions are
    bounded by the number of weeks of history.
    """
    typed = _typed_all(spark, data_dir)
    weekly = typed.groupBy(F.date_trunc("week", "event_day").cast("date").alias("week"),
                           "page_type").agg(F.count_distinct("user_id").alias("users"))
    previous = F.lag("users").over(Window.partitionBy("page_type").orderBy("week"))
    return weekly.withColumn("change", (F.col("users") - previous).cast("long"))


WEEKLY_ACTIVE_TYPES_SQL = "WITH " + S.TYPED_VIEWS + """,
weekly AS (
  SELECT CAST(date_trunc('week', event_day) AS DATE) AS week, page_type,
         count(DISTINCT user_id) AS users
  FROM typed_views WHERE page_type IS NOT NULL GROUP BY 1, 2)
SELECT week, page_type, users,
       users - lag(users) OVER (PARTITION BY page_type ORDER BY week) AS change
FROM weekly"""
