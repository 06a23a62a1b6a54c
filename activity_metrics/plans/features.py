"""Feature jobs over a data folder holding ``page_views`` and ``page_lookup``.

Each job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the standard request, and returns a lazy DataFrame.  Next to each job is
a DuckDB statement of the same result, used by the tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.functions.dates import (
    as_date,
    case_page_type as case_type,
    event_age_days as age_days_expr,
    in_trailing_window as window_flag,
)
from activity_metrics.operators import metrics as M
from activity_metrics.operators import views as V
from activity_metrics.plans import sql as S
from activity_metrics.sinks.csv import export_single_csv, write_csv_parts
from activity_metrics.sources import tables as T
from activity_metrics.workspace import new_output_dir

# The standard request of the feature job.
MAIN_TYPES = ("news", "movies")
MAIN_REFERENCE = dt.date(2019, 10, 12)
MAIN_WINDOWS = (365, 730, 1460, 2920)


def _typed(spark, data_dir, page_types=None, reference_date=None, extra=()):
    return V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                           page_types, reference_date, extra=extra)


# --- column expressions over every view -------------------------------------

def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view with its parsed event time and day (NULL when invalid)."""
    pv = T.page_views(spark, data_dir).select("user_id", "event_date", "web_pageid")
    return V.with_event_time(pv)


PARSE_EVENT_DATE_SQL = """
SELECT user_id, event_date, web_pageid,
       CASE WHEN regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_date, '%d/%m/%Y %H:%M') END AS event_ts,
       CAST(CASE WHEN regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_date, '%d/%m/%Y %H:%M') END AS DATE) AS event_day
FROM page_views"""


def filter_before_date(spark: SparkSession, data_dir: str,
                       reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """Valid views strictly before the reference date (user_id, event_day, web_pageid)."""
    dated = V.dated_views(T.page_views(spark, data_dir))
    return V.filter_before_date(dated, reference_date).select("user_id", "event_day", "web_pageid")


FILTER_BEFORE_DATE_SQL = "WITH " + S.VALID_VIEWS + f"""
SELECT user_id, event_day, web_pageid FROM valid_views
WHERE event_day < {S.date_literal(MAIN_REFERENCE)}"""


def filter_page_types(spark: SparkSession, data_dir: str,
                      page_types: Sequence[str] = MAIN_TYPES) -> DataFrame:
    """Lookup rows of the requested types, matched exactly."""
    return V.filter_page_types(T.page_lookup(spark, data_dir), page_types)


FILTER_PAGE_TYPES_SQL = """
SELECT web_pageid, webpage_type FROM page_lookup WHERE webpage_type IN ('news', 'movies')"""


def join_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid view once per lookup row of its page: user_id, event_day, webpage_type."""
    dated = V.dated_views(T.page_views(spark, data_dir))
    typed = V.join_page_lookup(dated, T.page_lookup(spark, data_dir),
                               out_type_col="webpage_type")
    return typed.select("user_id", "event_day", "webpage_type")


JOIN_PAGE_LOOKUP_SQL = "WITH " + S.TYPED_VIEWS + """
SELECT user_id, event_day, page_type AS webpage_type FROM typed_views"""


def event_age_days(spark: SparkSession, data_dir: str,
                   reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """Days from each valid view's day to the reference date (may be 0 or negative)."""
    dated = V.dated_views(T.page_views(spark, data_dir))
    return dated.select("user_id", "event_day", "web_pageid",
                        age_days_expr("event_day", reference_date).alias("age_days"))


EVENT_AGE_DAYS_SQL = "WITH " + S.VALID_VIEWS + f"""
SELECT user_id, event_day, web_pageid,
       CAST({S.age_sql(MAIN_REFERENCE)} AS INTEGER) AS age_days
FROM valid_views"""


def in_trailing_window(spark: SparkSession, data_dir: str,
                       reference_date: dt.date = MAIN_REFERENCE,
                       windows: Sequence[int] = MAIN_WINDOWS) -> DataFrame:
    """Per valid view and window W, whether 1 <= age < W."""
    dated = V.dated_views(T.page_views(spark, data_dir))
    flags = [window_flag("event_day", w, reference_date).alias(f"in_{w}") for w in windows]
    return dated.select("user_id", "event_day", "web_pageid", *flags)


IN_TRAILING_WINDOW_SQL = "WITH " + S.VALID_VIEWS + "\nSELECT user_id, event_day, web_pageid, " + \
    ", ".join(f"({S.age_sql(MAIN_REFERENCE)} >= 1 AND {S.age_sql(MAIN_REFERENCE)} < {w}) AS in_{w}"
              for w in MAIN_WINDOWS) + " FROM valid_views"


def case_page_type(spark: SparkSession, data_dir: str,
                   reference_date: dt.date = MAIN_REFERENCE, page_type: str = "news",
                   window_days: int = 365) -> DataFrame:
    """Per typed view, the age only for one type, and a 1 only inside one window.

    These are the conditional values that the feature aggregates consume.
    """
    dated = V.dated_views(T.page_views(spark, data_dir))
    typed = V.join_page_lookup(dated, T.page_lookup(spark, data_dir),
                               out_type_col="webpage_type")
    age = age_days_expr("event_day", reference_date)
    inside = window_flag("event_day", window_days, reference_date)
    return typed.select(
        "user_id", "event_day", "webpage_type",
        case_type("webpage_type", page_type, age).alias(f"{page_type}_age"),
        case_type("webpage_type", page_type, F.lit(1), inside).alias(f"{page_type}_in_{window_days}"),
    )


CASE_PAGE_TYPE_SQL = "WITH " + S.TYPED_VIEWS + f"""
SELECT user_id, event_day, page_type AS webpage_type,
  CASE WHEN page_type = 'news' THEN CAST({S.age_sql(MAIN_REFERENCE)} AS INTEGER) END AS news_age,
  CASE WHEN page_type = 'news' AND {S.age_sql(MAIN_REFERENCE)} >= 1
        AND {S.age_sql(MAIN_REFERENCE)} < 365 THEN 1 END AS news_in_365
FROM typed_views"""


# --- the feature table and its parts -----------------------------------------

def feature_table(spark: SparkSession, data_dir: str,
                  page_types: Sequence[str] = MAIN_TYPES,
                  reference_date: dt.date = MAIN_REFERENCE,
                  windows: Sequence[int] = MAIN_WINDOWS,
                  metrics: Sequence[str] = M.METRIC_KINDS,
                  num_partitions: int | None = None) -> DataFrame:
    """The wide recency/frequency table of one request over page_views.

    Plan: scan -> broadcast lookup join (type filter pushed into the lookup
    scan) -> partial aggregate -> one shuffle on user -> final aggregate.
    The day is parsed once per view; the cutoff is part of the aggregate.
    ``num_partitions`` hash-partitions the result (one row per user) by user
    into that many partitions.  Partitioning the views themselves before the
    aggregate would ship every raw view of a heavy user to one task; the
    result has a single row per user, so it cannot be skewed.  A log too large
    for the session's shuffle partitions is counted per day first.
    """
    log = T.page_views(spark, data_dir)
    typed = V.counted_views(log, T.page_lookup(spark, data_dir), page_types, reference_date, drop_invalid=False)
    table = M.rf_metrics(typed, page_types, reference_date, windows, metrics,
                         partitions=V.partitions_beyond_session(log))
    return V.repartition_by_user(table, num_partitions)


MAIN_FEATURES_SQL = S.rf_wide_sql(MAIN_TYPES, MAIN_REFERENCE, MAIN_WINDOWS)


def project_typed_events(spark: SparkSession, data_dir: str,
                         page_types: Sequence[str] = MAIN_TYPES,
                         reference_date: dt.date = MAIN_REFERENCE) -> DataFrame:
    """The typed events the feature aggregate consumes: valid views before the
    reference date on pages of the requested types, as user_id, event_day,
    page_type (the page key is dropped after the join)."""
    return _typed(spark, data_dir, page_types, reference_date)


TYPED_EVENTS_SQL = "WITH " + S.TYPED_VIEWS + f"""
SELECT user_id, event_day, page_type FROM typed_views
WHERE event_day < {S.date_literal(MAIN_REFERENCE)} AND page_type IN ('news', 'movies')"""


def agg_user_page_type(spark: SparkSession, data_dir: str,
                       page_types: Sequence[str] = MAIN_TYPES,
                       reference_date: dt.date = MAIN_REFERENCE,
                       windows: Sequence[int] = MAIN_WINDOWS) -> DataFrame:
    """Recency and frequency at (user, page type) grain for the requested types."""
    typed = V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                            page_types, reference_date, drop_invalid=False)
    return M.rf_long(typed, reference_date, windows, page_types)


USER_PAGE_TYPE_SQL = "WITH " + S.TYPED_VIEWS + "\n" + S.rf_long_select(
    MAIN_REFERENCE, MAIN_WINDOWS, where="page_type IN ('news', 'movies')")


def agg_recency(spark: SparkSession, data_dir: str,
                page_types: Sequence[str] = MAIN_TYPES,
                reference_date: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Days since each user's latest view of each type before the reference date."""
    return feature_table(spark, data_dir, page_types, reference_date, (), (M.RECENCY,))


RECENCY_2019_SQL = S.rf_wide_sql(MAIN_TYPES, dt.date(2019, 1, 1), (), ("dur",))


def agg_frequency(spark: SparkSession, data_dir: str,
                  page_types: Sequence[str] = ("news",),
                  reference_date: dt.date = dt.date(2017, 10, 12),
                  windows: Sequence[int] = (365, 730)) -> DataFrame:
    """News views per user in each trailing window before the reference date."""
    return feature_table(spark, data_dir, page_types, reference_date, windows, (M.FREQUENCY,))


NEWS_FREQUENCY_2017_SQL = S.rf_wide_sql(("news",), dt.date(2017, 10, 12), (365, 730), ("fre",))


def rf_long_by_type(spark: SparkSession, data_dir: str,
                    reference_date: dt.date = MAIN_REFERENCE,
                    windows: Sequence[int] = MAIN_WINDOWS) -> DataFrame:
    """Recency and frequency per (user, page type), for every stored type."""
    typed = V.counted_views(T.page_views(spark, data_dir), T.page_lookup(spark, data_dir),
                            None, reference_date, drop_invalid=False)
    return M.rf_long(typed, reference_date, windows)


LONG_BY_TYPE_SQL = "WITH " + S.TYPED_VIEWS + "\n" + S.rf_long_select(MAIN_REFERENCE, MAIN_WINDOWS)


def pivot_long_to_wide(spark: SparkSession, data_dir: str,
                       page_types: Sequence[str] = MAIN_TYPES,
                       reference_date: dt.date = MAIN_REFERENCE,
                       windows: Sequence[int] = (365, 730)) -> DataFrame:
    """The long (user, type) table folded into the wide table of the requested types."""
    long = rf_long_by_type(spark, data_dir, reference_date, windows)
    return M.pivot_long_to_wide(long, page_types, windows)


PIVOT_LONG_TO_WIDE_SQL = S.rf_wide_sql(MAIN_TYPES, MAIN_REFERENCE, (365, 730))


def fill_null_metrics(spark: SparkSession, data_dir: str,
                      page_types: Sequence[str] = MAIN_TYPES,
                      reference_date: dt.date = MAIN_REFERENCE,
                      windows: Sequence[int] = (365,)) -> DataFrame:
    """Per (user, type) partial rows with NULL metrics replaced by 0."""
    typed = _typed(spark, data_dir, page_types, reference_date)
    partial = M.partial_metrics(typed, page_types, reference_date, windows)
    return M.fill_null_metrics(partial, M.metric_columns(page_types, M.METRIC_KINDS, windows))


FILL_NULL_METRICS_SQL = "WITH " + S.TYPED_VIEWS + f"""
SELECT user_id, page_type,
  CAST(CASE WHEN page_type = 'news' THEN min({S.age_sql(MAIN_REFERENCE)}) ELSE 0 END AS BIGINT)
    AS pageview_news_dur,
  CAST(count(*) FILTER (WHERE page_type = 'news' AND {S.age_sql(MAIN_REFERENCE)} < 365) AS BIGINT)
    AS pageview_news_fre_365,
  CAST(CASE WHEN page_type = 'movies' THEN min({S.age_sql(MAIN_REFERENCE)}) ELSE 0 END AS BIGINT)
    AS pageview_movies_dur,
  CAST(count(*) FILTER (WHERE page_type = 'movies' AND {S.age_sql(MAIN_REFERENCE)} < 365) AS BIGINT)
    AS pageview_movies_fre_365
FROM typed_views
WHERE event_day < {S.date_literal(MAIN_REFERENCE)} AND page_type IN ('news', 'movies')
GROUP BY user_id, page_type"""


def null_zero_recency(spark: SparkSession, data_dir: str,
                      page_types: Sequence[str] = MAIN_TYPES,
                      reference_date: dt.date = MAIN_REFERENCE,
                      windows: Sequence[int] = (365,)) -> DataFrame:
    """Summed per-user rows with recency 0 (no view of the type) turned into NULL."""
    typed = _typed(spark, data_dir, page_types, reference_date)
    columns = M.metric_columns(page_types, M.METRIC_KINDS, windows)
    summed = M.sum_partial_metrics(
        M.partial_metrics(typed, page_types, reference_date, windows), columns)
    return M.null_zero_recency(summed, M.recency_columns(columns))


NULL_ZERO_RECENCY_SQL = S.rf_wide_sql(MAIN_TYPES, MAIN_REFERENCE, (365,))


def repartition_by_user(spark: SparkSession, data_dir: str,
                        num_partitions: int = 16) -> DataFrame:
    """The raw page-view log hash-partitioned by user; rows unchanged."""
    return V.repartition_by_user(T.page_views(spark, data_dir), num_partitions)


REPARTITION_BY_USER_SQL = "SELECT user_id, event_date, web_pageid, source_file, ingest_ts FROM page_views"


WIDE_TYPES = ("news", "movies", "sport", "music", "weather", "travel", "shopping", "games",
              "podcasts", "kids")
WIDE_REFERENCE = dt.date(2024, 6, 1)
WIDE_WINDOWS = (7, 30, 90, 365)


def rf_wide_many_types(spark: SparkSession, data_dir: str,
                       page_types: Sequence[str] = WIDE_TYPES,
                       reference_date: dt.date = WIDE_REFERENCE,
                       windows: Sequence[int] = WIDE_WINDOWS) -> DataFrame:
    """Wide table for all ten page types and four short windows (51 columns)."""
    return feature_table(spark, data_dir, page_types, reference_date, windows)


MANY_TYPES_SQL = S.rf_wide_sql(WIDE_TYPES, WIDE_REFERENCE, WIDE_WINDOWS)


# --- written outputs ---------------------------------------------------------

def rf_table_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                 page_types: Sequence[str] = MAIN_TYPES,
                 reference_date: dt.date = MAIN_REFERENCE,
                 windows: Sequence[int] = MAIN_WINDOWS,
                 num_partitions: int | None = None) -> DataFrame:
    """The whole feature job on the page-view table, written as a Parquet
    feature table (replacing earlier output) and read back."""
    path = output_path or new_output_dir(spark, "feature_table")
    table = feature_table(spark, data_dir, page_types, reference_date, windows,
                          num_partitions=num_partitions)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_parts_export(spark: SparkSession, data_dir: str, output_path: str | None = None
                     ) -> DataFrame:
    """The main feature table written as a folder of CSV parts with headers,
    then read back with its fixed schema."""
    path = output_path or new_output_dir(spark, "csv_parts")
    table = feature_table(spark, data_dir)
    write_csv_parts(table, path)
    return spark.read.schema(table.schema).option("header", True).csv(path)


def csv_single_file_export(spark: SparkSession, data_dir: str, output_file: str | None = None
                           ) -> DataFrame:
    """The main feature table exported as exactly one CSV file, read back."""
    path = output_file or new_output_dir(spark, "csv_single") + "/features.csv"
    table = feature_table(spark, data_dir)
    export_single_csv(table, path)
    return spark.read.schema(table.schema).option("header", True).csv(path)


# --- the shared star-schema tables as event sources -------------------------

SHARED_TYPES = ("promo", "economy")
WEB_REFERENCE = dt.date(2024, 1, 15)
WEB_WINDOWS = (3, 7, 14, 30)
RETAIL_REFERENCE = dt.date(2000, 1, 1)
RETAIL_WINDOWS = (365, 730, 1460, 2920)


def rf_shared_events_web(spark: SparkSession, data_dir: str,
                         page_types: Sequence[str] = SHARED_TYPES,
                         reference_date: dt.date = WEB_REFERENCE,
                         windows: Sequence[int] = WEB_WINDOWS) -> DataFrame:
    """Features of promo and economy views on the shared ``events`` table,
    with ``part`` (lower-cased type) as the page lookup."""
    views = T.shared_web_views(spark, data_dir)
    typed = V.typed_views(views, T.part_type_lookup(spark, data_dir), page_types,
                          reference_date)
    return M.rf_metrics(typed, page_types, reference_date, windows)


SHARED_WEB_SQL = f"""
WITH typed_views AS (
  SELECT e.user_id, CAST(e.ts AS DATE) AS event_day, lower(p.p_type) AS page_type
  FROM events e
  JOIN part p ON TRY_CAST(json_extract_string(e.props, '$.k') AS BIGINT) = p.p_partkey
)
{S.rf_wide_select(SHARED_TYPES, WEB_REFERENCE, WEB_WINDOWS)}"""


def retail_purchases(spark: SparkSession, data_dir: str, page_types: Sequence[str],
                     reference_date: dt.date) -> DataFrame:
    """Line items as weighted typed 'views': customer, order day, part type
    and the number of the order's lines of that type.

    Lines are typed by a lookup join with the part table narrowed to the
    requested types (broadcast when proven small), then counted per order and
    type in a map-side combined aggregate keyed by the order.  That aggregate
    is already partitioned by order key, so the join with the orders (cut off
    before the reference date) shuffles only the orders side, and moves one
    row per order instead of one per line.  The order key is unique on the
    orders side, so the join has no skewed key.
    """
    ref = as_date(reference_date)
    parts = V.filter_page_types(T.part_type_lookup(spark, data_dir), page_types)
    lines = T.read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey"), F.col("l_partkey").alias("web_pageid"))
    typed_lines = V.join_page_lookup(lines, parts)
    per_order = typed_lines.groupBy("l_orderkey").agg(
        *[F.count_if(F.col("page_type") == F.lit(t)).alias(f"_n{i}")
          for i, t in enumerate(page_types)])
    orders = T.read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("user_id"),
        F.to_date("o_orderdate").alias("event_day"))
    orders = V.filter_before_date(orders, ref)
    joined = per_order.join(orders, "l_orderkey")
    per_type = F.array(*[F.struct(F.lit(t).alias("page_type"), F.col(f"_n{i}").alias("n"))
                         for i, t in enumerate(page_types)])
    return (joined.select("user_id", "event_day", F.explode(per_type).alias("t"))
            .select("user_id", "event_day", "t.page_type", "t.n").where(F.col("n") > 0))


def rf_shared_retail(spark: SparkSession, data_dir: str,
                     page_types: Sequence[str] = SHARED_TYPES,
                     reference_date: dt.date = RETAIL_REFERENCE,
                     windows: Sequence[int] = RETAIL_WINDOWS) -> DataFrame:
    """Features of customers' purchases of promo and economy parts."""
    typed = retail_purchases(spark, data_dir, page_types, reference_date)
    return M.rf_metrics(typed, page_types, reference_date, windows, weight_col="n")


SHARED_RETAIL_SQL = f"""
WITH typed_views AS (
  SELECT o.o_custkey AS user_id, CAST(o.o_orderdate AS DATE) AS event_day,
         lower(p.p_type) AS page_type
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN part p ON l.l_partkey = p.p_partkey
)
{S.rf_wide_select(SHARED_TYPES, RETAIL_REFERENCE, RETAIL_WINDOWS)}"""
