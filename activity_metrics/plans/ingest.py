"""Ingest jobs: raw CSV lines and the page-view log into typed tables.

Each ingest makes one pass over its input and writes one table partitioned
by outcome, so the accepted rows and the quarantined rows come from the same
scan and always add up to the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.operators import ingest as I
from activity_metrics.operators import quality as Q
from activity_metrics.operators import views as V
from activity_metrics.plans import sql as S
from activity_metrics.sources import tables as T
from activity_metrics.workspace import new_output_dir

# A CSV line split into three fields, quotes optional, after one trailing CR
# is dropped; used by the reference statements below.
LINE_FIELDS = r"""
lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM fact_csv_lines
),
fields AS (
  SELECT *, regexp_full_match(text, '([^,"]*|"[^"]*"),([^,"]*|"[^"]*"),([^,"]*|"[^"]*")') AS three,
         regexp_extract(text, '^([^,"]*|"[^"]*"),([^,"]*|"[^"]*"),([^,"]*|"[^"]*")$', 1) AS f1,
         regexp_extract(text, '^([^,"]*|"[^"]*"),([^,"]*|"[^"]*"),([^,"]*|"[^"]*")$', 2) AS f2,
         regexp_extract(text, '^([^,"]*|"[^"]*"),([^,"]*|"[^"]*"),([^,"]*|"[^"]*")$', 3) AS f3
  FROM lines
),
unquoted AS (
  SELECT *, CASE WHEN f1 LIKE '"%"' THEN f1[2:-2] ELSE f1 END AS u,
            CASE WHEN f2 LIKE '"%"' THEN f2[2:-2] ELSE f2 END AS d,
            CASE WHEN f3 LIKE '"%"' THEN f3[2:-2] ELSE f3 END AS p
  FROM fields
),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(d, '%d/%m/%Y %H:%M') END AS ts,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS page,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS usr
  FROM unquoted
),
classified_lines AS (
  SELECT *, (line_no > 1 AND three AND ts IS NOT NULL AND page IS NOT NULL) AS ok FROM checked
)"""


def ingest_event_lines(lines: DataFrame, output_path: str) -> str:
    """Classify raw lines and write them once, partitioned by ``status``
    (accepted, rejected, header).  Accepted rows carry typed fields; rejected
    rows keep the raw line for review."""
    classified = I.classify_lines(lines)
    classified = classified.withColumn(
        "line", F.when(F.col("status") != I.ACCEPTED, F.col("line")))
    classified.write.mode("overwrite").partitionBy("status").parquet(output_path)
    return output_path


def _status(spark: SparkSession, path: str, status: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == status)


def events_csv_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None
                      ) -> DataFrame:
    """Typed events from the raw CSV lines, with file and line provenance."""
    path = ingest_event_lines(T.read_table(spark, data_dir, "fact_csv_lines"),
                              output_path or new_output_dir(spark, "csv_ingest"))
    return I.accepted_events(_status(spark, path, I.ACCEPTED))


EVENTS_CSV_INGEST_SQL = "WITH " + LINE_FIELDS + """
SELECT file_name, line_no, usr AS user_id, ts AS event_ts, CAST(ts AS DATE) AS event_day,
       page AS web_pageid
FROM classified_lines WHERE ok"""


def events_csv_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None
                          ) -> DataFrame:
    """The raw data lines that the ingest rejects, with their location."""
    path = ingest_event_lines(T.read_table(spark, data_dir, "fact_csv_lines"),
                              output_path or new_output_dir(spark, "csv_ingest"))
    return I.rejected_lines(_status(spark, path, I.REJECTED))


EVENTS_CSV_QUARANTINE_SQL = "WITH " + LINE_FIELDS + """
SELECT file_name, line_no, line FROM classified_lines WHERE line_no > 1 AND NOT ok"""


def csv_ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming file: lines, data lines, accepted, rejected and line ending."""
    return I.file_summary(I.classify_lines(T.read_table(spark, data_dir, "fact_csv_lines")))


CSV_INGEST_FILE_SUMMARY_SQL = "WITH " + LINE_FIELDS + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE line_no > 1 AND NOT ok) AS rejected,
       coalesce(bool_or(line_no = 1 AND line LIKE '%' || chr(13)), false) AS crlf
FROM classified_lines GROUP BY file_name"""


# --- the page-view log as a day-partitioned typed table ----------------------

PARSED_VIEW_COLUMNS = ["user_id", "event_ts", "event_day", "web_pageid", "source_file",
                       "ingest_ts"]


def page_views_by_day(spark: SparkSession, data_dir: str, output_path: str | None = None
                      ) -> DataFrame:
    """The typed page-view table, partitioned by event day, read back."""
    path = output_path or new_output_dir(spark, "views_by_day")
    build_day_partitions(spark, T.page_views(spark, data_dir), path)
    return read_day_partitions(spark, path)


def build_day_partitions(spark: SparkSession, page_views: DataFrame, output_path: str) -> str:
    """Parse the log once and write it partitioned by ``status`` and
    ``event_day``: ``status=valid`` holds the typed views, one folder per
    event day, and ``status=quarantine`` the rows whose time text is invalid.

    Readers prune days by folder, so a job that needs days before a date never
    opens later days.
    """
    parsed = V.with_event_time(page_views).withColumn(
        "status", F.when(F.col("event_day").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("quarantine")))
    # Rebalance lets adaptive execution split a heavy day across several
    # writers and merge light days, instead of one task per day.
    (parsed.hint("rebalance", "status", "event_day")
     .write.mode("overwrite").partitionBy("status", "event_day").parquet(output_path))
    return output_path


def read_day_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The valid, day-partitioned views; filters on ``event_day`` prune folders."""
    return (spark.read.parquet(path).where(F.col("status") == "valid")
            .select(*PARSED_VIEW_COLUMNS))


def read_quarantined_views(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).where(F.col("status") == "quarantine")
            .select("user_id", "event_date", "web_pageid", "source_file", "ingest_ts"))


PAGE_VIEWS_BY_DAY_SQL = "WITH " + S.VALID_VIEWS + """
SELECT user_id, event_ts, event_day, web_pageid, source_file, ingest_ts FROM valid_views"""


# --- the clean log: each view once --------------------------------------------

CLEAN_VIEW_COLUMNS = ["user_id", "event_ts", "event_day", "web_pageid", "first_ingest", "source_file", "deliveries"]


def deduplicated_page_views(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The clean view log, written partitioned by event day and read back."""
    path = output_path or new_output_dir(spark, "clean_views")
    merged = Q.merged_views(V.with_event_time(T.page_views(spark, data_dir)))
    (merged.hint("rebalance", "event_day")
     .write.mode("overwrite").partitionBy("event_day").parquet(path))
    return spark.read.schema(merged.schema).parquet(path).select(*CLEAN_VIEW_COLUMNS)


DEDUPLICATED_VIEWS_SQL = "WITH " + S.VALID_VIEWS + """
SELECT user_id, event_ts, event_day, web_pageid, min(ingest_ts) AS first_ingest,
       arg_min(source_file, (ingest_ts, source_file)) AS source_file, count(*) AS deliveries
FROM valid_views GROUP BY user_id, event_ts, event_day, web_pageid"""


# --- the view log stored by user ----------------------------------------------

def store_by_user(views: DataFrame, path: str, parts: int) -> DataFrame:
    """``views`` written in ``parts`` buckets by user and read back as a table.

    Spark knows the buckets from the table's definition, which is kept in the
    session's catalog under a name of its own.
    """
    table = f"views_by_user_{uuid.uuid4().hex}"
    (views.repartition(parts, "user_id").write.bucketBy(parts, "user_id")
     .option("path", path).saveAsTable(table, format="parquet"))
    return views.sparkSession.table(table)
