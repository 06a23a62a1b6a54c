"""The feature job end to end on CSV files.

Reads the event CSV files and the lookup CSV files with fixed schemas,
computes the wide feature table, writes it as a folder of CSV parts
(``<output>/``) and exports it as one merged CSV file (``<output>.csv``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from activity_metrics.operators import metrics as M
from activity_metrics.operators import views as V
from activity_metrics.plans import ingest as IJ
from activity_metrics.plans import sql as S
from activity_metrics.plans.features import MAIN_REFERENCE, MAIN_TYPES, MAIN_WINDOWS
from activity_metrics.sinks.csv import export_single_csv, write_csv_parts
from activity_metrics.sources.csv import scan_lookup_csv, scan_page_views_csv


def rf_csv_job(spark: SparkSession, events_path: str, lookup_path: str, output: str,
               page_types: Sequence[str] = MAIN_TYPES,
               reference_date: dt.date = MAIN_REFERENCE,
               windows: Sequence[int] = MAIN_WINDOWS,
               metrics: Sequence[str] = M.METRIC_KINDS,
               num_partitions: int | None = None) -> DataFrame:
    """Run the job; return the merged file read back with its schema."""
    events = scan_page_views_csv(spark, events_path)
    lookup = scan_lookup_csv(spark, lookup_path)
    typed = V.counted_views(events, lookup, page_types, drop_invalid=False)
    table = V.repartition_by_user(
        M.rf_metrics(typed, page_types, reference_date, windows, metrics), num_partitions)
    write_csv_parts(table, output)
    single = export_single_csv(spark.read.schema(table.schema).option("header", True)
                               .csv(output), f"{output.rstrip('/')}.csv")
    return spark.read.schema(table.schema).option("header", True).csv(single)


def _csv_job_sql() -> str:
    typed = """,
typed_views AS (
  SELECT j.usr AS user_id, CAST(j.ts AS DATE) AS event_day, nullif(l.webpage_type, '') AS page_type
  FROM classified_lines j JOIN page_lookup l ON j.page = l.web_pageid WHERE j.ok)
"""
    return ("WITH " + IJ.LINE_FIELDS + typed
            + S.rf_wide_select(MAIN_TYPES, MAIN_REFERENCE, MAIN_WINDOWS))


# The job's result stated over the line and lookup tables.
CSV_JOB_FEATURES_SQL = _csv_job_sql()
