"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw page-view log: user_id, event_date (text), web_pageid,
    source_file, ingest_ts."""
    return read_table(spark, data_dir, "page_views")


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page id to page type: web_pageid, webpage_type."""
    return read_table(spark, data_dir, "page_lookup")


def shared_web_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ``events`` table seen as page views.

    user_id = user_id, event_day = date of ts, web_pageid = integer ``k`` of
    the JSON text ``props`` (NULL when props or k is missing).
    """
    events = read_table(spark, data_dir, "events")
    return events.select(
        F.col("user_id"),
        F.to_date("ts").alias("event_day"),
        F.get_json_object("props", "$.k").try_cast("bigint").alias("web_pageid"),
    )


def part_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``part`` table as a page lookup: p_partkey to lower-cased p_type."""
    part = read_table(spark, data_dir, "part")
    return part.select(
        F.col("p_partkey").alias("web_pageid"),
        F.lower("p_type").alias("webpage_type"),
    )
