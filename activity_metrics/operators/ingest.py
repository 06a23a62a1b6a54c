"""Validating raw event CSV lines with file and line provenance.

The input is one row per physical line: ``file_name``, ``line_no`` (from 1)
and ``line``.  Line 1 of each file is its header.  A data line is accepted
when, after dropping one trailing ``\\r``, it gives exactly three CSV fields
(quotes optional) with a valid ``dd/MM/yyyy HH:mm`` time second and a 64-bit
integer page third; the user (first field) becomes NULL when it is not an
integer, without rejecting the line.  Lines are parsed by Spark's CSV parser
(``from_csv``), the same one that reads CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_metrics.sources.csv import CORRUPT_COLUMN, RAW_EVENT_SCHEMA, typed_event_fields

ACCEPTED, REJECTED, HEADER = "accepted", "rejected", "header"

_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def strip_one_cr(line: F.Column) -> F.Column:
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status (header, accepted or rejected) and typed fields.

    Output: file_name, line_no, line, status, user_id, event_ts, event_day,
    web_pageid (typed fields are NULL unless accepted).
    """
    text = strip_one_cr(F.col("line"))
    parsed = F.from_csv(text, RAW_EVENT_SCHEMA.simpleString(), _CSV_OPTIONS)
    raw = lines.select("file_name", "line_no", "line", parsed.alias("_f")).select(
        "file_name", "line_no", "line", "_f.*")
    typed = typed_event_fields(raw)
    status = (F.when(F.col("line_no") == 1, F.lit(HEADER))
              .when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    keep = F.col("accepted") & (F.col("line_no") != 1)
    return typed.select(
        "file_name", "line_no", "line", status.alias("status"),
        *[F.when(keep, F.col(c)).alias(c) for c in ("user_id", "event_ts", "event_day",
                                                     "web_pageid")],
    )


def accepted_events(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", "user_id", "event_ts", "event_day", "web_pageid")


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == REJECTED).select("file_name", "line_no", "line")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, data lines, accepted, rejected, and whether line 1 ends in CR."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") != HEADER).alias("data_lines"),
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").endswith("\r"))),
                   F.lit(False)).alias("crlf"),
    )
