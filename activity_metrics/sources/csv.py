"""CSV readers for the event log and the page lookup.

Schemas are fixed, never inferred, and bind to CSV fields by position; the
header line of each file is skipped.  Ids are read as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from activity_metrics.functions.dates import parse_event_day, parse_event_time

LOOKUP_SCHEMA = StructType([
    StructField("web_pageid", LongType()),
    StructField("webpage_type", StringType()),
])

CORRUPT_COLUMN = "_corrupt_record"

# Raw event fields read as text, plus the parser's record of lines whose field
# count is not three.
RAW_EVENT_SCHEMA = StructType([
    StructField("user_text", StringType()),
    StructField("date_text", StringType()),
    StructField("page_text", StringType()),
    StructField(CORRUPT_COLUMN, StringType()),
])

# An optional sign and ASCII digits: the text of a 64-bit integer id.
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"


def scan_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the page lookup from CSV files with a header.

    Types keep case, inner and surrounding white space and accents; an empty
    field reads as NULL.
    """
    raw = (spark.read.schema(LOOKUP_SCHEMA)
           .options(header=True, ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, mode="PERMISSIVE")
           .csv(path))
    return raw.withColumn("webpage_type", F.nullif(F.col("webpage_type"), F.lit("")))


def strict_bigint(text) -> F.Column:
    """The 64-bit integer written by ``text``, NULL unless it is exactly an
    optional sign and digits that fit in 64 bits (no spaces, no fraction)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(INTEGER_SHAPE), col.try_cast("bigint"))


def typed_event_fields(raw: DataFrame) -> DataFrame:
    """From raw text fields to typed events, with an acceptance flag.

    A line is accepted when it has exactly three fields, a valid day-first
    time and a 64-bit integer page.  The user becomes NULL when it is not an
    integer; that does not reject the line.
    """
    ts = parse_event_time("date_text")
    page = strict_bigint("page_text")
    return raw.select(
        "*",
        strict_bigint("user_text").alias("user_id"),
        ts.alias("event_ts"),
        parse_event_day("date_text").alias("event_day"),
        page.alias("web_pageid"),
        (F.col(CORRUPT_COLUMN).isNull() & ts.isNotNull() & page.isNotNull()).alias("accepted"),
    )


def _raw_events(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(RAW_EVENT_SCHEMA)
            .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def scan_page_views_csv(spark: SparkSession, path: str) -> DataFrame:
    """Event CSV files as raw page views: ``user_id, event_date, web_pageid``.

    Lines with a wrong field count or a non-integer page are dropped.  The time
    stays text, so a consumer can join the pages first and parse only what is
    left.
    """
    raw = _raw_events(spark, path).where(F.col(CORRUPT_COLUMN).isNull())
    return (raw.select(strict_bigint("user_text").alias("user_id"), F.col("date_text").alias("event_date"),
                       strict_bigint("page_text").alias("web_pageid")).where("web_pageid is not null"))


def scan_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read event CSV files (``user, "dd/MM/yyyy HH:mm", page`` with a header).

    Returns the accepted events as ``user_id, event_ts, event_day,
    web_pageid``; lines with a wrong field count, an invalid time or a
    non-integer page are dropped.  CRLF and LF endings both work.
    """
    typed = typed_event_fields(_raw_events(spark, path))
    return typed.where("accepted").select("user_id", "event_ts", "event_day", "web_pageid")
