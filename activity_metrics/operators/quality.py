"""Health checks of the view log and the page lookup.

They find exact copies, re-deliveries, unknown pages, conflicting lookup rows
and type spellings that silently drop out of exact type matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_metrics.functions.dates import parse_event_day
from activity_metrics.operators.views import partitions_for

VIEW_COLUMNS = ["user_id", "event_date", "web_pageid", "source_file", "ingest_ts"]


def known_pages(lookup: DataFrame) -> DataFrame:
    """Distinct page ids of the lookup (bounded by the lookup's size)."""
    return lookup.select("web_pageid").where(F.col("web_pageid").isNotNull()).distinct()


def distinct_rows(views: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Each distinct row once, with its number of ``copies``.

    Grouping treats NULLs as equal.  Most rows occur once, so they are dealt into
    partitions of bounded size before they are counted, not after.
    """
    dealt = views.repartition(partitions_for(views), *columns)
    return dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def exact_copies(views: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies."""
    return distinct_rows(views, columns).where(F.col("copies") >= 2)


def redeliveries(views: DataFrame) -> DataFrame:
    """(user, event_date text, page) groups delivered by two or more files."""
    return views.groupBy("user_id", "event_date", "web_pageid").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    ).where(F.col("n_files") >= 2)


def unknown_pages(views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Viewed page ids absent from the lookup, with views and distinct users."""
    pages = views.where(F.col("web_pageid").isNotNull())
    unknown = pages.join(known_pages(lookup), "web_pageid", "left_anti")
    return unknown.groupBy("web_pageid").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
    )


def lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Pages listed two or more times, with their distinct types (sorted by
    code point) and whether any row has a NULL type."""
    return lookup.groupBy("web_pageid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("webpage_type")).alias("types"),
        F.max(F.col("webpage_type").isNull()).alias("has_null_type"),
    ).where(F.col("n_rows") >= 2)


def clean_type(type_col: str = "webpage_type") -> F.Column:
    """A type with leading and trailing spaces and tabs removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(type_col), r"\A[ \t]+|[ \t]+\z", ""))


def type_variants(lookup: DataFrame) -> DataFrame:
    """Stored type spellings whose clean form differs from them or is empty."""
    types = lookup.where(F.col("webpage_type").isNotNull()).groupBy("webpage_type").agg(
        F.count_distinct("web_pageid").alias("pages"))
    out = types.withColumn("clean", clean_type())
    return (out.where((F.col("clean") != F.col("webpage_type")) | (F.col("clean") == ""))
            .select("webpage_type", "clean", "pages"))


def quality_report(views: DataFrame, lookup: DataFrame) -> DataFrame:
    """One-row health report of the view log.

    Three aggregation levels, no joins between results: rows are first
    counted per distinct row (exact copies collapse), then per user (carrying
    every partial count), then once globally, where the heaviest user is the
    ``max_by`` of its row count with ties to the smaller id.
    """
    flagged = distinct_rows(views).join(
        known_pages(lookup).withColumn("_known", F.lit(True)),
        "web_pageid", "left")
    c = F.col("copies")
    bad_date = parse_event_day("event_date").isNull()
    unknown = F.col("web_pageid").isNotNull() & F.col("_known").isNull()
    per_user = flagged.groupBy("user_id").agg(
        F.sum(c).alias("n"),
        F.count(F.lit(1)).alias("distinct_n"),
        F.sum(F.when(F.col("web_pageid").isNull(), c).otherwise(0)).alias("null_page"),
        F.sum(F.when(bad_date, c).otherwise(0)).alias("bad_date"),
        F.sum(F.when(unknown, c).otherwise(0)).alias("unknown_page"),
    )
    user = F.col("user_id")
    rank_key = F.when(user.isNotNull(), F.struct(F.col("n"), -user))
    return per_user.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.sum(F.when(user.isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_user_rows"),
        F.sum("null_page").cast("long").alias("null_page_rows"),
        F.sum("bad_date").cast("long").alias("bad_date_rows"),
        F.sum("unknown_page").cast("long").alias("unknown_page_rows"),
        (F.sum("n") - F.sum("distinct_n")).cast("long").alias("duplicate_rows"),
        F.max_by(user, rank_key).alias("top_user_id"),
        F.max(F.when(user.isNotNull(), F.col("n"))).cast("long").alias("top_user_rows"),
    )


def merged_views(parsed: DataFrame) -> DataFrame:
    """Each page view once, with copies and re-deliveries merged.

    Rows with the same user, event time and page are one view, NULLs alike.  The
    file is that of the first arrival; of several, the first in binary order, so
    the order of the input doesn't matter.  Copies are merged before the shuffle.
    """
    first = F.min(F.struct("ingest_ts", "source_file"))
    merged = (parsed.where(F.col("event_ts").isNotNull()).groupBy("user_id", "event_ts", "web_pageid")
              .agg(first.alias("first"), F.count("*").alias("deliveries")))
    return merged.select("user_id", "event_ts", F.to_date("event_ts").alias("event_day"), "web_pageid",
                         F.col("first.ingest_ts").alias("first_ingest"), F.col("first.source_file").alias("source_file"), "deliveries")
