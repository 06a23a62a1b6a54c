"""Preparing page views for feature work: parse, cut off, type and partition.

Every operator here is a narrow DataFrame transformation except the lookup
join, which broadcasts the (small, checked) lookup so that the view log is
never shuffled for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_metrics.functions.dates import (
    as_date,
    parse_event_day,
    parse_event_time,
)


# Rows that one task groups or sorts at once.
ROWS_PER_PARTITION = 500_000


def partitions_for(rows: DataFrame, per_partition: int = ROWS_PER_PARTITION) -> int:
    """How many partitions ``rows`` needs so that a task's memory doesn't grow with the log.

    At least one per core.  Counting a stored table reads only its footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_partition))


def partitions_beyond_session(rows: DataFrame) -> int | None:
    """The partitions that ``rows`` needs, or None if the session's shuffle partitions are enough."""
    needed = partitions_for(rows)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def with_event_time(views: DataFrame, text_col: str = "event_date",
                    ts_col: str = "event_ts", day_col: str = "event_day") -> DataFrame:
    """Add the parsed event time and day of the day-first text column.

    Both are NULL where the text is not an exact, real ``dd/MM/yyyy HH:mm``.
    """
    return views.withColumns({
        ts_col: parse_event_time(text_col),
        day_col: parse_event_day(text_col),
    })


def dated_views(views: DataFrame, text_col: str = "event_date",
                day_col: str = "event_day", keep: Sequence[str] = ("user_id", "web_pageid"),
                drop_invalid: bool = True) -> DataFrame:
    """Views as ``keep`` columns plus the parsed day.

    Rows with NULL, malformed or impossible times are dropped (or, with
    ``drop_invalid=False``, kept with a NULL day for a consumer that ignores
    them anyway); repeats stay.
    """
    day = parse_event_day(text_col)
    out = views.select(*keep, day.alias(day_col))
    return out.where(F.col(day_col).isNotNull()) if drop_invalid else out


def filter_before_date(views: DataFrame, reference_date: dt.date | str,
                       day_col: str = "event_day") -> DataFrame:
    """Point-in-time cutoff: keep views whose day is strictly before the date.

    A view on the reference date itself is removed whatever its time.
    """
    return views.where(F.col(day_col) < F.lit(as_date(reference_date)))


def filter_page_types(lookup: DataFrame, page_types: Sequence[str] | None,
                      type_col: str = "webpage_type") -> DataFrame:
    """Keep lookup rows whose type is one of ``page_types`` (exact match).

    With ``page_types=None`` every row with a non-NULL type is kept.
    """
    if page_types is None:
        return lookup.where(F.col(type_col).isNotNull())
    return lookup.where(F.col(type_col).isin(list(page_types)))


def join_page_lookup(views: DataFrame, lookup: DataFrame, key: str = "web_pageid",
                     type_col: str = "webpage_type", out_type_col: str = "page_type") -> DataFrame:
    """Give each view its page type; the page key is dropped.

    Inner equi-join: views of NULL or unknown pages drop out, and a page listed
    twice in the lookup yields the view twice.  Spark broadcasts a lookup below its
    byte threshold, so the view log is not shuffled for the join.
    """
    side = lookup.select(F.col(key), F.col(type_col).alias(out_type_col))
    return views.join(side, on=key, how="inner").drop(key)


def typed_views(views: DataFrame, lookup: DataFrame,
                page_types: Sequence[str] | None = None,
                reference_date: dt.date | str | None = None,
                day_col: str = "event_day", user_col: str = "user_id",
                extra: Sequence[str] = (),
                ) -> DataFrame:
    """Dated views (``user_id``, ``event_day``, ``web_pageid``) joined to the
    requested types, optionally cut off before ``reference_date``.

    Returns ``user_id, event_day, page_type`` plus ``extra`` columns.
    """
    if reference_date is not None:
        views = filter_before_date(views, reference_date, day_col)
    views = views.select(user_col, day_col, "web_pageid", *extra)
    lookup = filter_page_types(lookup, page_types)
    return join_page_lookup(views, lookup)


def counted_views(page_views: DataFrame, lookup: DataFrame,
                  page_types: Sequence[str] | None = None,
                  reference_date: dt.date | str | None = None,
                  extra: Sequence[str] = (),
                  drop_invalid: bool = True) -> DataFrame:
    """Raw page views to typed, dated views: the input of every feature.

    Keeps views with a valid time text, before the reference date when one is
    given, on pages with a lookup row of a requested type (each such row
    counts the view once).  Returns ``user_id, event_day, page_type`` plus
    ``extra`` raw columns.

    ``drop_invalid=False`` skips the validity filter and the cutoff and leaves
    them to the consumer (``rf_metrics`` applies both inside its aggregate):
    the lookup join runs on the raw rows and only views of requested types
    have their time text parsed, once each.
    """
    if not drop_invalid:
        raw = page_views.select("user_id", "web_pageid", "event_date", *extra)
        typed = join_page_lookup(raw, filter_page_types(lookup, page_types))
        return typed.select("user_id", parse_event_day("event_date").alias("event_day"),
                            "page_type", *extra)
    dated = dated_views(page_views, keep=("user_id", "web_pageid", *extra))
    return typed_views(dated, lookup, page_types, reference_date, extra=extra)


def repartition_by_user(views: DataFrame, num_partitions: int | None,
                        user_col: str = "user_id") -> DataFrame:
    """Hash-partition rows by user into ``num_partitions`` partitions.

    Rows are unchanged; all rows of a user (the NULL user included) share a
    partition.  ``None`` leaves the plan alone.
    """
    if num_partitions is None:
        return views
    if isinstance(num_partitions, bool) or not isinstance(num_partitions, int) \
            or num_partitions < 1:
        raise ValueError(f"partition count must be a positive int, got {num_partitions!r}")
    return views.repartition(num_partitions, user_col)


def age_column(day_col: str | Column, reference_date: dt.date | str) -> Column:
    day = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.datediff(F.lit(as_date(reference_date)), day).cast("long")
