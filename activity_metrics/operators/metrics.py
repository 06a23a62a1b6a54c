"""Recency and frequency features.

For a reference date ``R`` and a typed view on day ``d``, ``age = R - d`` in
calendar days.  Only views with ``age >= 1`` count.

* recency, ``pageview_{T}_dur``: the smallest age of the user's ``T`` views
  over all history; NULL when the user has none.
* frequency, ``pageview_{T}_fre_{W}``: the number of the user's ``T`` views
  with ``age < W`` (so a 365-day window holds ages 1 to 364); 0 when none.
  Repeated views all count; windows overlap.

A user gets a row when they have at least one counted view of a requested
type, however old.  The NULL user is one group.

The wide table is one hash aggregate on the user: Spark plans a partial
(map-side) aggregate, one shuffle of partial rows and a final aggregate, so a
user with a third of all views costs no more shuffle than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_metrics.functions.dates import as_date, window_start

RECENCY = "dur"
FREQUENCY = "fre"
METRIC_KINDS = (RECENCY, FREQUENCY)
DEFAULT_PREFIX = "pageview"


def validate_request(page_types: Sequence[str], metrics: Sequence[str],
                     windows: Sequence[int]) -> None:
    """Raise ``ValueError`` for a request that cannot give a sound table."""
    if not page_types:
        raise ValueError("at least one page type is required")
    if not metrics:
        raise ValueError("at least one metric is required")
    unknown = [m for m in metrics if m not in METRIC_KINDS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; use 'dur' and/or 'fre'")
    if FREQUENCY in metrics and not windows:
        raise ValueError("frequency needs at least one time window")
    for w in windows:
        if isinstance(w, bool) or not isinstance(w, int):
            raise ValueError(f"time windows must be integers, got {w!r}")
    if len(set(windows)) != len(list(windows)):
        raise ValueError("time windows repeat")
    folded = [t.lower() for t in page_types]
    if len(set(folded)) != len(folded):
        raise ValueError("page types repeat when case is ignored")


def metric_columns(page_types: Sequence[str], metrics: Sequence[str],
                   windows: Sequence[int] = (), prefix: str = DEFAULT_PREFIX,
                   ) -> list[str]:
    """Ordered metric column names of a request (user column excluded).

    Per type in request order: recency first if requested, then frequency per
    window in request order.
    """
    validate_request(page_types, metrics, windows)
    names = []
    for t in page_types:
        if RECENCY in metrics:
            names.append(f"{prefix}_{t}_{RECENCY}")
        if FREQUENCY in metrics:
            names.extend(f"{prefix}_{t}_{FREQUENCY}_{w}" for w in windows)
    return names


def _count(cond: Column, weight_col: str | None) -> Column:
    if weight_col is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight_col))), F.lit(0)).cast("long")


def _recency(ref: dt.date, latest_day: Column) -> Column:
    return F.datediff(F.lit(ref), latest_day).cast("long")


def rf_metrics(typed: DataFrame, page_types: Sequence[str],
               reference_date: dt.date | str, windows: Sequence[int] = (),
               metrics: Sequence[str] = METRIC_KINDS, user_col: str = "user_id",
               day_col: str = "event_day", type_col: str = "page_type",
               weight_col: str | None = None, prefix: str = DEFAULT_PREFIX,
               partitions: int | None = None) -> DataFrame:
    """The wide feature table: one row per user, columns in request order.

    ``typed`` holds one row per typed view (``user``, ``day``, ``type``), or
    one row per group of identical views when ``weight_col`` holds the group
    size.  The cutoff and type filter are applied here, so unfiltered input is
    safe.  All types and windows come from a single aggregate over one scan.

    A task then holds the wide rows of its share of users, which the session's
    shuffle partitions fix.  For more users than these hold, give ``partitions``:
    views are first counted per day in so many partitions, unless ``weight_col``
    says that they are, then dealt out by user.
    """
    names = metric_columns(page_types, metrics, windows, prefix)
    ref = as_date(reference_date)
    day, ptype = F.col(day_col), F.col(type_col)
    # The cutoff sits inside the aggregates rather than in a filter, so the
    # day (often parsed from text) is computed once per row instead of once
    # per pushed-down predicate; users without a counted view are dropped
    # after the aggregate.
    counted = day < F.lit(ref)
    rows = typed.where(ptype.isin(list(page_types)))
    if partitions is not None:
        if weight_col is None:
            weight_col = "_views"
            rows = (rows.repartition(partitions, user_col, day_col)
                    .groupBy(user_col, day_col, type_col).agg(F.count(F.lit(1)).alias(weight_col)))
        rows = rows.repartition(partitions, user_col)
    exprs = []
    for t in page_types:
        is_t = (ptype == F.lit(t)) & counted
        if RECENCY in metrics:
            exprs.append(_recency(ref, F.max(F.when(is_t, day))))
        if FREQUENCY in metrics:
            for w in windows:
                exprs.append(_count(is_t & (day > window_start(ref, w)), weight_col))
    aggs = [e.alias(n) for e, n in zip(exprs, names)]
    out = rows.groupBy(user_col).agg(*aggs, F.max(counted).alias("_counted"))
    return out.where(F.col("_counted")).drop("_counted")


def long_metric_names(windows: Sequence[int]) -> list[str]:
    return [RECENCY] + [f"{FREQUENCY}_{w}" for w in windows]


def rf_long(typed: DataFrame, reference_date: dt.date | str, windows: Sequence[int],
            page_types: Sequence[str] | None = None, user_col: str = "user_id",
            day_col: str = "event_day", type_col: str = "page_type",
            weight_col: str | None = None) -> DataFrame:
    """Recency and frequency at (user, page type) grain, in long form.

    Columns: user, ``page_type``, ``dur``, ``fre_{W}`` per window.  Every
    non-NULL type is its own type unless ``page_types`` narrows them.  Suited
    to many page types, where a wide table would pass Spark's codegen field
    limit.
    """
    ref = as_date(reference_date)
    day, ptype = F.col(day_col), F.col(type_col)
    cond = ptype.isNotNull()
    if page_types is not None:
        cond = cond & ptype.isin(list(page_types))
    # As in rf_metrics, the cutoff lives in the aggregates so a parsed day is
    # computed once per row; groups without a counted view are dropped after.
    counted = day < F.lit(ref)
    aggs = [_recency(ref, F.max(F.when(counted, day))).alias(RECENCY)]
    aggs += [_count(counted & (day > window_start(ref, w)), weight_col)
             .alias(f"{FREQUENCY}_{w}") for w in windows]
    out = (typed.where(cond).groupBy(user_col, type_col)
           .agg(*aggs, F.max(counted).alias("_counted"))
           .where(F.col("_counted")).drop("_counted"))
    return out.withColumnRenamed(type_col, "page_type") if type_col != "page_type" else out


def pivot_long_to_wide(long: DataFrame, page_types: Sequence[str], windows: Sequence[int],
                       metrics: Sequence[str] = METRIC_KINDS, user_col: str = "user_id",
                       type_col: str = "page_type", prefix: str = DEFAULT_PREFIX,
                       ) -> DataFrame:
    """Fold (user, type) rows into one wide row per user for ``page_types``.

    Recency stays NULL for a type the user lacks; frequency becomes 0.  A type
    with no rows at all still gets its columns.  Each user has at most one row
    per type, so the fold is a conditional ``max`` in one aggregate.
    """
    names = metric_columns(page_types, metrics, windows, prefix)
    ptype = F.col(type_col)
    exprs = []
    for t in page_types:
        is_t = ptype == F.lit(t)
        if RECENCY in metrics:
            exprs.append(F.max(F.when(is_t, F.col(RECENCY))).cast("long"))
        if FREQUENCY in metrics:
            for w in windows:
                value = F.max(F.when(is_t, F.col(f"{FREQUENCY}_{w}")))
                exprs.append(F.coalesce(value, F.lit(0)).cast("long"))
    rows = long.where(ptype.isin(list(page_types)))
    return rows.groupBy(user_col).agg(*[e.alias(n) for e, n in zip(exprs, names)])


def partial_metrics(typed: DataFrame, page_types: Sequence[str],
                    reference_date: dt.date | str, windows: Sequence[int] = (),
                    metrics: Sequence[str] = METRIC_KINDS, user_col: str = "user_id",
                    day_col: str = "event_day", type_col: str = "page_type",
                    prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per (user, type) rows carrying the wide columns: the row's own type
    columns hold its metrics and every other type's columns are NULL.

    This is the first half of the sum-based fold (see ``sum_partial_metrics``);
    ``rf_metrics`` gives the same table in one step.
    """
    names = metric_columns(page_types, metrics, windows, prefix)
    ref = as_date(reference_date)
    day, ptype = F.col(day_col), F.col(type_col)
    rows = typed.where((day < F.lit(ref)) & ptype.isin(list(page_types)))
    exprs = []
    for t in page_types:
        is_t = ptype == F.lit(t)
        if RECENCY in metrics:
            exprs.append(F.when(is_t, _recency(ref, F.max(day))))
        if FREQUENCY in metrics:
            for w in windows:
                exprs.append(F.when(is_t, F.count_if(day > window_start(ref, w))))
    return rows.groupBy(user_col, type_col).agg(*[e.alias(n) for e, n in zip(exprs, names)])


def fill_null_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL by 0 in ``columns`` only."""
    return df.na.fill(0, subset=list(columns))


def null_zero_recency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn 0 back into NULL in the recency ``columns``.

    A summed recency of 0 means the user had no view of the type, since a
    counted view always has an age of at least 1.
    """
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in columns})


def sum_partial_metrics(partial: DataFrame, columns: Sequence[str],
                        user_col: str = "user_id") -> DataFrame:
    """Sum zero-filled partial rows per user (at most one addend is non-zero)."""
    filled = fill_null_metrics(partial, columns)
    return filled.groupBy(user_col).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def recency_columns(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c.endswith(f"_{RECENCY}")]


def pack_metrics(wide: DataFrame, user_col: str = "user_id") -> DataFrame:
    """A wide feature table with all metrics of a user in one array, ``values``.

    Tables of different requests then fit into one.
    """
    return wide.select(user_col, F.array(*[F.col(f"`{c}`").cast("long") for c in wide.columns if c != user_col])
                       .alias("values"))


def unpack_metrics(packed: DataFrame, names: Sequence[str], user_col: str = "user_id") -> DataFrame:
    """The wide feature table of ``pack_metrics`` again, its columns named ``names``."""
    return packed.select(user_col, *[F.col("values")[i].alias(n) for i, n in enumerate(names)])


def wide_to_long(packed: DataFrame, names_col: str, keep: Sequence[str] = (), user_col: str = "user_id",
                 metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Unpivot a packed feature table to (user, metric, value); NULLs are kept.

    ``names_col`` holds the names of each row's ``values``.
    """
    return packed.select(*keep, user_col, names_col, F.posexplode("values").alias("_at", value_col)).select(
        *keep, user_col, F.col(names_col)[F.col("_at")].alias(metric_col), value_col)
