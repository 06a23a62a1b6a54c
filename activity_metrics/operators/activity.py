"""Activity profiles of the view log: audiences over time, retention, return
gaps, sessions and rankings.

Every per-user window here runs over rows first reduced to one per user and
calendar unit (month, day or minute), so a window partition is bounded by the
length of the history, not by how many views a heavy user has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_start(day: str | F.Column) -> F.Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def active_users_by(typed: DataFrame, keys: Sequence[F.Column]) -> DataFrame:
    """Distinct non-NULL users and view count per key.

    ``count(DISTINCT user)`` is planned as a partial aggregate on
    (key, user), so a heavy user costs one shuffled row per map task.
    """
    return typed.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("views"),
    )


def retention_cohorts(dated: DataFrame) -> DataFrame:
    """Users of each first-activity month that are active again k months later.

    Input: ``user_id, event_day``.  Rows are reduced to distinct (user,
    month) first; the cohort is the smallest month in the user's window
    partition, which holds at most one row per calendar month.
    """
    months = (dated.where(F.col("user_id").isNotNull())
              .select("user_id", month_start("event_day").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    with_cohort = months.withColumn("cohort_month", cohort)
    offset = F.months_between("month", "cohort_month").cast("int")
    return (with_cohort.groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("users")))


def inter_visit_gaps(dated: DataFrame) -> DataFrame:
    """Per user with two or more visit days: the number of days, and the mean
    and longest gap in days between consecutive visit days."""
    days = (dated.where(F.col("user_id").isNotNull())
            .select("user_id", "event_day").distinct())
    prev = F.lag("event_day").over(Window.partitionBy("user_id").orderBy("event_day"))
    gaps = days.withColumn("gap", F.datediff("event_day", prev))
    out = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_visit_days"),
        F.min("event_day").alias("_first"),
        F.max("event_day").alias("_last"),
        F.max("gap").alias("max_gap_days"),
    ).where(F.col("n_visit_days") >= 2)
    mean = F.datediff("_last", "_first") / (F.col("n_visit_days") - 1)
    return out.select("user_id", "n_visit_days", mean.cast("double").alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int"))


def sessionize(timed: DataFrame, gap_minutes: int = 30, partitions: int | None = None) -> DataFrame:
    """Visits per user: a new session starts at the first view and at every
    view more than ``gap_minutes`` after the previous one.

    Input: ``user_id, event_ts`` (minute precision).  Each day of a user is
    split into visits on its own, after its views are counted per minute; then
    visits that go on over midnight are joined.  So a heavy user's views are
    spread over many tasks.  ``partitions`` tells into how many partitions rows
    are dealt (default: the session's shuffle partitions).
    """
    number = [] if partitions is None else [partitions]
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))

    def joined(visits: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("session_start")
        last = F.lag("session_end").over(order)
        starts = F.when(last.isNull() | (F.col("session_start") > last + gap), 1).otherwise(0)
        session = F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return (visits.withColumn("_start", starts).withColumn("_session", session)
                .groupBy(*keys, "_session").agg(
                    F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                    F.sum("views").cast("long").alias("views"))
                .drop("_session"))

    minutes = (timed.where(F.col("user_id").isNotNull())
               .select("user_id", F.to_date("event_ts").alias("_day"), "event_ts")
               .repartition(*number, "user_id", "_day")
               .groupBy("user_id", "_day", "event_ts").agg(F.count(F.lit(1)).alias("views")))
    in_day = joined(minutes.select("user_id", "_day", F.col("event_ts").alias("session_start"),
                                   F.col("event_ts").alias("session_end"), "views"), "user_id", "_day")
    return joined(in_day.drop("_day").repartition(*number, "user_id"), "user_id")


def top_k(df: DataFrame, k: int, order: Sequence[F.Column], columns: Sequence[str],
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-k and a merge of
    at most ``k`` rows per partition; the rank is then numbered over the ``k``
    survivors only.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col(rank_col).cast("int"), *columns)


def top_k_per_group(df: DataFrame, group: str, k: int, order: Sequence[F.Column],
                    columns: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank (groups must be of
    bounded size, such as the pages of one page type)."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)
            .select(group, F.col(rank_col).cast("int"), *columns))


def pair_overlap(typed: DataFrame, page_types: Sequence[str]) -> DataFrame:
    """Users viewing both types of each pair (``type_a < type_b``), 0 if none.

    One flag row per user, then a single global aggregate: no pairing of
    users or of views.
    """
    types = sorted(set(page_types))
    flags = (typed.where(F.col("user_id").isNotNull() & F.col("page_type").isin(types))
             .groupBy("user_id")
             .agg(*[F.max(F.when(F.col("page_type") == t, 1).otherwise(0)).alias(f"_has_{i}")
                    for i, t in enumerate(types)]))
    pairs = [(a, b, i, j) for i, a in enumerate(types) for j, b in enumerate(types) if i < j]
    sums = flags.agg(*[F.count_if((F.col(f"_has_{i}") == 1) & (F.col(f"_has_{j}") == 1))
                       .alias(f"_p{n}") for n, (_, _, i, j) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(a).alias("type_a"), F.lit(b).alias("type_b"),
                              F.col(f"_p{n}").alias("users"))
                     for n, (a, b, _, _) in enumerate(pairs)])
    return sums.select(F.explode(rows).alias("r")).select("r.type_a", "r.type_b", "r.users")


def share_of_total(counts: DataFrame, value_col: str, share_col: str = "share") -> DataFrame:
    """Each row's share of the column total (for small, already-aggregated tables)."""
    total = F.sum(value_col).over(Window.partitionBy())
    return counts.withColumn(share_col, (F.col(value_col) / total).cast("double"))
