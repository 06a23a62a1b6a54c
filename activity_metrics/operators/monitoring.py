"""Changes over time: audiences, feature distributions, returns, feeds and traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def audience_changes(typed: DataFrame) -> DataFrame:
    """Active, new, staying, returning and lost users of each type and month.

    Views are reduced to one row per user, type and month.  Each such row tells
    its own state from the user's month before, and reports the user as lost for
    the next month unless the user comes again then.
    """
    months = (typed.where(F.col("user_id").isNotNull())
              .select("page_type", "user_id", F.trunc("event_day", "month").alias("month")).distinct())
    visits = Window.partitionBy("page_type", "user_id").orderBy("month")
    before, after = F.lag("month").over(visits), F.lead("month").over(visits)
    following = F.add_months("month", 1)
    states = months.select(
        "page_type", "month", F.when(before.isNull(), "new").when(F.add_months(before, 1) == F.col("month"), "stayed")
        .otherwise("came_back").alias("state"), (after.isNull() | (after > following)).alias("leaves"))
    events = F.array(F.struct("month", "state"), F.when(F.col("leaves"), F.struct(following.alias("month"), F.lit("lost").alias("state"))))
    counts = (states.select("page_type", F.explode(events).alias("e")).where("e is not null")
              .groupBy("e.month", "page_type").agg(
                  F.count_if(F.col("e.state") != "lost").alias("active"),
                  *[F.count_if(F.col("e.state") == s).alias(s) for s in ("new", "stayed", "came_back", "lost")]))
    last = months.agg(F.max("month")).scalar()
    return counts.where(F.col("month") <= last)


def distribution_shift(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """How far each metric's distribution over users moved since the month before.

    The measure is the largest difference between the shares of users with at most
    some value.  It needs only the number of users for each value, so users are
    counted first and running sums go over values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    sizes = (features.select("ref_date", "page_type", values.alias("m"))
             .groupBy("ref_date", "page_type", "m.metric", "m.value").agg(F.count("*").alias("n")))
    nobody = F.lit(0).cast("long")
    # each count serves its own date and, as the earlier one, the next
    sides = F.explode(F.array(F.struct("ref_date", F.col("n").alias("now"), nobody.alias("earlier")),
                              F.struct(F.add_months("ref_date", 1).alias("ref_date"), nobody.alias("now"), F.col("n").alias("earlier"))))
    pairs = (sizes.select("page_type", "metric", "value", sides.alias("s"))
             .groupBy("s.ref_date", "page_type", "metric", "value").agg(F.sum("s.now").alias("now"), F.sum("s.earlier").alias("earlier")))
    same = Window.partitionBy("ref_date", "page_type", "metric")
    upto = same.orderBy("value")
    shares = (pairs.withColumns({"users": F.sum("now").over(same), "previous_users": F.sum("earlier").over(same),
                                 "now": F.sum("now").over(upto), "earlier": F.sum("earlier").over(upto)})
              .where("users > 0 and previous_users > 0"))
    apart = F.abs(F.col("now") / F.col("users") - F.col("earlier") / F.col("previous_users"))
    return (shares.groupBy("ref_date", "page_type", "metric", "users", "previous_users").agg(F.max(apart).alias("drift"))
            .select("ref_date", "page_type", "metric", "users", "previous_users", "drift"))


def return_rates(cases: DataFrame, step_days: int = 30) -> DataFrame:
    """How many cases with a recency and frequency returned, over all dates together."""
    step = F.floor(F.col("dur") / step_days).cast("int")
    return (cases.groupBy("page_type", step.alias("recency_step"), "fre_365")
            .agg(F.count("*").alias("cases"), F.count_if("returned").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("cases")))


def feed_gaps(page_views: DataFrame) -> DataFrame:
    """Runs of days on which a feed, known by its file name, delivered nothing."""
    days = page_views.select(F.substring_index("source_file", "/", -1).alias("feed"), F.to_date("ingest_ts").alias("day")).distinct()
    after_last = F.date_add(page_views.agg(F.to_date(F.max("ingest_ts"))).scalar(), 1)
    following = F.coalesce(F.lead("day").over(Window.partitionBy("feed").orderBy("day")), after_last)
    missing = F.datediff("following", "day") - 1
    return (days.withColumn("following", following).where(missing > 0)
            .select("feed", F.date_add("day", 1).alias("first_missing"), F.date_sub("following", 1).alias("last_missing"),
                    missing.cast("long").alias("missing_days")))


def traffic_spikes(dated: DataFrame, least_readers: int = 5, times: int = 5, usual_days: int = 28) -> DataFrame:
    """Days on which a page had many times its usual readers.

    Usual readers are the mean of the days before, those without readers included.
    Whole numbers are compared, so a day with exactly that many times counts.
    """
    daily = (dated.where(F.col("user_id").isNotNull() & F.col("web_pageid").isNotNull())
             .select("event_day", "web_pageid", "user_id").distinct()
             .groupBy("event_day", "web_pageid").agg(F.count("*").alias("readers")))
    before = Window.partitionBy("web_pageid").orderBy(F.unix_date("event_day")).rangeBetween(-usual_days, -1)
    summed = daily.withColumn("before", F.coalesce(F.sum("readers").over(before), F.lit(0)))
    first = dated.where(F.col("user_id").isNotNull() & F.col("web_pageid").isNotNull()).agg(F.min("event_day")).scalar()
    return (summed.where((F.col("readers") >= least_readers) & (F.col("readers") * usual_days >= F.col("before") * times)
                         & (F.col("event_day") >= F.date_add(first, usual_days)))
            .select("event_day", "web_pageid", "readers", (F.col("before") / usual_days).alias("usual_readers")))


def features_before_visits(typed: DataFrame, page_types: Sequence[str], windows: Sequence[int],
                           prefix: str = "pageview") -> DataFrame:
    """For each day on which a user came, the features of the days before and the types viewed then.

    Views are reduced to one row per user and day, over which trailing windows run.
    """
    count = lambda t: F.count_if(F.col("page_type") == t).alias(f"_{t}")
    days = (typed.where(F.col("user_id").isNotNull() & F.col("page_type").isin(*page_types))
            .groupBy("user_id", "event_day").agg(*map(count, page_types)))
    visits = Window.partitionBy("user_id").orderBy(F.unix_date("event_day"))

    def metrics(t: str) -> list[Column]:
        last = F.max(F.when(F.col(f"_{t}") > 0, F.col("event_day"))).over(visits.rowsBetween(Window.unboundedPreceding, -1))
        within = lambda w: F.sum(f"_{t}").over(visits.rangeBetween(1 - w, -1)) if w > 1 else F.lit(None)
        return [F.datediff("event_day", last).cast("long").alias(f"{prefix}_{t}_dur"),
                *[F.coalesce(within(w), F.lit(0)).cast("long").alias(f"{prefix}_{t}_fre_{w}") for w in windows]]

    return days.select("user_id", F.col("event_day").alias("ref_date"), *[c for t in page_types for c in metrics(t)],
                       *[(F.col(f"_{t}") > 0).alias(f"viewed_{t}") for t in page_types])
