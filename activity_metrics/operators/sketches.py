"""Distinct users over any range of days, from stored summaries.

A summary is a small sketch of a set of users; sketches of several days merge into
one of their union.  Besides one summary a day there is one for every block of days,
so even a range of many years is put together from about a hundred of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 32
# 2 ** 14 registers: a standard error of about 0.8 %.
SKETCH_SIZE = 14


def user_summaries(typed: DataFrame, block_days: int = BLOCK_DAYS, size: int = SKETCH_SIZE) -> DataFrame:
    """``page_type, days, start, users``: a sketch of the users of each day and each block of days.

    ``start`` is the day number since 1970 at which the summary begins.
    """
    day = F.unix_date("event_day")
    daily = (typed.where(F.col("user_id").isNotNull()).groupBy("page_type", day.alias("start"))
             .agg(F.hll_sketch_agg("user_id", size).alias("users")))
    blocks = (daily.groupBy("page_type", (F.floor(F.col("start") / block_days) * block_days).cast("int").alias("start"))
              .agg(F.hll_union_agg("users").alias("users")))
    columns = lambda days: ("page_type", F.lit(days).alias("days"), "start", "users")
    return daily.select(*columns(1)).unionByName(blocks.select(*columns(block_days)))


def _days(first: Column, last: Column, step: int = 1) -> Column:
    """Every ``step``-th number from first to last; none if last comes first."""
    return F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def users_in_ranges(summaries: DataFrame, ranges: DataFrame, keys: list[str], block_days: int = BLOCK_DAYS) -> DataFrame:
    """``keys`` and ``users``: about how many users each range has from day ``first`` to ``last``.

    ``ranges`` has ``page_type``, ``first`` and ``last`` (day numbers) besides its keys.
    Whole blocks inside a range are used as they are, the rest day by day.
    """
    first, last = F.col("first"), F.col("last")
    begin = (F.ceil(first / block_days) * block_days).cast("int")
    end = (F.floor((last + 1) / block_days) * block_days).cast("int")  # the day after the last whole block
    piece = lambda days: lambda start: F.struct(F.lit(days).alias("days"), start.alias("start"))
    pieces = F.when(begin < end, F.concat(
        F.transform(_days(first, begin - 1), piece(1)), F.transform(_days(begin, end - 1, block_days), piece(block_days)),
        F.transform(_days(end, last), piece(1)))).otherwise(F.transform(_days(first, last), piece(1)))
    asked = ranges.select(*{"page_type", *keys}, F.explode(pieces).alias("p")).select("*", "p.days", "p.start")
    found = (asked.join(summaries, ["page_type", "days", "start"]).groupBy(*keys)
             .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))
    return ranges.select(*keys).join(found, keys, "left").select(*keys, F.coalesce("users", F.lit(0)).alias("users"))
