"""The running activity of users, read from the rows that each batch changed."""

from __future__ import annotations

import datetime as dt

from activity_metrics.streaming import views as SV


def test_activity_is_read_without_sorting_the_changes(spark, scratch):
    lookup = spark.createDataFrame([(10, "news")], "web_pageid long, webpage_type string")
    arrived = dt.datetime(2024, 3, 9)
    batches = [[(1, "05/03/2024 10:00"), (1, "not a date"), (2, "31/02/2024 10:00")], [(1, "01/03/2024 10:00"), (None, "07/03/2024 10:00")]]
    for batch in batches:
        rows = spark.createDataFrame([(user, text, 10, "a.csv", arrived) for user, text in batch], SV.PAGE_VIEW_SCHEMA)
        rows.write.mode("append").parquet(f"{scratch}/landing")
        activity = SV.run_activity_state(spark, f"{scratch}/landing", lookup, f"{scratch}/out", f"{scratch}/checkpoint")
    day = lambda n: dt.date(2024, 3, n)
    assert {tuple(r) for r in activity.collect()} == {(1, "news", day(1), day(5), 2), (None, "news", day(7), day(7), 1)}
    assert "SortAggregate" not in activity._jdf.queryExecution().executedPlan().toString()
