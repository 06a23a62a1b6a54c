"""Work on the view log is dealt into partitions by the log's size."""

from __future__ import annotations

import datetime as dt

from activity_metrics.operators import activity as A
from activity_metrics.operators import metrics as M
from activity_metrics.operators import quality as Q
from activity_metrics.operators import reading as R
from activity_metrics.operators import views as V


def test_number_of_partitions_follows_the_rows(spark):
    rows = spark.range(1000)
    assert V.partitions_for(rows, 10) == 100
    assert V.partitions_for(rows) == spark.sparkContext.defaultParallelism


def test_copies_are_counted_in_as_many_partitions_as_the_log_needs(spark, monkeypatch):
    monkeypatch.setattr(Q, "partitions_for", lambda views: 23)
    views = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "b"), (2, "a")], "user_id long, source_file string")
    copies = Q.exact_copies(views, ["user_id", "source_file"])
    assert copies.rdd.getNumPartitions() == 23
    assert {tuple(r) for r in copies.collect()} == {(1, "a", 2), (None, "b", 3)}


def test_visits_go_on_over_midnight(spark):
    start = dt.datetime(2024, 2, 28, 23, 50)
    minutes = [0, 0, 25, 55, 86, 86 + 1440, 86 + 3 * 1440]
    timed = spark.createDataFrame([(u, start + dt.timedelta(minutes=m)) for u in (1, None) for m in minutes],
                                  "user_id long, event_ts timestamp_ntz")
    at = lambda m: start + dt.timedelta(minutes=m)
    visits = A.sessionize(timed, 30, partitions=23)
    assert visits.rdd.getNumPartitions() == 23
    assert sorted(tuple(r) for r in visits.collect()) == [
        (1, at(0), at(55), 4), *[(1, at(m), at(m), 1) for m in minutes[4:]]]
    # a pause may be longer than a day
    assert sorted(tuple(r) for r in A.sessionize(timed, 1440).collect()) == [
        (1, at(0), at(86 + 1440), 6), (1, at(minutes[-1]), at(minutes[-1]), 1)]


def test_features_are_the_same_when_views_are_counted_per_day_first(spark):
    ref, day = dt.date(2024, 3, 1), dt.timedelta(days=1)
    rows = [(u, ref - n * day, t) for u in (1, 2, None) for t, days in (("news", (1, 1, 6, 7, 40)), ("movies", (0, 3, 3))) for n in days]
    typed = spark.createDataFrame([*rows, (3, None, "news"), (4, ref, "news")], "user_id long, event_day date, page_type string")
    plain = M.rf_metrics(typed, ["news", "movies"], ref, [7, 30])
    dealt = M.rf_metrics(typed, ["news", "movies"], ref, [7, 30], partitions=23)
    assert dealt.rdd.getNumPartitions() == 23
    assert dealt.schema == plain.schema
    assert {tuple(r) for r in dealt.collect()} == {tuple(r) for r in plain.collect()} == {(u, 1, 3, 4, 3, 2, 2) for u in (1, 2, None)}


def test_tips_are_ranked_where_users_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(R, "partitions_for", lambda reads, per_partition: 23)
    reads = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 99)], "user_id long, web_pageid long")
    # of a size that Spark knows when it plans the join, as that of a stored table
    related = spark.sql("SELECT * FROM VALUES (10L, 11L, 0.5D), (10L, 12L, 0.25D), (11L, 12L, 0.5D), (11L, 13L, 0.75D), "
                        "(12L, 10L, 0.25D) AS t(web_pageid, related_pageid, score)")
    tips = R.recommended_pages(reads, related)
    assert tips.rdd.getNumPartitions() == 23
    assert {tuple(r) for r in tips.collect()} == {(1, 1, 12, 2, 0.5), (1, 2, 13, 1, 0.75), (2, 1, 10, 1, 0.25)}
