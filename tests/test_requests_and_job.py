"""Request parsing, the batch runner, the CSV job on a boundary fixture, the
single-file export, validation errors, plan shape and feature laws."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from activity_metrics.operators import metrics as M
from activity_metrics.operators.requests import parse_requests, request_columns
from activity_metrics.plans import features as FJ
from activity_metrics.plans import requests as RJ
from activity_metrics.plans import sql as S
from activity_metrics.plans.csv_job import rf_csv_job
from activity_metrics.sinks.csv import export_single_csv
from tests.oracle import duck, normalized

REQUEST_SCHEMA = ("request_id long, page_types string, metric_types string, time_windows string, "
                  "date_ref string, n_partitions string, output string")

# Requests as users might type them, odd ones included (made up for the test).
REQUESTS = [
    (1, " news, movies ,", "fre, dur", "365, 730", "12/10/2019", "16", "out/a"),
    (2, "news", "dur", "", "29/02/2024", None, None),
    (3, "news, News", "fre", "365", "12/10/2019", "16", "x"),
    (4, "news", "freq, dur", "365", "12/10/2019", "16", "x"),
    (5, "", "fre", "365", "12/10/2019", "16", "x"),
    (6, "news", "fre", " , ", "12/10/2019", "16", "x"),
    (7, "news", "fre", "30 days", "12/10/2019", "16", "x"),
    (8, "news", "fre", "365, 365", "12/10/2019", "16", "x"),
    (9, "news", "fre", "365", "31/02/2019", "16", "x"),
    (10, "news", "fre", "365", "2019-10-12", "16", "x"),
    (11, "news", "fre", "365", "12/10/2019", "0", "x"),
    (12, "news", "fre", "365", "12/10/2019", "abc", "x"),
    (13, "news.world", "dur, fre", "-30, +7", "01/01/2020", " 4 ", "x"),
    (14, "news", ",", "365", "12/10/2019", None, "x"),
]


def test_parse_requests(spark):
    parsed = {r.request_id: r for r in parse_requests(
        spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)).collect()}
    ok = parsed[1]
    assert ok.valid and ok.page_types == ["news", "movies"] and ok.metrics == ["fre", "dur"]
    assert ok.windows == [365, 730] and ok.ref_date == dt.date(2019, 10, 12)
    assert ok.n_partitions == 16 and ok.reason is None
    assert parsed[2].valid and parsed[2].windows == [] and parsed[2].n_partitions is None
    assert parsed[2].ref_date == dt.date(2024, 2, 29)
    expect_invalid = {3: "page_types", 4: "metrics", 5: "page_types", 6: "windows",
                      7: "windows", 8: "windows", 9: "ref_date", 10: "ref_date",
                      11: "n_partitions", 12: "n_partitions", 14: "metrics"}
    for rid, column in expect_invalid.items():
        row = parsed[rid]
        assert not row.valid and row.reason, rid
        assert getattr(row, column) is None, (rid, column)
    assert parsed[13].valid and parsed[13].windows == [-30, 7] and parsed[13].n_partitions == 4


def test_request_columns(spark):
    parsed = parse_requests(spark.createDataFrame(REQUESTS, REQUEST_SCHEMA))
    cols = {}
    for r in request_columns(parsed).collect():
        cols.setdefault(r.request_id, {})[r.position] = r.column_name
    assert [cols[1][i] for i in sorted(cols[1])] == [
        "user_id", "pageview_news_dur", "pageview_news_fre_365", "pageview_news_fre_730",
        "pageview_movies_dur", "pageview_movies_fre_365", "pageview_movies_fre_730"]
    assert [cols[13][i] for i in sorted(cols[13])] == [
        "user_id", "pageview_news.world_dur", "pageview_news.world_fre_-30",
        "pageview_news.world_fre_7"]
    assert set(cols) == {1, 2, 13}


def test_all_requests_equal_each_request_alone(spark, sf_small, scratch):
    result = RJ.rf_all_requests(spark, sf_small, f"{scratch}/batch")
    got = normalized([tuple(r) for r in result.collect()])
    con = duck(sf_small)
    expected = []
    for req in RJ.valid_requests(spark, sf_small):
        names = M.metric_columns(req["page_types"], req["metrics"], req["windows"] or [])
        sql = "WITH " + S.TYPED_VIEWS + "\n" + S.rf_wide_select(
            req["page_types"], req["ref_date"], req["windows"] or [], req["metrics"])
        cur = con.execute(sql)
        for row in cur.fetchall():
            for name, value in zip(names, row[1:]):
                expected.append((req["request_id"], row[0], name, value))
    assert got == normalized(expected)
    rejected = {r.request_id for r in RJ.rejected_requests(spark, f"{scratch}/batch").collect()}
    all_ids = {r.request_id for r in RJ.rf_request_validation(spark, sf_small).collect()}
    valid_ids = {r["request_id"] for r in RJ.valid_requests(spark, sf_small)}
    assert rejected and rejected == all_ids - valid_ids
    # each request's table was written to its own output path with the asked parts
    req = next(r for r in RJ.valid_requests(spark, sf_small) if r["request_id"] == 77)
    parts = glob.glob(os.path.join(RJ.request_output_path(f"{scratch}/batch", req), "part-*"))
    assert 0 < len(parts) <= req["n_partitions"]


def test_batch_restart_after_partial_request(spark, sf_small, scratch):
    root = f"{scratch}/resume"
    RJ.run_requests(spark, sf_small, root, max_requests=2)
    pending = list(RJ.pending_requests(spark, sf_small, root))
    RJ.run_request(spark, sf_small, pending[0], root,
                   RJ.build_shared_views(spark, sf_small, f"{root}/_views"))
    RJ.run_requests(spark, sf_small, root)
    resumed = normalized([tuple(r) for r in RJ.read_results(spark, root).collect()])
    fresh = normalized([tuple(r) for r in RJ.rf_all_requests(
        spark, sf_small, f"{scratch}/fresh").collect()])
    assert resumed == fresh


# Boundary fixture: events and lookup made up for the test.
FIXTURE_EVENTS = """user_id,event_date,page_id\r
1,"09/03/2024 23:59",10\r
1,"09/03/2024 23:59",10\r
1,"04/03/2024 00:00",11\r
1,"03/03/2024 23:59",10\r
1,"29/02/2024 12:00",20\r
2,"10/03/2024 00:00",10\r
2,"11/03/2024 08:00",20\r
3,"10/03/2023 09:00",20\r
4,"08/03/2024 10:00",30\r
5,"08/03/2024 10:00",99\r
6,"08/03/2024 10:00",40\r
7,not a date,10\r
,"05/03/2024 10:00",10\r
8,"10/02/2024 10:00",10\r
8,"09/02/2024 10:00",10\r
8,"10/03/2024 10:00",10\r
"""
FIXTURE_LOOKUP = "page_id,page_type\n10,news\n11,news\n20,movies\n30,sport\n40,news\n40,movies\n"
FIXTURE_EXPECTED = [
    (None, 5, 1, 1, None, 0, 0),
    (1, 1, 3, 4, 10, 0, 1),
    (3, None, 0, 0, 366, 0, 0),
    (6, 2, 1, 1, 2, 1, 1),
    (8, 29, 0, 1, None, 0, 0),
]


def test_csv_job_boundary_fixture(spark, scratch):
    os.makedirs(f"{scratch}/events")
    os.makedirs(f"{scratch}/lookup")
    with open(f"{scratch}/events/fact.csv", "w", newline="") as f:
        f.write(FIXTURE_EVENTS)
    with open(f"{scratch}/lookup/lookup.csv", "w") as f:
        f.write(FIXTURE_LOOKUP)
    out = rf_csv_job(spark, f"{scratch}/events", f"{scratch}/lookup", f"{scratch}/output",
                     ["news", "movies"], dt.date(2024, 3, 10), [7, 30])
    assert out.columns == ["user_id", "pageview_news_dur", "pageview_news_fre_7",
                           "pageview_news_fre_30", "pageview_movies_dur",
                           "pageview_movies_fre_7", "pageview_movies_fre_30"]
    assert normalized([tuple(r) for r in out.collect()]) == normalized(FIXTURE_EXPECTED)
    with open(f"{scratch}/output.csv") as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("user_id,") and sum(line.startswith("user_id") for line in lines) == 1
    parts = glob.glob(f"{scratch}/output/part-*.csv")
    assert parts and all(open(p).readline().startswith("user_id,") for p in parts)


def test_single_file_export_replaces_and_handles_empty(spark, scratch):
    target = f"{scratch}/one.csv"
    df = spark.createDataFrame([(1, None), (2, 5)], "user_id long, pageview_news_dur long")
    export_single_csv(df, target)
    export_single_csv(df.where("user_id = 2"), target)
    assert open(target).read().splitlines() == ["user_id,pageview_news_dur", "2,5"]
    export_single_csv(df.where("user_id = 3"), target)
    assert open(target).read().splitlines() == ["user_id,pageview_news_dur"]
    leftovers = [p for p in os.listdir(scratch) if "staging" in p]
    assert leftovers == []


@pytest.mark.parametrize("types,metrics,windows", [
    ([], ["dur"], []), (["news"], [], []), (["news"], ["freq"], [365]),
    (["news"], ["fre"], []), (["news", "News"], ["dur"], []), (["news"], ["fre"], [365, 365]),
])
def test_invalid_requests_raise(types, metrics, windows):
    with pytest.raises(ValueError):
        M.metric_columns(types, metrics, windows)


def test_feature_plan_shape(spark, sf_small):
    plan = FJ.feature_table(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = FJ.feature_table(spark, sf_small)._jdf.queryExecution().explainString(mode)
    assert any(line.startswith("PushedFilters: [In(webpage_type")
               for line in formatted.splitlines())


def test_feature_laws_and_partition_invariance(spark, sf_medium):
    table = FJ.feature_table(spark, sf_medium)
    repartitioned = FJ.feature_table(spark, sf_medium, num_partitions=5)
    assert normalized([tuple(r) for r in table.collect()]) == normalized(
        [tuple(r) for r in repartitioned.collect()])
    for t in FJ.MAIN_TYPES:
        ws = FJ.MAIN_WINDOWS
        for a, b in zip(ws, ws[1:]):
            assert table.where(F.col(f"pageview_{t}_fre_{a}") > F.col(f"pageview_{t}_fre_{b}")).count() == 0
        for w in ws:
            fre, dur = F.col(f"pageview_{t}_fre_{w}"), F.col(f"pageview_{t}_dur")
            bad = table.where((fre > 0) != (F.coalesce(dur, F.lit(10 ** 9)) < w))
            assert bad.count() == 0
    assert repartitioned.rdd.getNumPartitions() >= 1


def test_windows_beyond_the_calendar(spark, sf_small):
    table = FJ.feature_table(spark, sf_small, windows=[800_000, -800_000])
    row = table.agg({"pageview_news_fre_800000": "sum", "pageview_news_fre_-800000": "sum"}).first()
    assert max(row) > 0 and min(row) == 0


def test_output_paths_stay_in_their_folder():
    path = lambda out: RJ.request_output_path("/r", {"request_id": 7, "output": out})
    assert path("a/b") == "/r/outputs/a/b"
    assert path("/abs/x") == "/r/outputs/abs/x"
    assert path("s3://bucket/x") == "/r/outputs/bucket/x"
    assert path("_done") == "/r/outputs/_done"
    assert path(None) == "/r/outputs/output"
    assert path("../x") == path(" ") == "/r/outputs/request-7"


def test_many_completed_requests_run_nothing(spark, sf_small, scratch):
    spark.range(20_000).withColumnRenamed("id", "request_id").write.parquet(f"{scratch}/_done")
    assert list(RJ.pending_requests(spark, sf_small, scratch)) == []


def test_batch_shares_one_row_for_all_views_of_a_day(spark, scratch):
    text, day = "05/03/2024 10:00", dt.date(2024, 3, 5)
    rows = [(1, text, 10)] * 5 + [(1, text, 11), (None, text, 10), (None, text, 10), (2, "not a date", 10), (3, text, 99)]
    spark.createDataFrame(rows, "user_id long, event_date string, web_pageid long").write.parquet(f"{scratch}/page_views.parquet")
    spark.createDataFrame([(10, "news"), (10, "sport"), (11, "news")], "web_pageid long, webpage_type string") \
        .write.parquet(f"{scratch}/page_lookup.parquet")
    path = RJ.build_shared_views(spark, scratch, f"{scratch}/views")
    shared = RJ.shared_views_before(spark, path, dt.date(2024, 4, 1))
    assert sorted(map(tuple, shared.collect()), key=str) == sorted(
        [(1, "news", day, 6), (1, "sport", day, 5), (None, "news", day, 2), (None, "sport", day, 2)], key=str)
