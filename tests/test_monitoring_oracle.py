"""Monitoring and reading jobs against independent DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from activity_metrics.operators import monitoring as OM
from activity_metrics.operators import reading as OR
from activity_metrics.plans import approx as A
from activity_metrics.plans import monitoring as M
from activity_metrics.plans import requests as RJ
from activity_metrics.plans import sql as S
from tests.oracle import duck


def test_equal_distributions_do_not_drift(spark):
    months = (dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 4, 1))
    rows = [(month, "news", user * (2 if month.month == 2 else 1), (user + month.month) % 3)
            for month in months for user in range(3)]
    features = spark.createDataFrame(rows, "ref_date date, page_type string, dur long, fre long")
    found = {(r["ref_date"].month, r["metric"]): r["drift"] for r in OM.distribution_shift(features, ("dur", "fre")).collect()}
    assert found.keys() == {(2, "dur"), (2, "fre")} and found[2, "fre"] == 0
    assert found[2, "dur"] == pytest.approx(1 / 3)


def test_audience_laws(spark, sf_small):
    rows = {(r["page_type"], r["month"]): r for r in M.audience_growth_by_type(spark, sf_small).collect()}
    for (page_type, month), r in rows.items():
        assert r["active"] == r["new"] + r["stayed"] + r["came_back"]
        before = rows.get((page_type, (month - dt.timedelta(days=1)).replace(day=1)))
        assert r["lost"] == (before["active"] if before else 0) - r["stayed"]


def test_blocks_of_a_heavy_reader_give_every_pair_once(spark):
    reads = spark.range(40).select(F.lit(1).alias("user_id"), F.col("id").alias("web_pageid"))
    pairs = OR.common_readers(reads, pages_per_block=7)
    assert pairs.count() == pairs.select("page", "other").distinct().count() == 40 * 39 // 2
    assert pairs.agg(F.max("common_readers")).first()[0] == 1


def test_deliveries_add_up_in_any_order(spark, sf_small):
    from activity_metrics.operators import quality as Q
    from activity_metrics.operators import views as V
    from activity_metrics.sources import tables as T
    views = V.with_event_time(T.page_views(spark, sf_small))
    merged = Q.merged_views(views)
    assert merged.agg(F.sum("deliveries")).first()[0] == views.where("event_ts is not null").count()
    assert merged.exceptAll(Q.merged_views(views.orderBy(F.desc("source_file")))).isEmpty()


def test_audience_estimates(spark, sf_small):
    """Against exact counts, for a window within a block of days, one over many, and one without days."""
    found = {tuple(r)[:3]: r["users"] for r in A.rf_request_audience(spark, sf_small).collect()}
    con, errors = duck(sf_small), []
    requests = list(RJ.valid_requests(spark, sf_small))
    assert len(found) == sum(len(r["page_types"]) * len(r["windows"] or []) for r in requests) > 0
    for r in requests:
        for page_type in r["page_types"]:
            for window in r["windows"] or []:
                exact = con.execute("WITH " + S.TYPED_VIEWS + "SELECT count(DISTINCT user_id) FROM typed_views WHERE page_type = ? "
                                    "AND event_day < ? AND date_diff('day', event_day, ?) < ?",
                                    [page_type, r["ref_date"], r["ref_date"], window]).fetchone()[0]
                errors.append(abs(found[r["request_id"], page_type, window] - exact) / max(exact, 1))
    assert max(errors) <= 0.1 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_request_outputs(spark, sf_small, scratch):
    """Rows are those of each request's own table, even where a later one replaced it."""
    found = {r["request_id"]: r for r in RJ.rf_request_outputs(spark, sf_small, f"{scratch}/batch").collect()}
    users = {r["request_id"]: r["n"] for r in RJ.read_results(spark, f"{scratch}/batch").groupBy("request_id")
             .agg(F.countDistinct("user_id").alias("n"), F.max(F.col("user_id").isNull().cast("int")).alias("null_user"))
             .select("request_id", (F.col("n") + F.col("null_user")).alias("n")).collect()}
    requests = {r["request_id"]: r for r in RJ.valid_requests(spark, sf_small)}
    assert found.keys() == requests.keys()
    for i, r in found.items():
        assert r["output"] == ("output" if requests[i]["output"] is None else requests[i]["output"])
        assert r["part_files"] >= 1 and r["rows"] == users.get(i, 0)
