"""The written side of the jobs: partitioning, replacement, pruning and
idempotent reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from activity_metrics.plans import features as FJ
from activity_metrics.sinks.csv import write_csv_parts
from activity_metrics.sources import tables as T


def formatted_plan(spark, df) -> str:
    """The formatted physical plan, with every scan's filters printed in full."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_repartition_keeps_rows_and_users_together(spark, odd_dir):
    df = FJ.repartition_by_user(spark, odd_dir)
    assert df.rdd.getNumPartitions() == 16
    placed = df.select("user_id", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("user_id").count().where("count > 1").count() == 0
    assert df.count() == T.page_views(spark, odd_dir).count()


def test_csv_parts_replace_earlier_output_and_carry_headers(spark, scratch):
    path = f"{scratch}/parts"
    first = spark.createDataFrame([(i, i * 2) for i in range(50)], "user_id long, v long")
    write_csv_parts(first, path, num_partitions=4)
    write_csv_parts(first.where("user_id < 10"), path, num_partitions=3)
    parts = glob.glob(f"{path}/part-*.csv")
    assert parts and all(open(p).readline().strip() == "user_id,v" for p in parts)
    back = spark.read.schema("user_id long, v long").option("header", True).csv(path)
    assert sorted(r.user_id for r in back.collect()) == list(range(10))


def test_batch_reads_only_months_before_each_request(spark, sf_small, scratch):
    from activity_metrics.plans import requests as RJ
    path = RJ.build_shared_views(spark, sf_small, f"{scratch}/views")
    views = RJ.shared_views_before(spark, path, dt.date(2019, 10, 12))
    lines = formatted_plan(spark, views).splitlines()
    partition = next(line for line in lines if line.startswith("PartitionFilters"))
    pushed = next(line for line in lines if line.startswith("PushedFilters"))
    schema = next(line for line in lines if line.startswith("ReadSchema"))
    assert "event_month" in partition and "2019-10-01" in partition
    assert "LessThan(event_day,2019-10-12)" in pushed
    assert "event_date" not in schema
