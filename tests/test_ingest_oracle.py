"""Ingest jobs against DuckDB statements of the same line rules."""

from __future__ import annotations

import pytest

from activity_metrics.plans import ingest as IJ
from tests.oracle import assert_same

CASES = [
    (IJ.events_csv_ingest, IJ.EVENTS_CSV_INGEST_SQL),
    (IJ.events_csv_quarantine, IJ.EVENTS_CSV_QUARANTINE_SQL),
    (IJ.csv_ingest_file_summary, IJ.CSV_INGEST_FILE_SUMMARY_SQL),
    (IJ.page_views_by_day, IJ.PAGE_VIEWS_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_ingest_accounts_for_every_line(spark, sf_medium, scratch):
    from pyspark.sql import functions as F
    from activity_metrics.sources import tables as T
    lines = T.read_table(spark, sf_medium, "fact_csv_lines")
    path = IJ.ingest_event_lines(lines, f"{scratch}/ingest")
    counts = {r.status: r["count"] for r in spark.read.parquet(path).groupBy("status").count().collect()}
    assert sum(counts.values()) == lines.count()
    files = lines.select("file_name").distinct().count()
    assert counts["header"] == files
    assert spark.read.parquet(path).where(F.col("status") == "rejected").where(
        F.col("line").isNull()).count() == 0


def test_quarantined_views_are_the_invalid_rows(spark, odd_dir, scratch):
    from activity_metrics.sources import tables as T
    pv = T.page_views(spark, odd_dir)
    path = IJ.build_day_partitions(spark, pv, f"{scratch}/days")
    good = IJ.read_day_partitions(spark, path).count()
    bad = IJ.read_quarantined_views(spark, path).count()
    assert good + bad == pv.count()
    assert bad > 0
