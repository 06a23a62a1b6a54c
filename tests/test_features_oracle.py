"""Feature jobs against independent DuckDB statements, on a scale folder and
on the odd folder (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from activity_metrics.plans import features as FJ
from tests.oracle import assert_same

CASES = [
    (FJ.parse_event_date, FJ.PARSE_EVENT_DATE_SQL),
    (FJ.filter_before_date, FJ.FILTER_BEFORE_DATE_SQL),
    (FJ.filter_page_types, FJ.FILTER_PAGE_TYPES_SQL),
    (FJ.join_page_lookup, FJ.JOIN_PAGE_LOOKUP_SQL),
    (FJ.event_age_days, FJ.EVENT_AGE_DAYS_SQL),
    (FJ.in_trailing_window, FJ.IN_TRAILING_WINDOW_SQL),
    (FJ.case_page_type, FJ.CASE_PAGE_TYPE_SQL),
    (FJ.feature_table, FJ.MAIN_FEATURES_SQL),
    (FJ.agg_recency, FJ.RECENCY_2019_SQL),
    (FJ.agg_frequency, FJ.NEWS_FREQUENCY_2017_SQL),
    (FJ.rf_long_by_type, FJ.LONG_BY_TYPE_SQL),
    (FJ.pivot_long_to_wide, FJ.PIVOT_LONG_TO_WIDE_SQL),
    (FJ.fill_null_metrics, FJ.FILL_NULL_METRICS_SQL),
    (FJ.null_zero_recency, FJ.NULL_ZERO_RECENCY_SQL),
    (FJ.repartition_by_user, FJ.REPARTITION_BY_USER_SQL),
    (FJ.rf_wide_many_types, FJ.MANY_TYPES_SQL),
    (FJ.rf_shared_events_web, FJ.SHARED_WEB_SQL),
    (FJ.rf_shared_retail, FJ.SHARED_RETAIL_SQL),
    (FJ.rf_table_job, FJ.MAIN_FEATURES_SQL),
    (FJ.csv_parts_export, FJ.MAIN_FEATURES_SQL),
    (FJ.csv_single_file_export, FJ.MAIN_FEATURES_SQL),
    (FJ.project_typed_events, FJ.TYPED_EVENTS_SQL),
    (FJ.agg_user_page_type, FJ.USER_PAGE_TYPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
