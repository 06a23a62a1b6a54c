"""Reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from activity_metrics.plans import reports as RP
from tests.oracle import assert_same

CASES = [
    (RP.daily_active_users_by_type, RP.DAILY_ACTIVE_USERS_SQL),
    (RP.monthly_active_users, RP.MONTHLY_ACTIVE_USERS_SQL),
    (RP.views_by_year_type, RP.VIEWS_BY_YEAR_TYPE_SQL),
    (RP.retention_cohorts, RP.RETENTION_COHORTS_SQL),
    (RP.inter_visit_gaps, RP.INTER_VISIT_GAPS_SQL),
    (RP.sessionize_page_views, RP.SESSIONIZE_SQL),
    (RP.user_activity_histogram, RP.USER_ACTIVITY_HISTOGRAM_SQL),
    (RP.top_users_by_views, RP.TOP_USERS_SQL),
    (RP.top_pages_per_type, RP.TOP_PAGES_PER_TYPE_SQL),
    (RP.user_type_overlap, RP.USER_TYPE_OVERLAP_SQL),
    (RP.page_type_share, RP.PAGE_TYPE_SHARE_SQL),
    (RP.type_recency_summary, RP.TYPE_RECENCY_SUMMARY_SQL),
    (RP.late_rows_by_arrival_day, RP.LATE_ROWS_SQL),
    (RP.page_views_quality_report, RP.QUALITY_REPORT_SQL),
    (RP.page_views_exact_duplicates, RP.EXACT_DUPLICATES_SQL),
    (RP.redelivered_events, RP.REDELIVERED_SQL),
    (RP.unknown_pages_report, RP.UNKNOWN_PAGES_SQL),
    (RP.lookup_conflicts, RP.LOOKUP_CONFLICTS_SQL),
    (RP.lookup_type_variants, RP.LOOKUP_TYPE_VARIANTS_SQL),
    (RP.rf_score_quintiles, RP.SCORE_QUINTILES_SQL),
    (RP.rf_segment_matrix, RP.SEGMENT_MATRIX_SQL),
    (RP.rf_top_frequent_users, RP.TOP_FREQUENT_USERS_SQL),
    (RP.rf_feature_profile, RP.FEATURE_PROFILE_SQL),
    (RP.rf_recency_bands, RP.RECENCY_BANDS_SQL),
    (RP.rf_weekly_active_types, RP.WEEKLY_ACTIVE_TYPES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_scores_leave_users_in_place(spark, sf_small):
    """Neither the view log nor a shuffle is left in the plan of the scores."""
    scores = RP.rf_score_quintiles(spark, sf_small)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "page_views" not in plan and "hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 2
