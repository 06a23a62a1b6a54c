"""Laws of the feature table on generated views (made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from activity_metrics.operators import metrics as M
from tests.oracle import normalized

REF = dt.date(2024, 3, 10)
TYPES = ["news", "movies"]
WINDOWS = [1, 7, 30, 365]

views = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)),
              st.integers(-40, 800),
              st.sampled_from(["news", "movies", "sport", "News"])),
    min_size=0, max_size=40)


def _frame(spark, rows):
    data = [(u, REF - dt.timedelta(days=age), t) for u, age, t in rows]
    return spark.createDataFrame(data, "user_id long, event_day date, page_type string")


def _brute(rows):
    out = {}
    for u in {u for u, age, t in rows if age >= 1 and t in TYPES}:
        row = [u]
        for t in TYPES:
            ages = [a for uu, a, tt in rows if uu == u and tt == t and a >= 1]
            row.append(min(ages) if ages else None)
            row.extend(sum(1 for a in ages if a < w) for w in WINDOWS)
        out[u] = tuple(row)
    return list(out.values())


@settings(max_examples=25, deadline=None)
@given(views)
def test_wide_table_equals_brute_force(spark, rows):
    got = M.rf_metrics(_frame(spark, rows), TYPES, REF, WINDOWS)
    assert normalized([tuple(r) for r in got.collect()]) == normalized(_brute(rows))


@settings(max_examples=15, deadline=None)
@given(views, views)
def test_views_on_or_after_the_date_change_nothing(spark, rows, later):
    late = [(u, -abs(a) if a != 0 else 0, t) for u, a, t in later]
    base = M.rf_metrics(_frame(spark, rows), TYPES, REF, WINDOWS)
    more = M.rf_metrics(_frame(spark, rows + late), TYPES, REF, WINDOWS)
    assert normalized([tuple(r) for r in base.collect()]) == normalized(
        [tuple(r) for r in more.collect()])


@settings(max_examples=15, deadline=None)
@given(views)
def test_long_then_pivot_equals_wide(spark, rows):
    frame = _frame(spark, rows)
    wide = M.rf_metrics(frame, TYPES, REF, WINDOWS)
    folded = M.pivot_long_to_wide(M.rf_long(frame, REF, WINDOWS), TYPES, WINDOWS)
    summed = M.null_zero_recency(
        M.sum_partial_metrics(M.partial_metrics(frame, TYPES, REF, WINDOWS),
                              M.metric_columns(TYPES, M.METRIC_KINDS, WINDOWS)),
        M.recency_columns(M.metric_columns(TYPES, M.METRIC_KINDS, WINDOWS)))
    want = normalized([tuple(r) for r in wide.collect()])
    assert normalized([tuple(r) for r in folded.collect()]) == want
    assert normalized([tuple(r) for r in summed.collect()]) == want
