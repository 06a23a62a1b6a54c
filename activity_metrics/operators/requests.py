"""Feature requests as typed by users: parse, validate, and name their columns.

A request row carries comma-separated text: page types, metric kinds
(``fre`` frequency, ``dur`` recency), time windows in days, a ``dd/MM/yyyy``
reference date, an optional partition count and an output path.  Parsing is
done with Spark column expressions, so any number of requests is validated
in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_metrics.functions.dates import parse_reference_date
from activity_metrics.operators.metrics import DEFAULT_PREFIX

# Signed decimal integer text.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"

# Reasons, in the order they are checked; the first that applies is reported.
REASONS = (
    ("bad_metric", "unknown metric"),
    ("no_types", "no page types"),
    ("no_metrics", "no metrics"),
    ("fre_without_windows", "frequency requested without time windows"),
    ("bad_window", "time window is not an integer"),
    ("repeated_types", "page types repeat when case is ignored"),
    ("repeated_windows", "time window repeats"),
    ("bad_date", "reference date is not a real dd/MM/yyyy date"),
    ("bad_partitions", "partition count is not a positive integer"),
)


def split_list(text: Column | str) -> Column:
    """Comma-separated text to an array of items trimmed of spaces, empty
    items dropped, order kept.  NULL text gives an empty array."""
    col = F.col(text) if isinstance(text, str) else text
    items = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != F.lit(""))


def _int_or_null(text: Column) -> Column:
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed, validated requests.

    Output: request_id, valid, page_types array<string>, metrics
    array<string>, windows array<int>, ref_date date, n_partitions int,
    reason (NULL when valid), output.  A typed column that fails its checks is
    NULL.
    """
    types = split_list("page_types")
    metrics = split_list("metric_types")
    window_items = split_list("time_windows")
    windows = F.transform(window_items, _int_or_null)
    ref = parse_reference_date("date_ref")
    np_int = _int_or_null(F.trim(F.col("n_partitions")))

    checks = {
        "bad_metric": F.exists(metrics, lambda m: ~m.isin("fre", "dur")),
        "no_types": F.size(types) == 0,
        "no_metrics": F.size(metrics) == 0,
        "fre_without_windows": F.array_contains(metrics, "fre") & (F.size(window_items) == 0),
        "bad_window": F.exists(windows, lambda w: w.isNull()),
        "repeated_types": F.size(F.array_distinct(F.transform(types, F.lower))) < F.size(types),
        "repeated_windows": F.size(F.array_distinct(windows)) < F.size(windows),
        "bad_date": ref.isNull(),
        "bad_partitions": F.col("n_partitions").isNotNull()
        & (np_int.isNull() | (np_int <= 0)),
    }
    staged = requests.select(
        "request_id", "output",
        types.alias("_types"), metrics.alias("_metrics"), windows.alias("_windows"),
        ref.alias("_ref"), np_int.alias("_np"),
        *[c.alias(f"_{k}") for k, c in checks.items()],
    )
    reason = F.lit(None).cast("string")
    for key, text in reversed(REASONS):
        reason = F.when(F.col(f"_{key}"), F.lit(text)).otherwise(reason)
    metrics_bad = F.col("_bad_metric") | F.col("_no_metrics")
    types_bad = F.col("_no_types") | F.col("_repeated_types")
    windows_bad = (F.col("_fre_without_windows") | F.col("_bad_window")
                   | F.col("_repeated_windows"))
    return staged.select(
        "request_id",
        reason.isNull().alias("valid"),
        F.when(~types_bad, F.col("_types")).alias("page_types"),
        F.when(~metrics_bad, F.col("_metrics")).alias("metrics"),
        F.when(~windows_bad, F.col("_windows")).alias("windows"),
        F.col("_ref").alias("ref_date"),
        F.when(~F.col("_bad_partitions"), F.col("_np")).alias("n_partitions"),
        reason.alias("reason"),
        "output",
    )


def request_columns(parsed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per output column of each valid request: request_id, position
    (from 1), column_name.  Position 1 is the user column; then per type in
    request order, recency (if asked) then frequency per window."""
    valid = parsed.where("valid")
    has_dur = F.array_contains("metrics", "dur")
    has_fre = F.array_contains("metrics", "fre")
    empty = F.array().cast("array<string>")

    def per_type(t):
        dur = F.when(has_dur, F.array(F.concat(F.lit(f"{prefix}_"), t, F.lit("_dur"))))
        fre = F.when(has_fre, F.transform(
            "windows", lambda w: F.concat(F.lit(f"{prefix}_"), t, F.lit("_fre_"),
                                          w.cast("string"))))
        return F.concat(F.coalesce(dur, empty), F.coalesce(fre, empty))

    names = F.concat(F.array(F.lit("user_id")), F.flatten(F.transform("page_types", per_type)))
    return valid.select("request_id", F.posexplode(names).alias("pos", "column_name")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
