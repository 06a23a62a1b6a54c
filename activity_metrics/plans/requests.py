"""Running users' feature requests as a batch.

Requests are validated in Spark; the valid ones form a short list of job
specifications (one small row each) that the batch runner walks.  The log is
parsed, typed and counted per user and day once per batch, into a table
partitioned by month, which every request then reads with its cutoff pruning
months and pushed into the Parquet reader.  Every request is its own distributed
Spark job: its features are stored in a results table partitioned by request,
one row per user, and from there written to the request's output path as CSV
parts.  A completion record is appended only after both writes, so a
stopped batch can be restarted: completed requests are skipped and partial
ones are redone, their partitions replaced rather than appended to.  The record
also says what the request wrote, since a later one may replace the output, and
names the metrics, from which the long form ``(request_id, user_id, metric,
value)`` is made when results are read.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activity_metrics.functions.dates import as_date
from activity_metrics.operators import metrics as M
from activity_metrics.operators import views as V
from activity_metrics.operators.requests import parse_requests, request_columns
from activity_metrics.plans.features import feature_table
from activity_metrics.sinks.csv import write_csv_parts
from activity_metrics.sources import tables as T
from activity_metrics.workspace import committed, new_output_dir, path_exists

DEFAULT_OUTPUT = "output"
LONG_COLUMNS = ["request_id", "user_id", "metric", "value"]
# Months whose views share a slice of users while they are counted.
MONTHS_PER_SLICE = 50
STORED_FEATURES = "user_id long, values array<long>"


def rf_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request parsed into typed arguments, with a validity flag and reason."""
    parsed = parse_requests(T.read_table(spark, data_dir, "rf_requests"))
    return parsed.drop("output")


def rf_request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered output columns of each valid request, known before any data is read."""
    return request_columns(parse_requests(T.read_table(spark, data_dir, "rf_requests")))


def write_validation_report(spark: SparkSession, data_dir: str, root: str) -> str:
    """Write every request with its validity and, for rejected ones, the
    reason, to ``<root>/_validation`` (replacing an earlier report)."""
    path = f"{root}/_validation"
    rf_request_validation(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """The rejected requests of the last batch run, with their reasons."""
    return (spark.read.parquet(f"{root}/_validation").where(~F.col("valid"))
            .select("request_id", "reason"))


def valid_requests(spark: SparkSession, data_dir: str) -> Iterator[dict]:
    """The valid requests as plain job specifications, in request_id order.

    They come a partition at a time, so a batch may have any number of them.
    """
    parsed = parse_requests(T.read_table(spark, data_dir, "rf_requests")).where("valid")
    return (r.asDict() for r in parsed.orderBy("request_id").toLocalIterator())


def pending_requests(spark: SparkSession, data_dir: str, root: str) -> Iterator[dict]:
    """The valid requests that have no completion record under ``root`` yet."""
    parsed = parse_requests(T.read_table(spark, data_dir, "rf_requests")).where("valid")
    if path_exists(spark, f"{root}/_done"):
        done = spark.read.parquet(f"{root}/_done").select("request_id")
        parsed = parsed.join(done, "request_id", "left_anti")
    return (r.asDict() for r in parsed.orderBy("request_id").toLocalIterator())


def requested_output(request: dict) -> str:
    """The output path that a request names; ``output`` if it names none."""
    return DEFAULT_OUTPUT if request.get("output") is None else request["output"]


def request_output_path(root: str, request: dict) -> str:
    """Where a request's wide table goes: its output path under ``<root>/outputs``.

    An absolute path or URI is taken as a path below that folder, so no request
    can write elsewhere or over the batch's own tables.  Without a path, the table
    goes to ``output``; an empty one, or one that would leave the folder, becomes
    ``request-<id>``.
    """
    out = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", requested_output(request).strip())
    norm = posixpath.normpath(out.lstrip("/"))
    if norm == "." or norm.split("/")[0] == "..":
        norm = f"request-{request['request_id']}"
    return f"{root}/outputs/{norm}"


def _metric_names(request: dict) -> list[str]:
    return M.metric_columns(request["page_types"], request["metrics"], request["windows"] or [])


def build_shared_views(spark: SparkSession, data_dir: str, path: str) -> str:
    """Parse the log once for a whole batch: its views per ``user_id, page_type,
    event_day``, partitioned by event month.

    Each request then reads only the months before its reference date and one
    narrow row for all of a user's views of a type on a day, instead of scanning
    and parsing the raw log again.  An existing, committed table is reused, so a
    restarted batch does not parse twice.
    """
    if committed(spark, path):
        return path
    log = T.page_views(spark, data_dir)
    # Invalid days stay, in a partition without a month that no request reads:
    # a filter would parse every time text twice.
    typed = V.counted_views(log, T.page_lookup(spark, data_dir), drop_invalid=False)
    parts = V.partitions_for(log)
    # A month is dealt out by user, so that its rows fit any number of tasks.
    keys = ["event_month", "slice"]
    (typed.withColumns({"event_month": F.trunc("event_day", "month"),
                        "slice": F.pmod(F.hash("user_id"), F.lit(-(-parts // MONTHS_PER_SLICE)))})
     .repartition(parts, *keys)
     .groupBy(*keys, "user_id", "page_type", "event_day").agg(F.count(F.lit(1)).alias("views"))
     .drop("slice").write.mode("overwrite").partitionBy("event_month").parquet(path))
    return path


def shared_views_before(spark: SparkSession, path: str, reference_date: dt.date) -> DataFrame:
    """Counted views before the date from the shared table; month folders after the
    date's month are pruned and the day filter reaches the Parquet reader."""
    ref = as_date(reference_date)
    views = spark.read.parquet(path).where(F.col("event_month") <= F.lit(ref.replace(day=1)))
    return V.filter_before_date(views, ref).select("user_id", "page_type", "event_day", "views")


def request_features(spark: SparkSession, data_dir: str, request: dict,
                     views_path: str | None = None) -> DataFrame:
    """The wide feature table of one validated request."""
    types, ref = request["page_types"], request["ref_date"]
    windows, metrics = request["windows"] or [], request["metrics"]
    if views_path is None:
        return feature_table(spark, data_dir, types, ref, windows, metrics)
    return M.rf_metrics(shared_views_before(spark, views_path, ref), types, ref, windows, metrics, weight_col="views",
                        partitions=V.partitions_beyond_session(T.page_views(spark, data_dir)))


def run_request(spark: SparkSession, data_dir: str, request: dict, root: str,
                views_path: str | None = None) -> dict:
    """Compute one request, store its features and write its wide CSV table.

    The CSV table is made from the stored features, in the requested number of
    partitions.  Returns how many part files and rows it has, the rows as counted
    while they were stored.
    """
    counted = Observation()
    wide = request_features(spark, data_dir, request, views_path).observe(counted, F.count(F.lit(1)).alias("rows"))
    stored = f"{root}/_features/request_id={request['request_id']}"
    M.pack_metrics(wide).write.mode("overwrite").parquet(stored)
    out = request_output_path(root, request)
    table = M.unpack_metrics(spark.read.schema(STORED_FEATURES).parquet(stored), _metric_names(request))
    write_csv_parts(V.repartition_by_user(table, request["n_partitions"]), out)
    return {"part_files": len(spark.read.schema(table.schema).csv(out).inputFiles()), "rows": counted.get["rows"]}


def _mark_done(spark: SparkSession, root: str, request: dict, outcome: dict) -> None:
    marker = spark.range(1, numPartitions=1).select(
        F.lit(request["request_id"]).cast("long").alias("request_id"), F.lit(requested_output(request)).alias("output"),
        F.lit(outcome["part_files"]).cast("long").alias("part_files"), F.lit(outcome["rows"]).cast("long").alias("rows"),
        F.array(*map(F.lit, _metric_names(request))).alias("metrics"), F.current_timestamp().alias("completed_at"))
    marker.write.mode("append").parquet(f"{root}/_done")


def run_requests(spark: SparkSession, data_dir: str, root: str,
                 max_requests: int | None = None) -> list[int]:
    """Run pending valid requests; return the ids completed in this call.

    Requests already recorded as complete under ``root`` are skipped.
    ``max_requests`` bounds how many are run now; calling again resumes.
    The validation report, rejected requests and reasons included, is
    written first.
    """
    write_validation_report(spark, data_dir, root)
    ran = []
    for request in islice(pending_requests(spark, data_dir, root), max_requests):
        views_path = build_shared_views(spark, data_dir, f"{root}/_views")
        outcome = run_request(spark, data_dir, request, root, views_path)
        _mark_done(spark, root, request, outcome)
        ran.append(request["request_id"])
    return ran


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """The long-form results of all completed requests under ``root``."""
    if not path_exists(spark, f"{root}/_done"):
        return spark.createDataFrame([], "request_id long, user_id long, metric string, value long")
    done = spark.read.parquet(f"{root}/_done").select("request_id", "metrics").distinct()
    stored = spark.read.schema(f"{STORED_FEATURES}, request_id long").parquet(f"{root}/_features")
    return M.wide_to_long(stored.join(done, "request_id"), "metrics", keep=["request_id"]).select(*LONG_COLUMNS)


def rf_all_requests(spark: SparkSession, data_dir: str, output_root: str | None = None
                    ) -> DataFrame:
    """Run every valid request and report the results in long form."""
    root = output_root or new_output_dir(spark, "requests")
    run_requests(spark, data_dir, root)
    return read_results(spark, root)


def rf_request_outputs(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every valid request and report the output path, part files and rows of each.

    Requests that share a path report what each of them wrote.
    """
    root = output_root or new_output_dir(spark, "requests")
    run_requests(spark, data_dir, root)
    if not path_exists(spark, f"{root}/_done"):
        return spark.createDataFrame([], "request_id long, output string, part_files long, rows long")
    return spark.read.parquet(f"{root}/_done").select("request_id", "output", "part_files", "rows")
