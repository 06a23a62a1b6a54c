"""Structured Streaming versions of the feature and monitoring jobs.

The view log arrives as Parquet files in a landing folder.  Each job reads
it with ``readStream``, keeps its aggregates in Spark's state store, and
writes through ``foreachBatch`` keyed by the micro-batch id, so a batch that
is replayed after a failure overwrites its own output instead of adding to
it.  Restarting a query with the same checkpoint folder resumes where it
stopped: files already processed are not read again, state is restored, and
the final result is the same as that of one uninterrupted run.

Result tables are change logs: every batch appends the rows whose values
changed, in a ``batch_id`` partition, and readers take the latest row per
key.  Each batch therefore writes only what changed, never the whole table;
``compact_changes`` folds the log into a base table from time to time so
that reads prune all change folders older than the base.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from activity_metrics.functions.dates import parse_event_day, parse_event_time
from activity_metrics.operators import history as H
from activity_metrics.operators import metrics as M
from activity_metrics.operators import views as V
from activity_metrics.workspace import path_exists

PAGE_VIEW_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("event_date", StringType()),
    StructField("web_pageid", LongType()),
    StructField("source_file", StringType()),
    StructField("ingest_ts", TimestampNTZType()),
])


def read_view_stream(spark: SparkSession, landing_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw page-view rows (oldest files first)."""
    reader = spark.readStream.schema(PAGE_VIEW_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's changed rows as partition ``batch_id``;
    a replayed batch replaces its own partition."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _latest_base(spark: SparkSession, path: str) -> tuple[int | None, str | None]:
    """The newest committed compaction of a change log: (last batch folded, folder)."""
    root = f"{path}_compacted"
    if not path_exists(spark, root):
        return None, None
    jvm = spark._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hroot)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not done:
        return None, None
    upto = max(done)
    return upto, f"{root}/upto={upto}"


def _log_rows(spark: SparkSession, path: str) -> DataFrame:
    """Base rows (if compacted) plus the change partitions after the base;
    older change folders are pruned by ``batch_id``."""
    upto, base_path = _latest_base(spark, path)
    changes = spark.read.parquet(path)
    if upto is None:
        return changes
    base = spark.read.parquet(base_path)
    newer = changes.where(F.col("batch_id") > F.lit(upto))
    return base.unionByName(newer.select(*base.columns))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: the latest row per key."""
    return H.latest_by_key(_log_rows(spark, path), keys, "batch_id").drop("batch_id")


def compact_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Fold the change log into a base table of the latest row per key.

    The base goes to ``<path>_compacted/upto=<last batch id>``; readers then
    read the base and only the change folders after it, so reading cost
    stops growing with the number of micro-batches.  Returns the last batch
    id folded, or None for an empty log.
    """
    rows = _log_rows(spark, path)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    latest = H.latest_by_key(rows.where(F.col("batch_id") <= F.lit(upto)), keys, "batch_id")
    latest.write.mode("overwrite").parquet(f"{path}_compacted/upto={upto}")
    return upto


def run_until_done(query_df: DataFrame, sink: Callable[[DataFrame, int], None],
                   checkpoint: str, output_mode: str) -> None:
    """Process everything available now, then stop (a restartable batch run)."""
    query = (query_df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _typed_stream(stream: DataFrame, lookup: DataFrame, page_types=None, extra=()):
    return V.counted_views(stream, lookup, page_types, extra=extra)


# --- features for a fixed reference date, kept current -----------------------

def streaming_features(stream: DataFrame, lookup: DataFrame, page_types: Sequence[str],
                       reference_date: dt.date, windows: Sequence[int]) -> DataFrame:
    """Running wide features per user (update mode).  Late views simply
    update their user's aggregate; no watermark drops them."""
    typed = _typed_stream(stream, lookup, page_types)
    return M.rf_metrics(typed, page_types, reference_date, windows)


def run_streaming_features(spark: SparkSession, landing_path: str, lookup: DataFrame,
                           output_path: str, checkpoint: str, page_types: Sequence[str],
                           reference_date: dt.date, windows: Sequence[int],
                           max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_view_stream(spark, landing_path, max_files_per_trigger)
    features = streaming_features(stream, lookup, page_types, reference_date, windows)
    run_until_done(features, lambda b, i: write_changes(b, i, output_path), checkpoint, "update")
    return read_latest(spark, output_path, ["user_id"])


# --- per-user, per-type activity state -------------------------------------

def activity_state(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """First and last view day and view count per (user, type), update mode.

    Views without a valid day are left out by the aggregate, so that each time
    text is parsed once.
    """
    typed = V.counted_views(stream, lookup, drop_invalid=False)
    return typed.groupBy("user_id", "page_type").agg(
        F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day"),
        F.count("event_day").alias("views")).where("views > 0")


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The current activity of every (user, type).

    Later rows of a key only widen its days and raise its count, so the extremes
    are the latest row, and no row has to be sorted to find it.
    """
    return _log_rows(spark, path).groupBy("user_id", "page_type").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.max("views").alias("views"))


def run_activity_state(spark: SparkSession, landing_path: str, lookup: DataFrame,
                       output_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_view_stream(spark, landing_path, max_files_per_trigger)
    run_until_done(activity_state(stream, lookup),
                   lambda b, i: write_changes(b, i, output_path), checkpoint, "update")
    return read_activity(spark, output_path)


# --- event-time daily counts with a lateness cutoff --------------------------

def daily_type_views(stream: DataFrame, lookup: DataFrame, late_days: int = 4) -> DataFrame:
    """Views and distinct users per (event day, type), emitted once final.

    A row is late, and dropped, when it arrives at or after midnight starting
    day ``event_day + late_days``.  The event-time column is that closing
    time; its watermark trails the latest closing time seen by ``late_days``
    days, i.e. it follows the latest event day in the feed, so a day's group
    is emitted (append mode) once views from later than its closing time have
    arrived — after which no on-time view of that day can still come.

    Distinct users come from two chained aggregates, per (day, type, user)
    and then per (day, type), so no set of users is ever held in one row.
    """
    dated = V.dated_views(stream, keep=("user_id", "web_pageid", "ingest_ts"))
    closes = F.to_timestamp_ntz(F.date_add("event_day", late_days).cast("string"))
    # Watermarks need a zoned timestamp; the shift from the session zone is
    # the same for every row, so the order of closing times is unchanged.
    # The watermark is taken before the lookup join so that every dated row,
    # on a known page or not, moves event time forward.
    marked = (dated.withColumn("_closes", closes)
              .withColumn("closes_at", F.col("_closes").cast("timestamp"))
              .withWatermark("closes_at", f"{late_days} days"))
    kept = marked.where(F.col("ingest_ts") < F.col("_closes"))
    typed = V.typed_views(kept, V.filter_page_types(lookup, None), extra=("closes_at",))
    per_user = (typed.groupBy("closes_at", "event_day", "page_type", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("closes_at", "event_day", "page_type")
            .agg(F.sum("n").cast("long").alias("views"),
                 F.count("user_id").alias("users")))


def daily_views_rows(batch: DataFrame) -> DataFrame:
    return batch.select("event_day", "page_type", "views", "users")


def run_daily_type_views(spark: SparkSession, landing_path: str, lookup: DataFrame,
                         output_path: str, checkpoint: str, late_days: int = 4,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_view_stream(spark, landing_path, max_files_per_trigger)
    agg = daily_type_views(stream, lookup, late_days)
    run_until_done(agg, lambda b, i: write_changes(daily_views_rows(b), i, output_path),
                   checkpoint, "append")
    return read_latest(spark, output_path, ["event_day", "page_type"])


# --- landing-file ingest, exactly once ---------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch: valid rows to the event table, rows with a bad time
    text to the quarantine table, and per-file partial counts."""
    parsed = batch.withColumns({"event_day": parse_event_day("event_date"), "event_ts": parse_event_time("event_date")})
    parsed = parsed.withColumn("status", F.when(F.col("event_day").isNotNull(), "valid")
                               .otherwise("quarantine")).cache()
    try:
        write_changes(parsed.where(F.col("status") == "valid").drop("status"), batch_id,
                      f"{root}/events")
        write_changes(parsed.where(F.col("status") == "quarantine").drop("status", "event_day", "event_ts"),
                      batch_id, f"{root}/quarantine")
        stats = parsed.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("status") == "quarantine").alias("bad_date_rows"),
            F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest"))
        write_changes(stats, batch_id, f"{root}/file_stats")
    finally:
        parsed.unpersist()


def run_landing_ingest(spark: SparkSession, landing_path: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_view_stream(spark, landing_path, max_files_per_trigger)
    run_until_done(stream, lambda b, i: ingest_batch(b, i, root), checkpoint, "append")
    return read_file_stats(spark, root)


def read_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, bad-date rows, first and last arrival, summed
    over the batches that carried it (each batch counted once)."""
    stats = spark.read.parquet(f"{root}/file_stats")
    return stats.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("bad_date_rows").cast("long").alias("bad_date_rows"),
        F.min("first_ingest").alias("first_ingest"), F.max("last_ingest").alias("last_ingest"))
