"""Exact duplicates by a stateful stream over a folder of documents.

The documents are read as a stream whose state, kept on disk without expiry,
holds one entry for every content seen: its digest, the row that stays, where that
row's text lies (file and row in the file) and how many rows have the content.
A run with the folder of an earlier run continues it and reads only new files.

A digest seen twice is only a hint.  The texts of such rows are compared in full:
tasks reduce their own copies first, so a group with very many copies sends one
text a task.  Should different texts ever share a digest, they become groups of
their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.sources.tables import table_path
from activity_metrics.streaming.views import run_until_done, write_changes
from activity_metrics.workspace import new_output_dir, written

# State on disk.  Without preallocation, the many small stores of a wide cluster take only the room they need.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Only texts whose shortened digest is that of a repeated one travel to be compared.
# There are at most so many short digests, so broadcasting them is safe at any size.
SHORT_DIGESTS = 1 << 20


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _rows(source: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``place, text, digest``: ``place`` sorts by id, then by file and row."""
    at = source.metadataColumn("_metadata")
    place = F.struct(F.col(id_col).alias("id"), at["file_path"].alias("file"), at["row_index"].alias("row"))
    rows = source.select(place.alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.withColumn("digest", digest(F.col("text")))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))


def seen_contents(spark: SparkSession, path: str, state_dir: str, *, id_col: str = "doc_id", text_col: str = "text",
                  digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000) -> DataFrame:
    """``digest, keeper, group_size`` of all files that ever lay under ``path``.

    State and results are kept in ``state_dir``.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    stream = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder}/{{{name}}}"))  # as a pattern, the path may also name a single file
    contents = _groups(_rows(stream, id_col, text_col, digest), "digest")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        run_until_done(contents, lambda batch, number: write_changes(batch, number, f"{state_dir}/contents"),
                       f"{state_dir}/state", "update")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # keepers and sizes only grow, so the latest entry is the largest
    return (spark.read.schema(contents.schema).parquet(f"{state_dir}/contents").groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")))


def exact_duplicates(spark: SparkSession, path: str, *, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of the Parquet files in ``path``.

    Texts are equal when all their bytes are; null counts as empty.  The row with
    the largest id stays; of several with that id, the last one by file and row,
    so exactly one row of a group has ``kept``.  A row without id stays only if
    its group has no ids.  Other columns don't matter.
    """
    seen = seen_contents(spark, path, state_dir or new_output_dir(spark, "exact-duplicates"),
                         id_col=id_col, text_col=text_col, digest=digest)
    repeated = written(seen.filter("group_size > 1"), "repeated-contents")
    rows = _rows(spark.read.parquet(path), id_col, text_col, digest)
    short = F.pmod(F.xxhash64("digest"), F.lit(SHORT_DIGESTS)).alias("short")
    hits = rows.withColumn("short", short).join(F.broadcast(repeated.select(short).distinct()), "short", "left_semi")
    texts = _groups(hits, "digest", "text")
    clashing = written(texts.groupBy("digest").count().filter("count > 1").select("digest"), "clashing-digests")

    grouped = rows.select("place", "digest").join(repeated, "digest", "left")
    if not clashing.isEmpty():
        apart = rows.join(clashing, "digest", "left_semi").join(texts, ["digest", "text"])
        grouped = grouped.join(clashing, "digest", "left_anti").unionByName(apart.select(grouped.columns))
    keeper = F.coalesce("keeper", "place")
    return grouped.select(
        F.col("place.id").alias("doc_id"), keeper["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (keeper == F.col("place")).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among ``documents``; of equal texts, the largest ``doc_id`` stays."""
    return exact_duplicates(spark, table_path(data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
