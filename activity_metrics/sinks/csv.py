"""CSV writers: a folder of header-carrying parts, or exactly one CSV file.

Both go through Spark's writer, so they work on any Hadoop-compatible file
system (local, HDFS, object stores) and never pull rows to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_csv_parts(df: DataFrame, path: str, num_partitions: int | None = None) -> str:
    """Write ``df`` as a folder of CSV part files, each with a header line.

    Earlier contents of ``path`` are replaced.  NULL is written as an empty
    field.  ``num_partitions`` optionally fixes the number of parts.
    """
    if num_partitions is not None:
        df = df.repartition(num_partitions)
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def _hadoop(spark):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    return jvm, conf


def export_single_csv(df: DataFrame, file_path: str) -> str:
    """Export ``df`` as exactly one CSV file with one header line.

    The table is written by one task into a staging folder next to
    ``file_path``; its single part is then renamed onto ``file_path``,
    replacing an existing file atomically.  An empty table gives a
    header-only file.  ``repartition(1)`` keeps the upstream plan parallel;
    only the final write is a single task, so use ``write_csv_parts`` for
    results too large for one writer.
    """
    spark = df.sparkSession
    staging = f"{file_path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.repartition(1).write.option("header", True).csv(staging)

    jvm, conf = _hadoop(spark)
    path_cls = jvm.org.apache.hadoop.fs.Path
    staging_path = path_cls(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    target = path_cls(file_path)
    parent = target.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    rename_cls = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_cls, 1)
    options[0] = rename_cls.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staging_path.toUri(), conf)
    context.rename(parts[0], target, options)
    fs.delete(staging_path, True)
    return file_path
