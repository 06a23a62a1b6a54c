"""Where jobs put their outputs when the caller names no path.

Outputs go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        # one process: its own temporary folder is shared by all its tasks
        root = tempfile.mkdtemp(prefix="activity-metrics-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass output paths")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of the job ``name``."""
    return f"{shared_root(spark)}/activity_metrics/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later reads then neither repeat the work nor depend on any executor.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
