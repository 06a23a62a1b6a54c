"""Per-user recency and frequency features from web page-view logs, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources`` and
``sinks``), whole jobs over a folder of tables (``plans``) and Structured
Streaming versions of the jobs (``streaming``).  Everything runs as Spark
DataFrame plans; the caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
