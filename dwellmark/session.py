"""Spark session settings for these jobs. They only affect performance and storage, not results."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompilation: a run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs a dozen calls into the JVM for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONFIG`` applied. Other settings come from ``spark-submit`` or Spark's defaults."""
    return SparkSession.builder.appName("dwellmark").config(map=SPARK_CONFIG)
