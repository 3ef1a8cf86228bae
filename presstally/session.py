"""SparkSession setup and recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Apply AQE skew join optimization even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few year partitions, so use concurrent writers to avoid sorting by year first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Recording the Python call site of every column makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it.

    Using this session is optional; the library returns the same results on any other.
    """
    builder = SparkSession.builder.appName("presstally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))
