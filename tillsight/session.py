"""SparkSession configuration tuned for these jobs. They also run with any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A study compiles several hundred query plans, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Java's built-in case mappings suffice for stock codes; loading ICU takes two seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Local mode only. On a cluster, these settings are left to its administrators.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    # With Spark's defaults, tables of a few megabytes would use only one or two cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Saves about 45 ms per iteration when fitting a model.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillsight").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(options or {})).getOrCreate()
