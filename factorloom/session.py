"""SparkSession builders with the library's recommended config. Any classic (non-Connect) session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_TASK_SIZE_CONF = {
    # Window functions and partitioned writes are expensive per byte, so parallelize even small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # By default, partition discovery launches one task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
_COMMON_CONF = {
    **_TASK_SIZE_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single factor plan generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("factorloom")
    return builder.config(map={**_COMMON_CONF, **(settings or {})}).getOrCreate()


def apply_task_size_defaults(spark: SparkSession) -> None:
    """Apply the library's task size defaults to an existing session without overriding explicit settings."""
    for key, value in _TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_or_create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in local mode."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        # Listing a local directory on the driver is faster than launching a task to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    return get_or_create_session({**local_conf, **(settings or {})})
