"""Spark sessions for the CLI, tests and local development."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs rely on adaptive query execution to handle join skew and split oversized output partitions.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

_STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def job_session(app_name: str = "orderlake") -> SparkSession:
    """Return a session whose master, resources and catalog come from ``spark-submit``.

    SQL settings passed to ``spark-submit`` override the library's defaults.
    """
    spark = (
        SparkSession.builder.appName(app_name).config(map=_STARTUP_CONF).getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for small datasets, where startup overhead dominates."""
    local_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Limit coalescing: a task that writes many partition directories is slow even with little data.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Reuse generated code across queries and streaming runs.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("orderlake").master(f"local[{cores}]")
    return builder.config(
        map=_STARTUP_CONF | SQL_DEFAULTS | local_conf | dict(settings or {})
    ).getOrCreate()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings to jobs run inside the block, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
