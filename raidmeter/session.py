"""Helpers for configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The library works in any session. These settings only improve cleanup and performance.
DEFAULT_SETTINGS = {
    # Remove checkpoints that are no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Build plans without capturing the Python call site of every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across the micro-batches of a streaming job.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Logs are small files, so pack more of them into each task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings and any ``overrides``."""
    builder = SparkSession.builder.appName("raidmeter")
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core instead of one per file in a batch."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
