"""SparkSession setup for the CLI, with helpers for configuration and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings improve performance and timestamp display; they do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from spark-submit."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("ledgerlog").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize.

    Use the session's setting if configured. Otherwise derive the count from the number of cores,
    since Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    if (configured := spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)) is not None:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(2 * cores, 200)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit.

    The settings are visible to all threads in the session, so use this only for performance tuning.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently for better cluster utilization; return their results."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
