"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 6

# Required for correctness: JSON may contain duplicate keys, in which case the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only, so values already set on the session are not overridden.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even when this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A few MB of Parquet can hold millions of line items, so split scans and avoid broadcasts.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.fileCompressionFactor": "4",
    # JSON pages compress tenfold in a shuffle, so partition size understates their parsing cost.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of ids, so keep it on disk and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's default skew thresholds target clusters. The few partitions in local mode never meet them.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults |= LOCAL_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Ensure the initial shuffle partition count is at least ``min_partitions``.

    Unlike with a fixed count, AQE can still coalesce small partitions and split skewed ones.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if min_partitions > int(
        spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(key, str(min_partitions))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Returns results keyed by action name. If one fails, its error is raised after all have finished.
    """
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
