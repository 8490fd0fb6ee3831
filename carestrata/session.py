"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
# Parquet's default row group size, which each open writer buffers in memory.
_ROW_GROUP_BYTES = 128 * 2**20

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables have few partitions, so a task can write them concurrently without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One run generates more classes than the default of 100, and a stream reuses them each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config and any ``conf_overrides``."""
    builder = SparkSession.builder.appName("carestrata")
    return prepare(
        builder.config(map=_DEFAULT_SPARK_CONF | (conf_overrides or {})).getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the config that the jobs require, preserving values already set on the session."""
    required_conf = {
        # Otherwise a duplicate JSON key in one resource would make its whole page unparseable.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Spark's default threshold of five times the median misses skew with few partitions.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # Otherwise file listing would launch up to 10,000 tasks per micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
            spark
        ),
        # Streaming state grows with the input, so it must be able to live outside the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    for name, value in required_conf.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so a task can write a few partitions without sorting.

    The writers split the memory budget of a single row group. No other thread may write using
    this session while the context is active.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    bytes_per_writer = _ROW_GROUP_BYTES // int(_DEFAULT_SPARK_CONF[max_writers_key])
    with setting(spark, max_writers_key, _DEFAULT_SPARK_CONF[max_writers_key]), setting(
        spark, "parquet.block.size", str(bytes_per_writer)
    ):
        yield


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the estimated size exceeds its threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return 0 <= df.sparkSession._jconf.autoBroadcastJoinThreshold() < estimated_bytes


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size from its input, such as file lists.

    A cluster may scale up, so its current core count is only a lower bound.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ensure_min_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition a DataFrame read from storage only if it has fewer than ``min_partitions``."""
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on the items concurrently, so small tables use cores that large ones leave idle.

    Every job is allowed to finish before the first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct, independent jobs concurrently and return their results in order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
