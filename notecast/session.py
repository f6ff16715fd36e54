"""Spark session configuration and helpers for partitioning and parallelism."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Model fitting generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Parsing and fitting cost far more per stored byte than Spark's partition sizes assume.
HEAVY_SHARE_BYTES = 16 << 20
# Fitting sorts a task's series repeatedly. Capping release days per task keeps the sorts in memory.
FITTED_DAYS_PER_TASK = 150_000
# By default Arrow batches grow with task size up to 64 MB, and a Python worker holds several.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2MB"}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with ``SPARK_CONF``, applying ``settings`` as overrides."""
    builder = SparkSession.builder.appName("notecast").config(
        map=SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in applied.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small Arrow batches to send wide rows, such as pages, to Python workers."""
    return default_settings(spark, SMALL_BATCH_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (very large if unknown) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(
    rows: DataFrame, partition_bytes: int = HEAVY_SHARE_BYTES
) -> int:
    """Estimate a partition count for expensive work from input size, with at least one per core."""
    spark = rows.sparkSession
    partitions = min(
        estimate_size_bytes(rows) // partition_bytes, get_shuffle_partitions(spark)
    )
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_fit_partition_count(spark: SparkSession, days: int) -> int:
    """Estimate a partition count for fitting ``days`` release days with a bounded task size."""
    cores = spark.sparkContext.defaultParallelism
    partitions = cores * max(math.ceil(days / (cores * FITTED_DAYS_PER_TASK)), 1)
    # Spark may skip a shuffle to the session's shuffle partition count, then coalesce partitions.
    return (
        partitions + cores
        if cores < partitions == get_shuffle_partitions(spark)
        else partitions
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores. Large ones keep their file splits, unshuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * HEAVY_SHARE_BYTES
        else rows
    )


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently and return their results by name.

    Waits for all actions to finish before returning or raising the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
