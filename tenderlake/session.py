"""Spark sessions tuned for this library's jobs.

Results never depend on these settings, so every job also runs in an externally created session.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text is often parsed after a shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Staged text is compressed 10x and expensive to parse, so use smaller input splits than Spark's default.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, so above this limit it is faster to generate many small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    # In local mode, a separate job for parallel partition discovery costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

MAX_CONCURRENT_JOBS = 8

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = RLock()

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
# Spark's default file open cost of 4 MB is too high here, as parsing compressed text costs far more per byte.
_TEXT_OPEN_COST_BYTES = 128 << 10
_reading_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if master and master.startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName("tenderlake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size.

    A cluster may still be acquiring executors, so its current core count is only a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores if is_local(spark) else max(n_cores, get_shuffle_partitions(spark))


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery parallelism for readers opened in the block, to avoid one listing task per folder."""
    with _listing_lock:
        previous_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(previous_value), get_parallelism(spark))
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, previous_value)


@contextmanager
def batched_reading(spark: SparkSession) -> Iterator[None]:
    """Cap the file open cost so that scans run in the block pack small files into full-size partitions."""
    with _reading_lock:
        previous_value = spark.conf.get(_OPEN_COST_KEY)
        spark.conf.set(
            _OPEN_COST_KEY,
            min(spark._jconf.filesOpenCostInBytes(), _TEXT_OPEN_COST_BYTES),
        )
        try:
            yield
        finally:
            spark.conf.set(_OPEN_COST_KEY, previous_value)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that independent writes share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
