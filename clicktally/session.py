"""Spark session utilities: configuration, size estimates and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    # Joins and writes are designed so that adaptive query execution can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Prune a year of clicks at the scan with a Bloom filter of click ids from up to 1 GB of sales.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**28),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**28),
    # Prefer a shuffled hash join to a sort-merge join when the few clicks with a sale fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Launching one task per date partition costs more than listing the directory itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Jobs and streaming micro-batches rerun the same stages, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = Lock()
_CONF_OVERRIDES: dict[tuple[int, str], tuple[int, str | None]] = {}


def session_builder(app_name: str = "clicktally") -> SparkSession.Builder:
    """Return a builder with the library's config. Master and sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def temporarily(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session config setting for the duration of a ``with`` block.

    Overrides are reference counted, so blocks may overlap across threads; the last one to exit
    restores the original value.
    """
    key = (id(spark), setting)
    with _CONF_LOCK:
        ref_count, original_value = _CONF_OVERRIDES.get(key) or (
            0,
            spark.conf.get(setting, None),
        )
        spark.conf.set(setting, value)
        _CONF_OVERRIDES[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            ref_count, original_value = _CONF_OVERRIDES.pop(key)
            if ref_count > 1:
                _CONF_OVERRIDES[key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a table, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func(item)`` for a small number of items in threads, so their Spark jobs overlap.

    This keeps one job's straggler tasks from leaving the cluster idle. Results are returned in the
    order of ``items``; an exception is raised only after all calls have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
