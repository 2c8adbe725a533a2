"""Intermediate data that must survive executor loss, stored under ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clicktally.session import temporarily


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/clicktally/{prefix}-{uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database in the shared directory and return its name."""
    name = f"clicktally_{uuid4().hex}"
    location = new_scratch_path(spark, "tables")
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", {"location": location})
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, keeps the result stable across task retries, and gives Spark
    accurate size statistics for choosing join strategies.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a chain of ``materialize`` calls
    needs disk space for all of its shuffles at once.
    """
    return temporarily(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    # Without AQE coalescing, even a tiny batch is cached and read with all its shuffle partitions.
    coalesce_conf = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with temporarily(rows.sparkSession, coalesce_conf, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
