"""Helpers for processing Arrow batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_BATCH_BYTES = 2**24


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its code, to be cached once per worker."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``MAX_BATCH_BYTES``, unless a limit is already set.

    Python workers retain the memory allocated for their largest batch. The config is read at
    execution time, so it must remain set after the call that builds the query returns.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, MAX_BATCH_BYTES)


def make_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that converts each batch to Python one row at a time."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply, spark_type)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total length."""
    return np.concatenate(([0], np.cumsum(np.asarray(lengths), dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes exceed ``limit`` by less than one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(chunk_ids)])
