"""Join and union helpers that tolerate data skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.session import estimate_size_bytes

SMALL_INPUT_BYTES = 4 * 2**20
COPIES_PER_CHUNK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a lookup table's files are known to be small enough to broadcast."""
    return estimate_size_bytes(lookup) < SMALL_INPUT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup's files are known to be small; otherwise it is shuffled.

    Days, tools and programs are low-cardinality and skewed, which makes them poor shuffle keys.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` with a ``lookup`` that has few rows per key.

    The join uses a salt column in addition to the join key and the optional ``condition``. This
    mitigates two kinds of skew:

    * Rows with a null key never match, so they are salted with a hash of the whole row to spread
      them across partitions.
    * Adaptive query execution can split any oversized partition. That requires both sides to come
      directly from a shuffle whose partitioning no later step reuses, which is not the case for a
      join on the key alone next to an aggregation or another join on that key.
    """
    salt = F.when(F.isnull(key), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key))
    salted_lookup = lookup.withColumn("_key_lane", F.xxhash64(key)).withColumnRenamed(
        key, "_key"
    )
    keys_match = (F.col(key) == F.col("_key")) & (F.col("_lane") == F.col("_key_lane"))
    joined_df = df.withColumn("_lane", salt).join(
        salted_lookup, keys_match if condition is None else keys_match & condition, how
    )
    join_columns = (key, "_key", "_lane", "_key_lane")
    return joined_df.selectExpr(
        key, *(name for name in joined_df.columns if name not in join_columns)
    )


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by the value of its ``count_column``, which must be at least 1.

    Large counts are split into chunks and rebalanced across partitions before being exploded.
    """
    remaining = F.explode(F.sequence(count_column, F.lit(1), F.lit(-chunk)))
    chunks_df = df.withColumn("_remaining", remaining).hint("rebalance")
    copy_index = F.explode(F.sequence(F.lit(1), F.least("_remaining", F.lit(chunk))))
    return chunks_df.withColumn("_copy", copy_index).drop(
        count_column, "_remaining", "_copy"
    )
