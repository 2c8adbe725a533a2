"""Approximate nearest neighbours by inner product, with multiprobe LSH.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, so a hot
vector or bucket is spread over all shards. A task indexes one shard, probes it for one block and
scores the candidates exactly. Spark then merges each query's top results from all shards.

A shard is shuffled and indexed once per block, so the number of blocks is the minimum needed to
fit each in memory and to keep all tasks busy.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.multiprobe import ShardIndex
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import materialize

DEFAULT_RECALL = 0.95
VALUES_PER_SHARD = 2**21
VALUES_PER_BLOCK = 2**21
# A smaller block does not justify the cost of indexing a shard, even when tasks are idle.
MIN_VALUES_PER_BLOCK = 2**17
SEARCH_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = DEFAULT_RECALL,
    seed: int = 0,
    shard_values: int = VALUES_PER_SHARD,
    block_values: int = VALUES_PER_BLOCK,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. Every
    row is indexed, and each true neighbour is found with a probability of about ``recall`` or more.
    A query never matches a row with its own id, and matches all others if there are ``k`` or fewer.

    A row is dropped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate queries are
    deduplicated, while a duplicate row can be returned once per occurrence. Other columns are
    ignored, and empty input on either side gives empty output.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "ask for at least one neighbour, and a recall above 0 and at most 1"
        )
    valid_vectors, valid_queries = (
        materialize(_deduplicate_valid_vectors(df, vec_id, vector))
        for df in (vectors, queries)
    )
    num_shards = math.ceil(_count_values(valid_vectors) / shard_values)
    tasks_per_shard = get_shuffle_partitions(vectors.sparkSession) / num_shards
    num_blocks = compute_num_blocks(
        _count_values(valid_queries, results=k), tasks_per_shard, block_values
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.size("vector").alias("length"),
            F.pmod("hash", F.lit(num_partitions)).cast("int").alias(partition_col),
            _explode_range(num_replicas).alias(replica_col),
        )

    # Cap duplicates at k, since no more can appear in a result.
    exploded_vectors = valid_vectors.withColumn(
        "copies", _explode_range(F.least("copies", F.lit(k)).cast("int"))
    )
    group_keys = ("length", "shard", "block")
    # Sharding is random, so a shard rarely holds over twice its share of a query's neighbours.
    search = partial(
        _search_shard_block, k, min(k, math.ceil(2 * k / num_shards)), recall, seed
    )
    candidates = (
        partition_and_replicate(
            exploded_vectors, "shard", num_shards, "block", num_blocks
        )
        .groupBy(*group_keys)
        .cogroup(
            partition_and_replicate(
                valid_queries, "block", num_blocks, "shard", num_shards
            ).groupBy(*group_keys)
        )
        .applyInArrow(lambda shard, block: search(shard, block), SEARCH_RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def compute_num_blocks(
    num_values: int, tasks_per_shard: float, block_values: int = VALUES_PER_BLOCK
) -> int:
    """Return the number of query blocks for a total of ``num_values`` components and results."""
    return math.ceil(
        max(
            num_values / block_values,
            min(num_values / MIN_VALUES_PER_BLOCK, tasks_per_shard),
        )
    )


def _deduplicate_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return the distinct valid rows, with a ``copies`` count and a ``hash`` to partition by."""
    typed = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        typed.filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id", "vector")
        .agg(F.count("*").alias("copies"), F.xxhash64("id", "vector").alias("hash"))
    )


def _count_values(df: DataFrame, results: int = 0) -> int:
    """Count all vector components plus ``results`` extra values per row, returning at least 1."""
    return df.agg(F.sum(F.size("vector").cast("long") + results)).first()[0] or 1


def _explode_range(count: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shard_block(
    k: int, depth: int, recall: float, seed: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    shard = shard.sort_by([("id", "ascending"), ("hash", "ascending")])
    block = block.sort_by("hash")
    query_indices, row_indices, scores = [], [], []
    if len(shard) and len(block):
        ids = shard["id"].to_numpy()
        queries = _to_matrix(block)
        index = ShardIndex(_to_matrix(shard), queries, depth, seed)
        for query_index, (query_id, query) in enumerate(
            zip(block["id"].to_pylist(), queries)
        ):
            top_rows, top_scores = index.search(
                query, k, recall, excluded=ids == query_id
            )
            query_indices += [query_index] * len(top_rows)
            row_indices += top_rows.tolist()
            scores += top_scores.tolist()
    query_indices = pa.array(query_indices, pa.int64())
    row_indices = pa.array(row_indices, pa.int64())
    return pa.table(
        {
            "query_id": block["id"].take(query_indices),
            "query_hash": block["hash"].take(query_indices),
            "vec_id": shard["id"].take(row_indices),
            "score": pa.array(scores, pa.float64()),
        }
    )
