"""Tests for multiprobe nearest neighbour search, using brute force as the reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from clicktally.llm import multiprobe
from clicktally.llm.neighbours import compute_num_blocks, nearest_neighbours
from clicktally.llm.queries import nearest_embeddings, read_table
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(neighbours, vectors, k):
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours):
        neighbours_by_query[row.query_id].append(row)
    for query_id, rows in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        scores[query_id] = -math.inf
        hits += len(set(np.argsort(-scores)[:k]) & {row.vec_id for row in rows})
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, large_sample_dir):
    rows = sorted(read_table(spark, large_sample_dir, "embeddings").collect())
    neighbours = nearest_embeddings(spark, large_sample_dir).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(rows), 20))
    assert (
        validate_and_compute_recall(
            neighbours, np.array([row.embedding for row in rows]), 20
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    queries_df = embeddings_df.filter("vec_id < 60")
    neighbours = nearest_neighbours(
        embeddings_df, queries_df, 5, shard_values=1_500, block_values=300
    ).collect()
    assert (
        len(neighbours) == 300
        and validate_and_compute_recall(neighbours, vectors, 5) >= 0.9
    )


def test_queries_are_split_only_for_memory_or_parallelism():
    assert compute_num_blocks(2**25, tasks_per_shard=0.1) == 16
    assert compute_num_blocks(2**25, tasks_per_shard=40) == 40
    assert compute_num_blocks(1_000, tasks_per_shard=40) == 1


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((200, 32)), 40, 0)
    vectors += rng.normal(0, 0.2, (8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = multiprobe.ShardIndex(vectors, vectors[::97], 10, 0)
    scored_rows = []
    original_method = index._contenders
    monkeypatch.setattr(
        index,
        "_contenders",
        lambda *args: scored_rows.extend(args[0]) or original_method(*args),
    )
    rows, _ = index.search(vectors[0], 10, 0.95, excluded=np.arange(8000) == 0)
    assert set(rows) <= set(range(1, 40)) and len(set(scored_rows)) < 800


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), (7, [1.0, 1.0, 1.0])]
    rows += [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0, -1.0]), (4, [-1.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[-4::3], EMBEDDING_SCHEMA),
        "id vector hash score",
    )
    neighbours = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id > 4"), 20
    ).collect()
    assert sorted(neighbours) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, -1),
        (0, 4, 4, -1),
    ]
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df, 3).isEmpty()
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0), 3).isEmpty()


def test_identical_vectors_are_ranked_by_id(spark):
    embeddings_df = spark.range(600).selectExpr(
        "id AS vec_id", "array(0.3D, 0.1D, 0.7D) AS embedding"
    )
    neighbours = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1"), 4, shard_values=500
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [0, 2, 3, 4]
